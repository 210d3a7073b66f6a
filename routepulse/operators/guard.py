"""Feed download verdicts and the accepted feed.

A download is accepted as a CSV feed when its HTTP status is 2xx, its content type is not
HTML and its body does not start with markup. Only rows of accepted downloads ever reach
the raw area; every other job starts from :func:`accepted_rows`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



# Leading white space and byte-order marks removed before looking for markup.
_LEADING_BLANKS = r"^[\s\x{FEFF}]+"


def status_ok(status: Column) -> Column:
    return status.isNotNull() & status.between(200, 299)


def html_type(content_type: Column) -> Column:
    return F.coalesce(F.lower(content_type).contains("text/html"), F.lit(False))


def html_body(body_head: Column) -> Column:
    return body_head.isNull() | F.regexp_replace(body_head, _LEADING_BLANKS, "").startswith("<")


def fetch_verdicts(fetches: DataFrame) -> DataFrame:
    """One row per download: fetch_id, fetched_at, http_status, accepted, reason.

    ``reason`` names the first failing test, in the order status, html_type, html_body.
    """
    status = F.col("http_status")
    reason = (
        F.when(~status_ok(status), F.lit("status"))
        .when(html_type(F.col("content_type")), F.lit("html_type"))
        .when(html_body(F.col("body_head")), F.lit("html_body"))
    )
    return fetches.select(
        "fetch_id",
        "fetched_at",
        "http_status",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def accepted_fetches(fetches: DataFrame) -> DataFrame:
    """fetch_id and fetched_at of the accepted downloads."""
    return fetch_verdicts(fetches).where("accepted").select("fetch_id", "fetched_at")


def file_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Verdict per delivered file anywhere under ``path``: (file_path, size_bytes, accepted).

    A file is rejected when its content, after leading white space and byte-order marks,
    starts with markup, as an HTML error page delivered in place of the CSV does. Later lines
    don't matter. A file without content is accepted; it holds no row.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        # One task reads a block of a file from top to bottom, so its line numbers ascend.
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
        F.regexp_replace("value", _LEADING_BLANKS, "").alias("line"),
    )
    place = F.when(F.col("line") != "", F.col("place"))
    first = lines.groupBy("file_path", "size_bytes").agg(F.min_by(F.col("line").startswith("<"), place).alias("markup"))
    return first.select("file_path", "size_bytes", (~F.coalesce("markup", F.lit(False))).alias("accepted"))


def accepted_rows(rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Feed rows whose download was accepted, with that download's ``fetched_at``.

    The downloads table is tiny (two a day), so Spark broadcasts it and the
    feed is not shuffled for this join; rows naming no download are dropped.
    """
    ok = accepted_fetches(fetches)
    return rows.join(ok, "fetch_id", "inner")
