"""JDBC sink: replace a database table with batched inserts from a fixed number of writers."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows per insert batch and parallel writers, as the bronze export uses them.
INSERT_BATCH_ROWS = 5000
WRITERS = 4


def jdbc_overwrite(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_rows: int = INSERT_BATCH_ROWS,
    writers: int = WRITERS,
) -> None:
    """Replace a database table with ``df`` using batched inserts from ``writers`` tasks.

    ``truncate`` keeps the existing table definition when the database allows it."""
    (
        df.repartition(writers)
        .write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_rows))
        .option("numPartitions", str(writers))
        .option("truncate", "true")
        .options(**(properties or {}))
        .save()
    )
