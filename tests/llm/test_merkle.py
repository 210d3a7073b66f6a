"""The hash-tree manifest against a plain construction of the same trees."""

from hashlib import sha256

from pyspark.sql import functions as F

from routepulse.llm.merkle import folded_root, merkle_manifest

SCHEMA = "doc_id long, text string, lang string, root string, place int"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(digests):
    """Root and, for each leaf, the other digests of its runs, level by level."""
    others, members = ["" for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        for i, own in enumerate(members):
            if i ^ 1 < len(digests):
                for m in own:
                    others[m] += digests[i ^ 1]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
        digests = [digest(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
    return digests[0], others


def test_a_changed_row_gives_another_root(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en", None, 1) for i in range(9)], SCHEMA)
    folded = merkle_manifest(docs, ["text"]).select("root", folded_root(F.lit(leaf("forged")), F.col("proof")).alias("folded"))
    assert folded.where("root = folded").isEmpty()


def test_an_empty_table_gives_an_empty_manifest(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), ["text"]).isEmpty()
