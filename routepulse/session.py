"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a local
    session without one gets a fresh folder under its warehouse, as in tests.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints-{uuid.uuid4().hex[:12]}"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/routepulse/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan that reads it.

    Used by iterative jobs so that each round's plan does not grow with the round count.
    The frame is persisted while the checkpoint is written, so it is computed once.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def observed(obs: Observation) -> dict:
    """Metrics observed during a write; a write that ran no task (empty input after
    adaptive coalescing) reports none, which means an empty result."""
    try:
        return dict(obs.get)
    except Exception as exc:
        if "assertion failed" in str(exc):
            return {}
        raise


def observed_rows(obs: Observation, name: str = "rows") -> int:
    """The row count observed during a write (zero when the write ran no task)."""
    return int(observed(obs).get(name) or 0)
