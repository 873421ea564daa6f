"""Where jobs keep intermediate and output tables.

Intermediate tables and job state live under the shared folder the cluster names in
``spark.checkpoint.dir``, never on a machine-local disk, so any executor can read them and a
lost executor loses nothing. Each run takes a fresh, uniquely named folder there; nothing
outside a folder the run created is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _named_root(spark: SparkSession) -> str | None:
    return spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()


def has_shared_root(spark: SparkSession) -> bool:
    """Whether the session names a shared checkpoint folder."""
    return bool(_named_root(spark))


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Raises when the session names none: a job that must survive executor loss has to
    write to storage every executor can reach, and only the cluster knows where that is.
    """
    root = _named_root(spark)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tessera-{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared root (for ``DataFrame.checkpoint``)."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the shared root; return it read back.

    For intermediate tables that several branches of a plan use: Spark would otherwise
    recompute the table (re-reading its input) in every branch and scalar subquery. The
    written table also cuts the lineage, so a lost executor costs a re-read, not a rerun.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
