"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that keep the plans below healthy at scale: adaptive execution
# re-plans joins against per-dataset statistics at runtime (broadcast when
# the measured side is small, skew-split sort-merge otherwise).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    Reads ``spark.checkpoint.dir`` from the session (or the one set on the
    SparkContext).  Staging tables, stream checkpoints and exported files
    live below it, so every executor sees them and they survive executor loss.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is the shared folder.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="scrubjay-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (for example an "
            "object-store path) when building the session, before running scrubjay jobs"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "scrubjay", *parts])


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below the shared folder for one run's scratch data."""
    return work_path(spark, "scratch", f"{prefix}-{uuid.uuid4().hex[:12]}")


def source_key(folder: str) -> str:
    """A short stable key for an input folder, so tables built from different
    inputs never share a staging or output location."""
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]


def materialize(df, prefix: str = "stage"):
    """Write ``df`` once to a fresh folder under the shared checkpoint folder
    and read it back: cuts the lineage (later steps and retries read the
    files) without computing the plan twice, as an eager ``checkpoint()``
    does."""
    spark = df.sparkSession
    path = fresh_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.parquet(path)
