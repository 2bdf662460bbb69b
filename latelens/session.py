"""Spark session settings the jobs are tuned for, and shared storage locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every latelens job assumes.  Adaptive execution re-plans joins and
# shuffle partition counts from runtime sizes and splits skewed partitions (a
# single best-selling SKU can carry a large share of all orders).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Rule scoring is CPU-heavy per row, so small shuffles should still spread
    # over the cores instead of being packed into one 1 MB task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # Per-key winner tables are broadcast when their measured size allows.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Let Spark delete the checkpoint files of small lookup tables it wrote in
    # this application once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "latelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, from the session (None if unset)."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir()
    return None


def output_root(spark: SparkSession) -> str:
    """Shared folder where jobs that write outputs put them.

    Taken from the session setting ``latelens.output.dir``; otherwise a folder
    under the session's warehouse directory, which a cluster keeps on shared
    storage.
    """
    d = spark.conf.get("latelens.output.dir", None)
    if d:
        return d.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/latelens"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode without one, a folder under output_root()."""
    d = checkpoint_dir(spark)
    if d is None:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(output_root(spark) + "/_checkpoints")
        d = spark.sparkContext.getCheckpointDir()
    return d


def materialize(df):
    """Compute a DataFrame once into the shared checkpoint folder and cut its lineage.

    Used where a small intermediate result is read several times; a lost
    executor then re-reads the checkpoint instead of recomputing the plan.
    """
    from pyspark import StorageLevel
    ensure_checkpoint_dir(df.sparkSession)
    # Writing a reliable checkpoint runs its input again unless it is cached.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def spread(df):
    """Repartition a scan only when it has fewer partitions than the cluster has cores.

    A small file with few row groups is read by one or two tasks; the
    per-row rule scoring after it would then use only those cores.  Large
    inputs already have many splits and are returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
