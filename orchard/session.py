"""Session construction and the shared working folder used for checkpoints and job output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "orchard",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the library is tuned for.

    AQE re-plans joins and shuffle sizes at run time (broadcasting sides that turn out small,
    splitting skewed partitions), timestamps are UTC, and the web UI is off. For streams with
    large state (message de-duplication over a long log) pass
    ``spark.sql.streaming.stateStore.providerClass`` =
    ``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider`` in
    ``extra_conf`` to keep state off the JVM heap.
    On a cluster, pass ``shuffle_partitions`` sized so one partition fits an executor core
    (roughly input bytes / 128 MB); AQE then coalesces what is too small.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")

        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir``, else from the context's checkpoint dir, else a folder in
    the session's warehouse, where saved tables go anyway.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


ensure_checkpoint_root = checkpoint_root


def ensure_context_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's checkpoint root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def materialize(df, spread: bool = False):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint under the checkpoint root.

    Used before iterative fits and repeated scoring passes, so each pass reads the stored rows
    instead of recomputing the feature pipeline; the stored copy survives executor loss. With
    ``spread`` the rows are first spread evenly over ``spark.sql.shuffle.partitions`` parts, so
    every pass of an iterative fit uses the whole cluster even when AQE had coalesced the input.
    """
    spark = df.sparkSession
    ensure_context_checkpoint_dir(spark)
    if spread:
        df = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job`` (never reused)."""
    return f"{checkpoint_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"
