"""Stream sources: message logs (Kafka or an archived copy), socket lines, and file replays.

All return streaming DataFrames with the same columns as their batch counterparts, so the
operators in ``orchard.operators`` apply to both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def file_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay the Parquet files in ``folder`` (those matching ``file_glob``) as a stream.

    New files appearing in the folder are picked up by later micro-batches. The schema is taken
    from the files once, up front (streams need a fixed schema). With ``max_files_per_trigger``
    each micro-batch takes at most that many new files, in modification-time order.
    """
    batch_reader = spark.read
    reader = spark.readStream
    if file_glob:
        batch_reader = batch_reader.option("pathGlobFilter", file_glob)
        reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.schema(batch_reader.parquet(folder).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Messages from Kafka topics as ``topic, partition, offset, timestamp, key, value`` strings.

    Needs the Spark Kafka connector on the classpath. Progress (offsets) is owned by the
    query's checkpoint; ``starting_offsets`` applies only to a new checkpoint and may be a JSON
    map of per-partition offsets such as the one ``orchard.operators.offsets`` computes.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket as ``value`` with an arrival ``timestamp``."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", str(port)).option(
            "includeTimestamp", "true"
        ).load()
    )
