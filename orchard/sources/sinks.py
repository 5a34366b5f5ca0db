"""Batch sinks: catalog tables (replace or append) and text folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession


def replace_table(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Replace ``table`` with ``df`` (created if missing); a rerun leaves one copy, not two.

    With ``path`` the table's files live there (an external table), otherwise in the warehouse.
    Returns the table as read back from the catalog.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet rows in ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def find_table(spark: SparkSession, table: str, path: str | None = None) -> bool:
    """Whether ``table`` exists. If the catalog has lost it but ``path`` holds its rows, it is
    registered there again with all its partitions."""
    if spark.catalog.tableExists(table):
        return True
    if not path:
        return False
    stored = read_if_written(spark, path)
    if stored is None:
        return False
    spark.catalog.createTable(table, path=path, source="parquet")
    if stored.columns and "PARTITIONED BY" in spark.sql(f"SHOW CREATE TABLE {table}").first()[0]:
        spark.catalog.recoverPartitions(table)
    return True


def append_table(df: DataFrame, table: str, path: str | None = None, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to ``table``, creating it on first use; columns are matched by name."""
    spark = df.sparkSession
    if find_table(spark, table, path):
        target_cols = spark.table(table).columns
        df.select(*target_cols).write.mode("append").insertInto(table)
        return
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def save_report(df: DataFrame, path: str) -> None:
    """Save a job's few report rows as one Parquet file in ``path``; a rerun replaces them."""
    df.coalesce(1).write.mode("overwrite").parquet(path)


def write_text_lines(line: Column, df: DataFrame, path: str) -> None:
    """Write one text line per row of ``df`` (the string ``line``) to a new folder ``path``.

    Fails, writing nothing, if ``path`` already exists.
    """
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``value: string``."""
    return spark.read.text(path)
