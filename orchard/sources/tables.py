"""Batch sources: the tables of a Parquet folder or of a catalog database.

Jobs take a *source*: a folder holding ``<table>.parquet``, or ``catalog:<database>`` to read the
database's tables by name.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

CATALOG = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` of ``source``, selecting ``columns`` by name.

    Selecting up front keeps the Parquet ``ReadSchema`` to what the job uses; Catalyst
    still pushes later filters into the scan.
    """
    if source.startswith(CATALOG):
        df = spark.table(f"{source.removeprefix(CATALOG)}.{name}")
    else:
        df = spark.read.parquet(table_path(source, name))
    return df.select(*columns) if columns else df


def catalog_source(spark: SparkSession, source: str, names: list[str]) -> str:
    """``source`` as a catalog database: the tables ``names`` of a folder are registered where they lie.

    The database is named after the folder, so a later call finds the same tables; their files are
    listed anew. A source that is a catalog database already is returned as it is.
    """
    if source.startswith(CATALOG):
        return source
    database = f"orchard_{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        table = f"{database}.{name}"
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(table, path=table_path(source, name), source="parquet")
        spark.catalog.refreshTable(table)
    return f"{CATALOG}{database}"


def scan_table(spark: SparkSession, query: str) -> DataFrame:
    """Run a SQL query against the catalog (``SELECT ... FROM db.table``)."""
    return spark.sql(query)
