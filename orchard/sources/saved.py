"""Results that are computed once for a state of their input tables and loaded by later jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import checkpoint_root
from orchard.sources.sinks import read_if_written, save_report
from orchard.sources.tables import read_table


def tables_version(spark: SparkSession, source: str, names: list[str]) -> str:
    """A name for the present state of tables: it changes with their files' paths, times and sizes.

    Only the files are listed; none is read.
    """
    total = 0
    for name in names:
        paths = read_table(spark, source, name).inputFiles()
        if paths:
            files: DataFrame = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
            total += int(files.agg(F.sum(F.xxhash64(F.lit(name), "path", "modificationTime", "length").cast("decimal(38,0)"))).first()[0])
    return f"{total % (1 << 64):016x}"


def saved_once(spark: SparkSession, name: str, version: str, write: Callable[[str], None]) -> str:
    """The folder in which ``write`` saved the result ``name`` of ``version``; it is called only if none is saved.

    Each attempt writes a folder of its own and is registered when it is complete, so a stopped or
    simultaneous attempt never leaves half a result behind.
    """
    root = f"{checkpoint_root(spark)}/saved/{name}-{version}"
    done = read_if_written(spark, f"{root}/done")
    if done is None:
        folder = f"{root}/{uuid.uuid4().hex[:12]}"
        write(folder)
        save_report(spark.range(1).select(F.lit(folder).alias("folder")), f"{root}/done")
        return folder
    return done.first()["folder"]
