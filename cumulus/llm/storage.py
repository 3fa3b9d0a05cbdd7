"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cumulus.session import fresh_name, shared_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the session's `spark.checkpoint.dir`."""
    return f"{shared_dir(spark)}/cumulus/llm/{fresh_name(name)}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new shared folder and read it back.

    The table read back has no lineage: when an executor is lost, later steps
    read the files again instead of repeating the work that made them.  The
    shuffle files of the write are not needed after it and are removed at once.
    """
    spark, folder = df.sparkSession, fresh_folder(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)
