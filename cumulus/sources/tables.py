"""Load the feed tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("report_lines", "file_log", "place_lookup", "continent_lookup")


def table_path(folder: str, name: str) -> str:
    """Where the Parquet table `name` lies inside `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table named `name` inside `folder`."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Feed:
    """The four inputs of the dashboard jobs."""

    report_lines: DataFrame
    file_log: DataFrame
    place_lookup: DataFrame
    continent_lookup: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Feed":
        return cls(*(read_table(spark, folder, n) for n in FEED_TABLES))
