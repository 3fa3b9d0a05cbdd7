"""Writers for the published tables: Parquet tables and dashboard CSV folders.

Outputs are small next to the input (one row per country and date at most), so
they are written whole.  Every write goes to a fresh folder.  A table that a job
builds on later is recorded in a small Parquet manifest, so a run that stops
part-way leaves the previous version current.  A table for readers is then moved
to the folder of its own name, and the one it replaces is set aside.  Nothing
already written is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.session import fresh_name

MANIFEST = "_manifest"


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line, "" quoting, empty field for NULL and "" for an empty string."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV as `write_csv` writes it; without a schema, columns are text named by the header."""
    # An empty field is NULL and a quoted empty one is not, so NULL needs a sign that no cell holds.
    reader = (
        spark.read.option("header", True).option("quote", '"').option("escape", '"')
        .option("nullValue", "\u0000").option("emptyValue", "").option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    return (reader if schema is None else reader.schema(schema)).csv(path)


def write_version(root: str, name: str, df: DataFrame, fmt: str = "parquet", partition_by: str | None = None) -> str:
    """Write `df` to a fresh folder for table `name` under `root`, without making it current."""
    folder = f"{root}/_versions/{name}/{fresh_name('v')}"
    if partition_by is not None:
        df.write.mode("errorifexists").partitionBy(partition_by).parquet(folder)
    else:
        (write_csv if fmt == "csv" else write_parquet)(df, folder)
    return folder


def make_current(spark: SparkSession, root: str, name: str, folder: str) -> None:
    """Record a written folder as the current version of table `name`."""
    spark.range(1).select(
        F.lit(name).alias("table_name"), F.lit(folder).alias("folder"), F.current_timestamp().alias("written_at"),
    ).write.mode("append").parquet(f"{root}/{MANIFEST}")


def publish_version(spark: SparkSession, root: str, name: str, df: DataFrame) -> str:
    """Write `df` as a new version of table `name` under `root` and make it current."""
    folder = write_version(root, name, df)
    make_current(spark, root, name, folder)
    return folder


def _move_in(spark: SparkSession, root: str, name: str, folder: str | None) -> None:
    """Put a written folder at `root`/`name`, and what was there aside; without a folder, the place stays empty."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = path(f"{root}/{name}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        aside = path(f"{root}/_replaced/{name}")
        fs.mkdirs(aside)
        fs.rename(target, path(aside, fresh_name("v")))
    fs.mkdirs(target.getParent())
    if folder is not None and fs.exists(path(folder)) and not fs.rename(path(folder), target):
        raise OSError(f"can't move {folder} to {root}/{name}")


def publish_folder(spark: SparkSession, root: str, name: str, folder: str) -> str:
    """Move a written folder to `root`/`name`, where any reader finds it; what was there is set aside."""
    _move_in(spark, root, name, folder)
    return f"{root}/{name}"


def replace_partitions(spark: SparkSession, root: str, name: str, folder: str, partitions: list[tuple[str, object]]) -> None:
    """Replace single partitions, given as (column, value), of a table by those written to `folder`.

    A partition that `folder` lacks is taken out of the table.
    """
    for column, value in partitions:
        part = f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        _move_in(spark, root, f"{name}/{part}", f"{folder}/{part}")


def current_versions(spark: SparkSession, root: str, prefix: str = "") -> dict[str, str]:
    """Folders of the latest completed versions of the tables whose names start with `prefix`."""
    try:
        manifest = spark.read.parquet(f"{root}/{MANIFEST}")
    except AnalysisException:
        return {}
    last = manifest.filter(F.col("table_name").startswith(prefix)).groupBy("table_name").agg(F.max_by("folder", "written_at"))
    return dict(last.collect())


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the latest completed version of table `name`, if any."""
    return current_versions(spark, root, name).get(name)
