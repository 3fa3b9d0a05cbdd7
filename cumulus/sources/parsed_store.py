"""The parsed report rows, stored once by report date, so that other jobs needn't parse the lines again.

`parsed_reports` is a Parquet table with one folder per report date.  It holds exactly
the rows of the current report files.  A run looks for events and line files that it
has not seen, parses the current files of the report dates they name, and replaces
the folders of these dates; all others stay as they are.  A replaced folder is set aside,
not deleted.  What was seen is recorded last, so a run that stops before is repeated
over the same dates and ends in the same table.

A line file that has changed or gone since it was read makes the whole table out of
date, and it is built anew.  One run at a time may write to a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import is_report_file, report_date
from cumulus.operators.joins import FILE_TABLE_MAX_ROWS, small_side
from cumulus.session import fresh_name
from cumulus.sources import sinks
from cumulus.sources.report_files import current_report_versions, distinct_events
from cumulus.sources.report_lines import PARSED_COLUMNS, parse_versions

TABLE = "parsed_reports"
SEEN = "seen_inputs"
LINES, LOG = "report_lines", "file_log"
SCHEMA = (
    "source string, file_name string, line_no int, province_state string, country_region string, "
    "confirmed bigint, deaths bigint, active bigint, report_date date"
)


# Listing the folders of a table takes longer than reading a small one, so each state of a table is listed once.
_listed: dict[tuple[str, str], DataFrame] = {}


def read_parsed_reports(spark: SparkSession, root: str) -> DataFrame:
    """The stored table as it is now."""
    state = (spark.sparkContext.applicationId, sinks.current_version(spark, root, SEEN) or "")
    if state not in _listed:
        _listed[state] = spark.read.schema(SCHEMA).parquet(f"{root}/{TABLE}").select(*PARSED_COLUMNS)
    return _listed[state]


def _input_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The files of each table in `paths`, with their size and time; none is opened."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reduce(DataFrame.unionByName, [
        listing.load(path).select(F.lit(table).alias("table"), "path", "length", "modificationTime") for table, path in paths.items()
    ])


def _what_changed(files: DataFrame, seen: DataFrame) -> tuple[bool, bool, object]:
    """Whether any input file is new or gone, whether lines read before have changed or gone, and since when there are new lines."""
    both = files.withColumn("now", F.lit(True)).join(seen.withColumn("before", F.lit(True)), files.columns, "full")
    lines = F.col("table") == LINES
    row = both.filter("now IS NULL OR before IS NULL").agg(
        F.count(F.lit(1)), F.count(F.when(lines & F.col("now").isNull(), 1)),
        F.min(F.when(lines & F.col("before").isNull(), F.col("modificationTime"))),
    ).first()
    return row[0] > 0, row[1] > 0, row[2]


def refresh_parsed_reports(
    spark: SparkSession, report_lines: DataFrame, file_log: DataFrame, root: str, paths: dict[str, str] | None = None,
) -> DataFrame:
    """Bring the table under `root` up to date with the log and return it.

    `paths` names where the two inputs are read from, by the keys LINES and LOG.  With it, a run over
    unchanged files ends at once, and changes of the line files are noticed.
    """
    seen = sinks.current_version(spark, root, SEEN)
    files = None if paths is None else _input_files(spark, paths)
    changed, rebuild, since = True, seen is None, None
    if seen is not None and files is not None:
        changed, rebuild, since = _what_changed(files, spark.read.parquet(f"{seen}/files"))
    if not changed:
        return read_parsed_reports(spark, root)

    events, versions = distinct_events(file_log), current_report_versions(file_log)
    if rebuild:
        sinks.publish_folder(spark, root, TABLE, _write(report_lines, versions, root))
    else:
        names = events.join(spark.read.parquet(f"{seen}/events"), events.columns, "left_anti").select("file_name")
        if since is not None:
            # Line files are passed over by their time, without opening them.
            arrived = report_lines.filter(F.col("_metadata.file_modification_time") >= F.lit(since))
            names = names.unionByName(arrived.select("file_name").distinct())
        reports = names.filter(is_report_file(F.col("file_name"))).select(report_date(F.col("file_name")).alias("date"))
        # One value per calendar day at most.
        touched = [r["date"] for r in reports.distinct().collect()]
        if touched:
            is_touched = F.coalesce(F.col("report_date").isin([d for d in touched if d is not None]), F.lit(None in touched))
            folder = _write(report_lines, versions.filter(is_touched), root)
            sinks.replace_partitions(spark, root, TABLE, folder, [("report_date", d) for d in touched])
        elif files is None:
            return read_parsed_reports(spark, root)
    now = f"{root}/_versions/{SEEN}/{fresh_name('v')}"
    sinks.write_parquet(events, f"{now}/events")
    if files is not None:
        sinks.write_parquet(files, f"{now}/files")
    sinks.make_current(spark, root, SEEN, now)
    return read_parsed_reports(spark, root)


def _write(report_lines: DataFrame, versions: DataFrame, root: str) -> str:
    """Parse the given versions into a new folder with one sub-folder per report date."""
    rows = parse_versions(report_lines, small_side(versions, FILE_TABLE_MAX_ROWS)).select(*PARSED_COLUMNS)
    # Brings the rows of a date together, in as many files as their size calls for.
    return sinks.write_version(root, TABLE, rows.hint("rebalance", "report_date"), partition_by="report_date")


def stored_dates(parsed: DataFrame, file_log: DataFrame) -> DataFrame:
    """Per report date with a current file: its Files, its Lines in the parsed table, and the time of its Last_change."""
    part = lambda df, files, lines, change: df.select(
        "report_date", files.cast("bigint").alias("Files"), lines.cast("bigint").alias("Lines"), change.cast("timestamp").alias("Last_change")
    )
    none, one, never = F.lit(0), F.lit(1), F.lit(None)
    changes = file_log.filter(is_report_file(F.col("file_name"))).withColumn("report_date", report_date(F.col("file_name")))
    parts = (
        part(current_report_versions(file_log), one, none, never)
        .unionByName(part(parsed.groupBy("report_date").agg(F.count(F.lit(1)).alias("n")), none, F.col("n"), never))
        .unionByName(part(changes, none, none, F.col("fetched_at")))
    )
    return parts.groupBy("report_date").agg(
        F.sum("Files").alias("Files"), F.sum("Lines").alias("Lines"), F.max("Last_change").alias("Last_change")
    ).filter("Files > 0")
