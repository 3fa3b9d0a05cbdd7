"""File-level view of the feed: which file versions exist and which are current.

A file is a (source, file_name) pair.  Every event in the arrival log is an
'added', 'revised' or 'removed' action at a fetch time; the lines of an added or
revised version carry the same (source, file_name, fetched_at).  The log may
repeat rows, so everything here is insensitive to duplicates and to row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.dates import is_report_file, report_date

FILE_KEY = ["source", "file_name"]
VERSION_KEY = ["source", "file_name", "fetched_at"]


def action_priority(action: Column) -> Column:
    """Among events at one instant, 'removed' wins over 'revised' over 'added'."""
    return (
        F.when(action == "removed", 2)
        .when(action == "revised", 1)
        .when(action == "added", 0)
        .otherwise(-1)
    )


def distinct_events(file_log: DataFrame) -> DataFrame:
    """Log events with repeated rows counted once."""
    return file_log.select("source", "file_name", "fetched_at", "action").dropDuplicates()


ACTIONS_BY_PRIORITY = {2: "removed", 1: "revised", 0: "added"}


def current_events(file_log: DataFrame) -> DataFrame:
    """Each file's current event: greatest fetched_at, ties broken by action priority.

    One aggregate keyed by file.  The instant and the priority are packed into
    one bigint (microseconds * 4 + priority + 1), so the maximum is a plain
    hash aggregate with a partial step before the shuffle; duplicates do not
    change a maximum, so the log is not deduplicated first.
    """
    packed = F.unix_micros(F.col("fetched_at")) * 4 + (action_priority(F.col("action")) + 1)
    best = file_log.groupBy(*FILE_KEY).agg(F.max(packed).alias("e"))
    priority = F.pmod(F.col("e"), F.lit(4)) - 1
    action = F.when(priority == 2, "removed").when(priority == 1, "revised").when(priority == 0, "added")
    return best.select(
        *FILE_KEY,
        F.timestamp_micros(F.floor(F.col("e") / 4).cast("bigint")).alias("fetched_at"),
        action.alias("action"),
    )


def with_report_columns(files: DataFrame) -> DataFrame:
    """Add is_report and report_date, both derived from the file name."""
    return files.withColumn("is_report", is_report_file(F.col("file_name"))).withColumn(
        "report_date", F.when(F.col("is_report"), report_date(F.col("file_name")))
    )


def file_inventory(file_log: DataFrame) -> DataFrame:
    """Files now present: current event not 'removed' (a re-added file is present)."""
    return with_report_columns(
        current_events(file_log).filter(F.col("action") != "removed")
    ).select("source", "file_name", "fetched_at", "action", "is_report", "report_date")


def current_report_versions(file_log: DataFrame) -> DataFrame:
    """Current version of every present report file: (source, file_name, fetched_at, report_date)."""
    return file_inventory(file_log).filter("is_report").select(*VERSION_KEY, "report_date")


def version_intervals(file_log: DataFrame) -> DataFrame:
    """Every added or revised version with the span during which it was current.

    valid_from is its fetched_at; valid_to is the fetched_at of the file's next
    event (NULL while it is still current).  A version whose file has another
    event of higher priority at the same instant is never current and is dropped.
    """
    events = distinct_events(file_log).withColumn("p", action_priority(F.col("action")))
    by_time = Window.partitionBy(*FILE_KEY).orderBy("fetched_at", "p")
    nxt = events.withColumn("valid_to", F.lead("fetched_at").over(by_time))
    return with_report_columns(
        nxt.filter(F.col("action").isin("added", "revised"))
        .filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("fetched_at")))
        .select(*VERSION_KEY, "action", F.col("fetched_at").alias("valid_from"), "valid_to")
    )


def restrict_log(file_log: DataFrame, as_of: Column) -> DataFrame:
    """The log as it stood at `as_of`: events fetched at or before it."""
    return file_log.filter(F.col("fetched_at") <= as_of)
