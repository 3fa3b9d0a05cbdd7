"""Stage file versions while the arrival log and the report lines both stream in.

Either stream may lag behind the other by any time.  Each batch notes what it brings of
every file version: its events, how many lines, and its header.  Lines whose version
lacks its event or its header are set aside, and are parsed with the batch that brings
what they wait for; all others are parsed at once.  There is no watermark, so nothing
is dropped for its age.

A batch is written before it is used, under the number that Spark gives it.  A batch
that is repeated after a stop takes the place of its first attempt.  The staged table
has one folder per report date and holds the rows of the current files only: a batch
replaces the folders of the dates whose files it brings news of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import is_report_file, report_date
from cumulus.functions.text import strip_bom
from cumulus.operators.joins import FILE_TABLE_MAX_ROWS, small_side
from cumulus.sources import sinks
from cumulus.sources.parsed_store import SCHEMA
from cumulus.sources.report_files import VERSION_KEY, current_report_versions
from cumulus.sources.report_lines import PARSED_COLUMNS, parse_bound_lines, with_layout

STAGED = "staged_reports"
CHECKPOINT = "arrivals_checkpoint"
ARRIVED, WAITING, PARSED = "arrived_versions", "waiting_lines", "parsed_lines"
VERSION = "source string, file_name string, fetched_at timestamp"
# What one batch brings of a version.
NEWS = f"{VERSION}, actions array<string>, logged boolean, lines bigint, header string, batch bigint"
LINE = f"{VERSION}, line_no int, line string"


def arrivals(file_log: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Both streams in one: lines without an action, and events without a line."""
    events = file_log.select(*VERSION_KEY, F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("line"), "action")
    lines = report_lines.select(*VERSION_KEY, F.col("line_no").cast("int").alias("line_no"), "line", F.lit(None).cast("string").alias("action"))
    return events.unionByName(lines)


def _batches(spark: SparkSession, out_dir: str, name: str, schema: str, but: int | None = None) -> DataFrame:
    """What all batches so far, or all `but` one, have written under `name`."""
    written = sinks.current_versions(spark, out_dir, f"{name}/")
    folders = [folder for batch, folder in written.items() if batch != f"{name}/{but}"]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _record(spark: SparkSession, out_dir: str, name: str, batch_id: int, df: DataFrame) -> None:
    sinks.make_current(spark, out_dir, f"{name}/{batch_id}", sinks.write_version(out_dir, name, df))


def _news(batch: DataFrame, batch_id: int) -> DataFrame:
    """One row of NEWS per version in a batch of arrivals."""
    header = F.when((F.col("line_no") == 1) & is_report_file(F.col("file_name")), F.col("line"))
    is_logged = F.coalesce(F.col("action").isin("added", "revised"), F.lit(False))
    return batch.groupBy(*VERSION_KEY).agg(
        F.collect_set("action").alias("actions"), F.max(is_logged).alias("logged"), F.count("line_no").alias("lines"),
        F.max(header).alias("header"), F.lit(batch_id).cast("bigint").alias("batch"),
    )


def _in_batch(arrived: DataFrame, batch_id: int) -> DataFrame:
    """The report versions of a batch: header, whether lines can be parsed now (`ready`), and whether earlier ones waited until now (`woken`)."""
    before = F.col("batch") != batch_id
    versions = arrived.filter(is_report_file(F.col("file_name"))).groupBy(*VERSION_KEY).agg(
        F.max("header").alias("header"), F.max("logged").alias("logged"), F.max(~before).alias("here"),
        F.max(F.when(before, F.col("header"))).alias("old_header"), F.max(before & F.col("logged")).alias("was_logged"),
        F.sum(F.when(before, F.col("lines"))).alias("old_lines"),
    )
    ready, was_ready = F.col("logged") & F.col("header").isNotNull(), F.col("was_logged") & F.col("old_header").isNotNull()
    return versions.filter("here").select(
        *VERSION_KEY, strip_bom(F.col("header")).alias("header"), report_date(F.col("file_name")).alias("report_date"),
        ready.alias("ready"), (ready & ~was_ready & (F.coalesce("old_lines", F.lit(0)) > 0)).alias("woken"),
    )


def _parse_ready(spark: SparkSession, batch: DataFrame, versions: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse the lines that can be, also those that waited for this batch, and set the others of the batch aside."""
    lines = batch.filter((F.col("line_no") > 1) & (F.col("line") != "")).select(*VERSION_KEY, "line_no", "line")
    of = lambda rows, some: rows.join(small_side(some, FILE_TABLE_MAX_ROWS, bounded_by=versions), VERSION_KEY)
    waiting, woken = versions.filter("NOT ready"), versions.filter("woken")
    if not waiting.isEmpty():
        _record(spark, out_dir, WAITING, batch_id, of(lines, waiting.select(*VERSION_KEY)))
    ready = lines
    if not woken.isEmpty():
        ready = lines.unionByName(of(_batches(spark, out_dir, WAITING, LINE, but=batch_id), woken.select(*VERSION_KEY)))
    rows = parse_bound_lines(of(ready, with_layout(versions.filter("ready"))))
    _record(spark, out_dir, PARSED, batch_id, rows.select(*PARSED_COLUMNS, "fetched_at"))


def stage_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> list:
    """Bring the staged table up to date with one batch of arrivals; returns the report dates it touched."""
    _record(spark, out_dir, ARRIVED, batch_id, _news(batch, batch_id))
    arrived = _batches(spark, out_dir, ARRIVED, NEWS)
    versions = _in_batch(arrived, batch_id)
    _parse_ready(spark, batch, versions, batch_id, out_dir)
    # One value per calendar day at most.
    touched = [r["report_date"] for r in versions.select("report_date").distinct().collect()]
    if touched:
        current = current_report_versions(arrived.select(*VERSION_KEY, F.explode("actions").alias("action")))
        rows = _batches(spark, out_dir, PARSED, f"{SCHEMA}, fetched_at timestamp").filter(is_one_of("report_date", touched))
        rows = rows.join(small_side(current.select(*VERSION_KEY), FILE_TABLE_MAX_ROWS), VERSION_KEY, "left_semi").select(*PARSED_COLUMNS)
        folder = sinks.write_version(out_dir, STAGED, rows.hint("rebalance", "report_date"), partition_by="report_date")
        sinks.replace_partitions(spark, out_dir, STAGED, folder, [("report_date", d) for d in touched])
    return touched


def is_one_of(column: str, dates: list) -> Column:
    """Whether a date is among `dates`, which may hold None."""
    return F.coalesce(F.col(column).isin([d for d in dates if d is not None]), F.lit(None in dates))


def staged_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The staged table as it is now: the parsed rows of all current report files that have come whole or in part."""
    if not sinks.current_versions(spark, out_dir, f"{ARRIVED}/"):
        return spark.createDataFrame([], SCHEMA).select(*PARSED_COLUMNS)
    return spark.read.schema(SCHEMA).parquet(f"{out_dir}/{STAGED}").select(*PARSED_COLUMNS)


def matched_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per version that has an event or lines: its Lines, and whether it lacks lines or a log entry."""
    versions = _batches(spark, out_dir, ARRIVED, NEWS).groupBy(*VERSION_KEY).agg(F.sum("lines").alias("Lines"), F.max("logged").alias("logged"))
    status = F.when(~F.col("logged"), "not_logged").when(F.col("Lines") == 0, "no_lines").otherwise("complete")
    # An event of removal alone makes no version.
    return versions.filter("logged OR Lines > 0").select(*VERSION_KEY, "Lines", status.alias("Status"))
