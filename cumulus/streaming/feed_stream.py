"""Structured Streaming jobs over the arrival log and the report lines.

New events, and for staging and the dashboard new report lines too, are picked up from
their folders with `readStream` and processed with `trigger(availableNow=True)` (or any
other trigger in a long-running deployment).  `cumulus.streaming.arrivals` brings events
and lines together.

State lives in the job's folder: the stream checkpoint (offsets and commits) and tables whose current versions a manifest names.  A batch counts as applied
only once everything that follows from it has been published.  A batch that stops
before that is applied again from the start and replaces what the stopped one left, so
nothing is lost or applied twice.  There is no watermark: events of any age are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import utc_hour
from cumulus.operators.joins import FILE_TABLE_MAX_ROWS, small_side
from cumulus.plans import audits
from cumulus.plans import dashboard as dash
from cumulus.plans.publish import merge_touched_dates
from cumulus.sources import sinks
from cumulus.sources.report_files import VERSION_KEY
from cumulus.sources.tables import read_table
from cumulus.streaming import arrivals


# Bytes of input a batch takes at a time.  A batch costs some seconds whatever it holds, so small files share one.
BATCH_SIZE = 1 << 30


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A streaming read of the Parquet table `name` in `folder`; each new file is new data.

    The table may be one file `<name>.parquet` or a folder of that name holding
    part files (how an appended log grows); batches take files of up to BATCH_SIZE bytes together.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_SIZE)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in `checkpoint`."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _current_or_none(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    folder = sinks.current_version(spark, root, name)
    return None if folder is None else spark.read.parquet(folder)


# --- late-file alerts -----------------------------------------------------------------------

def stream_late_file_alerts(spark: SparkSession, folder: str, out_dir: str, min_days: int = 2) -> DataFrame:
    """Append one alert per late report-file version to a Parquet sink; returns the sink's rows."""
    late = audits.late_report_files(table_stream(spark, folder, "file_log"), min_days)
    alerts = late.dropDuplicates(["source", "file_name", "fetched_at", "action"])
    run_available(alerts.writeStream.format("parquet").option("path", f"{out_dir}/alerts").outputMode("append"),
                  f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/alerts")


# --- staging of file versions ---------------------------------------------------------------

def _run_staging(spark: SparkSession, folder: str, out_dir: str, after=None) -> None:
    """Stage all that is new in both tables; `after` gets the report dates that each batch touched."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = arrivals.stage_batch(spark, batch, batch_id, out_dir)
        if after is not None:
            after(touched)

    arriving = arrivals.arrivals(table_stream(spark, folder, "file_log"), table_stream(spark, folder, "report_lines"))
    run_available(arriving.writeStream.foreachBatch(apply), f"{out_dir}/{arrivals.CHECKPOINT}")


def stream_stage_report_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Stage report file versions as the log and the lines stream in; returns the staged rows."""
    _run_staging(spark, folder, out_dir)
    return arrivals.staged_rows(spark, out_dir)


def stream_match_file_arrivals(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Stage as above; returns every file version with its number of lines and what it lacks."""
    _run_staging(spark, folder, out_dir)
    return arrivals.matched_versions(spark, out_dir)


# --- streaming refresh of the dashboard tables ----------------------------------------------

def stream_refresh_dashboard(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Keep country_daily, country_latest and daily_total current as events and lines stream in.

    Each batch stages its file versions, recomputes the country totals of the
    report dates it touched from the staged rows, merges them into the stored
    country_daily table (deltas of changed countries recomputed), and publishes
    all three tables.  Returns the current daily_total.
    """
    places, continents = read_table(spark, folder, "place_lookup"), read_table(spark, folder, "continent_lookup")
    geo = dash.geo_lookup(places, continents)

    def publish(touched: list) -> None:
        staged = arrivals.staged_rows(spark, out_dir).filter(arrivals.is_one_of("report_date", touched))
        cleaned = dash.clean_reports(dash.ingest_parsed(staged), geo)
        fresh = dash.grouped_sum0(cleaned.filter(F.col("Country_Region").isNotNull()), ["Date", "Country_Region"])
        stored = _current_or_none(spark, out_dir, "country_daily")
        dates = spark.createDataFrame([(d,) for d in touched], "Date date")
        merged = merge_touched_dates(_empty_daily(spark) if stored is None else stored, fresh, dates, geo)
        daily = spark.read.parquet(sinks.publish_version(spark, out_dir, "country_daily", merged))
        for name, table in (("country_daily", daily), ("country_latest", dash.country_latest(daily)), ("daily_total", dash.world_totals(daily))):
            sinks.publish_folder(spark, out_dir, name, sinks.write_version(out_dir, name, table))

    _run_staging(spark, folder, out_dir, publish)
    if _current_or_none(spark, out_dir, "country_daily") is None:
        return dash.world_totals(_empty_daily(spark))
    return spark.read.parquet(f"{out_dir}/daily_total")


def _empty_daily(spark: SparkSession) -> DataFrame:
    schema = ("Date date, Country_Region string, Confirmed bigint, Deaths bigint, Active bigint, New_cases bigint, "
              "New_deaths bigint, iso3 string, Population bigint, Lat double, Long double, Continent string")
    return spark.createDataFrame([], schema)


# --- arrival monitor ------------------------------------------------------------------------

SEEN = "seen_events"
COUNTS = "arrival_counts"


def stream_arrival_monitor(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Per desk folder and UTC hour: distinct events by action and the lines they brought."""
    report_lines = read_table(spark, folder, "report_lines")

    def apply(batch: DataFrame, batch_id: int) -> None:
        events = batch.select("source", "file_name", "fetched_at", "action").dropDuplicates()
        seen = _current_or_none(spark, out_dir, SEEN)
        if seen is not None:
            events = events.join(seen, ["source", "file_name", "fetched_at", "action"], "left_anti")
        all_seen = events if seen is None else seen.unionByName(events)
        seen_path = sinks.write_version(out_dir, SEEN, all_seen)
        all_seen = spark.read.parquet(seen_path).withColumn("Hour", utc_hour(F.col("fetched_at")))
        hours = events.select("source", utc_hour(F.col("fetched_at")).alias("Hour")).distinct()
        in_hours = all_seen.join(hours, ["source", "Hour"], "left_semi")
        counts = in_hours.groupBy("source", "Hour").agg(
            *[F.count(F.when(F.col("action") == a, 1)).alias(a.capitalize()) for a in ("added", "revised", "removed")]
        )
        keys = in_hours.select(*VERSION_KEY, "Hour").distinct()
        lines = (
            report_lines.join(small_side(keys, FILE_TABLE_MAX_ROWS), VERSION_KEY)
            .groupBy("source", "Hour").agg(F.count(F.lit(1)).alias("Lines"))
        )
        fresh = counts.join(lines, ["source", "Hour"], "left").withColumn(
            "Lines", F.coalesce(F.col("Lines"), F.lit(0)).cast("bigint")
        )
        prior = _current_or_none(spark, out_dir, COUNTS)
        merged = fresh if prior is None else prior.join(hours, ["source", "Hour"], "left_anti").unionByName(fresh)
        sinks.publish_version(spark, out_dir, COUNTS, merged.select("source", "Hour", "Added", "Revised", "Removed", "Lines"))
        sinks.make_current(spark, out_dir, SEEN, seen_path)

    run_available(table_stream(spark, folder, "file_log").writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")
    out = _current_or_none(spark, out_dir, COUNTS)
    if out is None:
        return spark.createDataFrame([], "source string, Hour timestamp, Added bigint, Revised bigint, "
                                         "Removed bigint, Lines bigint")
    return out

