"""Parse raw report lines into typed rows, binding columns by header name.

Each report file version has a header on line 1 in one of several layouts
(6, 8, 12 or 14 fields over the years).  The header of every version is read
once into a small per-version layout table (the positions of the five canonical
fields), which is joined back to the data lines.  The join is a broadcast when
the number of versions is small and a shuffle join otherwise; no line leaves the
JVM and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.text import csv_fields, field_at, is_bad_count, null_if_token, parse_count, strip_bom
from cumulus.operators.joins import FILE_TABLE_MAX_ROWS, small_side
from cumulus.sources.report_files import VERSION_KEY, current_report_versions

# Header names of the canonical fields, old layout first.
PROVINCE_NAMES = ("Province/State", "Province_State")
COUNTRY_NAMES = ("Country/Region", "Country_Region")
COUNT_FIELDS = ("Confirmed", "Deaths", "Active")

PARSED_COLUMNS = [
    "source", "file_name", "line_no", "report_date",
    "province_state", "country_region", "confirmed", "deaths", "active",
]


def _first_position(fields: Column, names: tuple[str, ...]) -> Column:
    positions = [F.array_position(fields, n) for n in names]
    out = positions[-1]
    for p in reversed(positions[:-1]):
        out = F.when(p > 0, p).otherwise(out)
    return out.cast("int")


def with_layout(headers: DataFrame, header: str = "header", more: tuple[str, ...] = ()) -> DataFrame:
    """Add the field count of a header line and the positions of the canonical fields, and those named in `more`, in it (0 if missing)."""
    fields = F.col("header_fields")
    return headers.withColumn("header_fields", csv_fields(F.col(header))).withColumns({
        "n_columns": F.size(fields).cast("int"),
        "pos_province": _first_position(fields, PROVINCE_NAMES),
        "pos_country": _first_position(fields, COUNTRY_NAMES),
        **{f"pos_{n.lower()}": _first_position(fields, (n,)) for n in (*COUNT_FIELDS, *more)},
    }).drop("header_fields")


def header_layouts(report_lines: DataFrame, versions: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per version: its header text, field count and canonical field positions."""
    heads = report_lines.filter(F.col("line_no") == 1).select(*VERSION_KEY, "line")
    heads = heads.join(small_side(versions, FILE_TABLE_MAX_ROWS), VERSION_KEY)
    return with_layout(heads.select(*VERSION_KEY, "report_date", strip_bom(F.col("line")).alias("header")), more=more)


def bound_data_lines(report_lines: DataFrame, versions: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Non-empty data lines (after line 1) of the given versions, with their layout attached."""
    layouts = header_layouts(report_lines, versions, more)
    data = report_lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).select(
        *VERSION_KEY, "line_no", "line"
    )
    return data.join(small_side(layouts, FILE_TABLE_MAX_ROWS, bounded_by=versions), VERSION_KEY)


def _field(pos: str) -> Column:
    return field_at(F.col("fields"), F.col(pos))


def parse_bound_lines(bound: DataFrame, keep: tuple[str, ...] = (), more: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the five canonical fields; unreadable counts and missing fields are NULL.

    The fields named in `more` follow as text, under their names in lower case.

    The typed columns leave through one generated row per line (`inline`), so
    filters that later steps place on them (ship exclusion, place keys) read the
    parsed values instead of splitting the line again for every reference.
    """
    with_fields = bound.withColumn("fields", csv_fields(F.col("line")))
    typed = F.struct(
        F.col("source").alias("source"), F.col("file_name").alias("file_name"), F.col("fetched_at").alias("fetched_at"),
        *[F.col(k).alias(k) for k in keep],
        F.col("line_no").cast("int").alias("line_no"), F.col("report_date").alias("report_date"),
        null_if_token(_field("pos_province")).alias("province_state"),
        null_if_token(_field("pos_country")).alias("country_region"),
        parse_count(_field("pos_confirmed")).alias("confirmed"),
        parse_count(_field("pos_deaths")).alias("deaths"),
        parse_count(_field("pos_active")).alias("active"),
        *[null_if_token(_field(f"pos_{n.lower()}")).alias(n.lower()) for n in more],
    )
    return with_fields.select(F.inline(F.array(typed)))


def parse_versions(report_lines: DataFrame, versions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed rows of any set of file versions (VERSION_KEY + report_date)."""
    return parse_bound_lines(bound_data_lines(report_lines, versions), keep)


def parse_report_rows(report_lines: DataFrame, file_log: DataFrame) -> DataFrame:
    """Every data line of the current report files as one typed row."""
    return parse_versions(report_lines, current_report_versions(file_log)).select(*PARSED_COLUMNS)


def parse_more_fields(report_lines: DataFrame, file_log: DataFrame, more: tuple[str, ...]) -> DataFrame:
    """The rows of `parse_report_rows` with further fields of the header, as text in lower-case columns."""
    bound = bound_data_lines(report_lines, current_report_versions(file_log), more)
    return parse_bound_lines(bound, more=more).select(*PARSED_COLUMNS, *map(str.lower, more))


def quarantine_reason(bound: DataFrame) -> DataFrame:
    """Add `reason`: 'field_count' for a wrong field count, else 'bad_number', else NULL."""
    fields = F.col("fields")
    bad = None
    for name in COUNT_FIELDS:
        test = is_bad_count(field_at(fields, F.col(f"pos_{name.lower()}")))
        bad = test if bad is None else (bad | test)
    reason = (
        F.when(F.size(fields) != F.col("n_columns"), F.lit("field_count"))
        .when(bad, F.lit("bad_number"))
    )
    return bound.withColumn("fields", csv_fields(F.col("line"))).withColumn("reason", reason)


def quarantine_bad_report_rows(report_lines: DataFrame, file_log: DataFrame) -> DataFrame:
    """Data lines of current report files with a wrong field count or an unreadable count."""
    bound = bound_data_lines(report_lines, current_report_versions(file_log))
    return (
        quarantine_reason(bound)
        .filter(F.col("reason").isNotNull())
        .select("source", "file_name", F.col("line_no").cast("int").alias("line_no"), "line", "reason")
    )
