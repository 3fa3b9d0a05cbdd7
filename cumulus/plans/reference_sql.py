"""Reference SQL (DuckDB dialect) stating what the main queries return.

The feed tables are registered as views under their own names, with the session
time zone set to UTC.  The statements are built from shared common-table
expressions, each a constant named for what it computes; the tests run them
next to the Spark jobs and compare the rows.
"""

from __future__ import annotations

# Each file's current event: latest fetched_at; at equal instants removed > revised > added.
CURRENT_EVENTS = """
events AS (SELECT DISTINCT source, file_name, fetched_at, action FROM file_log),
ranked_events AS (
  SELECT *, row_number() OVER (PARTITION BY source, file_name ORDER BY fetched_at DESC,
    CASE action WHEN 'removed' THEN 2 WHEN 'revised' THEN 1 WHEN 'added' THEN 0 ELSE -1 END DESC) AS rn
  FROM events),
inventory AS (
  SELECT source, file_name, fetched_at, action,
         ends_with(file_name, '.csv') AS is_report,
         CASE WHEN regexp_full_match(file_name, '[0-9]{2}-[0-9]{2}-[0-9]{4}\\.csv')
              THEN try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE END AS report_date
  FROM ranked_events WHERE rn = 1 AND action <> 'removed'),
versions AS (SELECT source, file_name, fetched_at, report_date FROM inventory WHERE is_report)
"""

# Lines of the file versions in `versions` split into unquoted fields; headers bound by name.
LINE_PARSE = """
lines AS (
  SELECT l.source, l.file_name, l.fetched_at, l.line_no, l.line, v.report_date,
         list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM report_lines l JOIN versions v USING (source, file_name, fetched_at)),
headers AS (
  SELECT source, file_name, fetched_at, regexp_replace(line, '^' || chr(65279), '') AS header,
         list_transform(regexp_extract_all(',' || regexp_replace(line, '^' || chr(65279), ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS hf
  FROM lines WHERE line_no = 1),
layouts AS (
  SELECT source, file_name, fetched_at, header, len(hf) AS n_columns,
    coalesce(nullif(list_position(hf, 'Province/State'), 0), list_position(hf, 'Province_State'), 0) AS p_prov,
    coalesce(nullif(list_position(hf, 'Country/Region'), 0), list_position(hf, 'Country_Region'), 0) AS p_ctry,
    coalesce(list_position(hf, 'Confirmed'), 0) AS p_conf,
    coalesce(list_position(hf, 'Deaths'), 0) AS p_dead,
    coalesce(list_position(hf, 'Active'), 0) AS p_act,
    coalesce(list_position(hf, 'FIPS'), 0) AS p_fips,
    coalesce(list_position(hf, 'Admin2'), 0) AS p_county,
    coalesce(list_position(hf, 'Recovered'), 0) AS p_rec
  FROM headers),
cells AS (
  SELECT d.source, d.file_name, d.fetched_at, d.line_no, d.line, d.report_date, d.fields, h.n_columns,
    CASE WHEN h.p_prov > 0 THEN d.fields[h.p_prov] END AS c_prov,
    CASE WHEN h.p_ctry > 0 THEN d.fields[h.p_ctry] END AS c_ctry,
    CASE WHEN h.p_conf > 0 THEN d.fields[h.p_conf] END AS c_conf,
    CASE WHEN h.p_dead > 0 THEN d.fields[h.p_dead] END AS c_dead,
    CASE WHEN h.p_act > 0 THEN d.fields[h.p_act] END AS c_act,
    CASE WHEN h.p_fips > 0 THEN d.fields[h.p_fips] END AS c_fips,
    CASE WHEN h.p_county > 0 THEN d.fields[h.p_county] END AS c_county,
    CASE WHEN h.p_rec > 0 THEN d.fields[h.p_rec] END AS c_rec
  FROM lines d JOIN layouts h USING (source, file_name, fetched_at)
  WHERE d.line_no > 1 AND d.line <> ''),
parsed AS (
  SELECT source, file_name, fetched_at, line_no::INTEGER AS line_no, report_date,
    CASE WHEN c_prov IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE c_prov END AS province_state,
    CASE WHEN c_ctry IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE c_ctry END AS country_region,
    TRY_CAST(CASE WHEN regexp_full_match(c_conf, '[+-]?[0-9]+(\\.0*)?') THEN regexp_extract(c_conf, '^([+-]?[0-9]+)', 1) END AS BIGINT) AS confirmed,
    TRY_CAST(CASE WHEN regexp_full_match(c_dead, '[+-]?[0-9]+(\\.0*)?') THEN regexp_extract(c_dead, '^([+-]?[0-9]+)', 1) END AS BIGINT) AS deaths,
    TRY_CAST(CASE WHEN regexp_full_match(c_act, '[+-]?[0-9]+(\\.0*)?') THEN regexp_extract(c_act, '^([+-]?[0-9]+)', 1) END AS BIGINT) AS active,
    CASE WHEN c_fips IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE c_fips END AS fips,
    CASE WHEN c_county IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE c_county END AS admin2,
    TRY_CAST(CASE WHEN regexp_full_match(c_rec, '[+-]?[0-9]+(\\.0*)?') THEN regexp_extract(c_rec, '^([+-]?[0-9]+)', 1) END AS BIGINT) AS recovered
  FROM cells)
"""

# Lines of current report files, parsed.
PARSED_ROWS = CURRENT_EVENTS + "," + LINE_PARSE

# Every added or revised version of a report file (name ending in .csv), each instant once.
REPORT_VERSIONS = """
events AS (SELECT DISTINCT source, file_name, fetched_at, action FROM file_log),
versions AS (
  SELECT source, file_name, fetched_at, bool_or(action = 'revised') AS is_revision,
         CASE WHEN regexp_full_match(file_name, '[0-9]{2}-[0-9]{2}-[0-9]{4}\\.csv')
              THEN try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE END AS report_date
  FROM events WHERE action IN ('added', 'revised') AND ends_with(file_name, '.csv')
  GROUP BY source, file_name, fetched_at)
"""

# Per parsed version: summed counts (0 when none) and data rows.
VERSION_TOTALS = REPORT_VERSIONS + "," + LINE_PARSE + """,
totals AS (
  SELECT source, file_name, fetched_at, coalesce(sum(confirmed), 0) AS c, coalesce(sum(deaths), 0) AS d,
         count(*) AS n
  FROM parsed GROUP BY source, file_name, fetched_at)
"""

# The place dimension with the key repair and the continent join.
GEO = """
geo AS (
  SELECT p.iso3,
         CASE WHEN p.combined_key = 'Northwest Territories,Canada' THEN 'Northwest Territories, Canada' ELSE p.combined_key END AS Combined_Key,
         p.population::BIGINT AS Population, p.lat::DOUBLE AS Lat, p.long_::DOUBLE AS Long, c.continent AS Continent
  FROM place_lookup p LEFT JOIN continent_lookup c ON p.iso3 = c.iso3)
"""

# Raw report rows summed per date and raw labels, then cleaned and located.
CLEANED = PARSED_ROWS + "," + GEO + """,
raw AS (
  SELECT country_region AS Country_Region, province_state AS Province_State,
         coalesce(sum(confirmed), 0)::BIGINT AS Confirmed, coalesce(sum(deaths), 0)::BIGINT AS Deaths,
         coalesce(sum(active), 0)::BIGINT AS Active, report_date AS Date
  FROM parsed GROUP BY report_date, country_region, province_state),
kept AS (
  SELECT * FROM raw
  WHERE NOT coalesce(Province_State LIKE '%Grand Princess%' OR Province_State LIKE '%Diamond Princess%'
                     OR Province_State LIKE '%Cruise Ship%', false)
    AND NOT coalesce(Country_Region LIKE '%Grand Princess%' OR Country_Region LIKE '%Diamond Princess%'
                     OR Country_Region LIKE '%MS Zaandam%' OR Country_Region LIKE '%Summer Olympics 2020%', false)),
recoded AS (
  SELECT Date, Confirmed, Deaths, Active,
    CASE WHEN Country_Region IN ('Mainland China', 'Macau', 'Hong Kong') THEN 'China'
         WHEN Country_Region = 'South Korea' THEN 'Korea, South'
         WHEN Country_Region = 'Iran (Islamic Republic of)' THEN 'Iran'
         WHEN Country_Region = 'UK' THEN 'United Kingdom' ELSE Country_Region END AS Country_Region,
    CASE WHEN Province_State IN ('Unknown', 'Recovered', 'Repatriated Travellers', 'Port Quarantine', 'External territories') THEN NULL
         WHEN Province_State IN ('London, ON', 'Toronto, ON') THEN 'Ontario'
         WHEN Province_State IN ('Denmark', 'France', 'Netherlands', 'Taiwan', 'UK', 'United Kingdom') THEN ''
         ELSE Province_State END AS Province_State
  FROM kept),
keyed AS (
  SELECT *, CASE WHEN coalesce(Province_State, '') = '' THEN Country_Region
                 ELSE Province_State || ', ' || Country_Region END AS Combined_Key
  FROM recoded),
cleaned AS (
  SELECT k.Date, k.Province_State, k.Country_Region, g.Continent, g.Lat, g.Long, k.Confirmed, k.Deaths, k.Active,
         k.Combined_Key, g.Population,
         CASE WHEN g.Population IS NULL OR g.Population = 0 THEN NULL ELSE k.Confirmed / (g.Population / 100000.0) END AS Incidence_Rate,
         CASE WHEN k.Confirmed = 0 THEN NULL ELSE k.Deaths / k.Confirmed * 100.0 END AS Case_Fatality_pc
  FROM keyed k JOIN geo g ON k.Combined_Key = g.Combined_Key
  WHERE g.Lat IS NOT NULL)
"""

# Per country and date, with deltas and one geography row per country key.
DAILY = CLEANED + """,
summed AS (
  SELECT Date, Country_Region, coalesce(sum(Confirmed), 0)::BIGINT AS Confirmed,
         coalesce(sum(Deaths), 0)::BIGINT AS Deaths, coalesce(sum(Active), 0)::BIGINT AS Active
  FROM cleaned WHERE Country_Region IS NOT NULL GROUP BY Date, Country_Region),
country_geo AS (
  SELECT Combined_Key, iso3, Population, Lat, Long, Continent FROM (
    SELECT *, row_number() OVER (PARTITION BY Combined_Key ORDER BY Population NULLS LAST, Lat NULLS LAST,
                                 Long NULLS LAST, Continent NULLS LAST, iso3 NULLS LAST) AS rn
    FROM geo WHERE Combined_Key IS NOT NULL) WHERE rn = 1),
daily AS (
  SELECT s.Date, s.Country_Region, s.Confirmed, s.Deaths, s.Active,
         s.Confirmed - lag(s.Confirmed) OVER w AS New_cases,
         s.Deaths - lag(s.Deaths) OVER w AS New_deaths,
         g.iso3, g.Population, g.Lat, g.Long, g.Continent
  FROM summed s LEFT JOIN country_geo g ON s.Country_Region = g.Combined_Key
  WINDOW w AS (PARTITION BY s.Country_Region ORDER BY s.Date))
"""

REPORT_FILE_INVENTORY = "WITH " + CURRENT_EVENTS + """
SELECT source, file_name, fetched_at, action, is_report, CASE WHEN is_report THEN report_date END AS report_date
FROM inventory"""

PARSE_REPORT_ROWS = "WITH " + PARSED_ROWS + """
SELECT source, file_name, line_no, report_date, province_state, country_region, confirmed, deaths, active FROM parsed"""

BUILD_GEO_LOOKUP = "WITH " + GEO + "SELECT iso3, Combined_Key, Population, Lat, Long, Continent FROM geo"

INGEST_DAILY_REPORTS = "WITH " + CLEANED + "SELECT * FROM raw"

CLEAN_DAILY_REPORTS = "WITH " + CLEANED + "SELECT * FROM cleaned"

COUNTRY_DAILY_SERIES = "WITH " + DAILY + "SELECT * FROM daily"

# Latest figures per country, with the 7- and 28-report lookbacks.
LATEST = DAILY + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY Country_Region ORDER BY Date DESC) AS rn FROM daily),
agg AS (
  SELECT Country_Region,
         arg_max(Confirmed, Date) FILTER (WHERE Confirmed IS NOT NULL) AS Confirmed,
         arg_max(Deaths, Date) FILTER (WHERE Deaths IS NOT NULL) AS Deaths,
         arg_max(Active, Date) FILTER (WHERE Active IS NOT NULL) AS Active,
         any_value(iso3) AS iso3, any_value(Population) AS Population, any_value(Lat) AS Lat,
         any_value(Long) AS Long, any_value(Continent) AS Continent,
         max(CASE WHEN rn = 8 THEN Confirmed END) AS Confirmed_last_week,
         max(CASE WHEN rn = 8 THEN Deaths END) AS Deaths_last_week,
         max(CASE WHEN rn = 29 THEN Confirmed END) AS Confirmed_last_month,
         max(CASE WHEN rn = 29 THEN Deaths END) AS Deaths_last_month
  FROM ranked GROUP BY Country_Region),
latest AS (
SELECT Country_Region, Confirmed, Deaths, Active,
       CASE WHEN Confirmed = 0 THEN NULL ELSE Deaths / (Confirmed / 100.0) END AS Deaths_per_100,
       iso3, Population, Lat, Long, Continent,
       CASE WHEN Population IS NULL OR Population = 0 THEN NULL ELSE Confirmed / (Population / 1000000.0) END AS Cases_per_million,
       Confirmed_last_week, Deaths_last_week,
       Confirmed - Confirmed_last_week AS New_cases_last_week, Deaths - Deaths_last_week AS New_deaths_last_week,
       Confirmed_last_month, Deaths_last_month,
       Confirmed - Confirmed_last_month AS New_cases_last_month, Deaths - Deaths_last_month AS New_deaths_last_month
FROM agg)
"""

COUNTRY_LATEST_SUMMARY = "WITH " + LATEST + "SELECT * FROM latest"

WORLD_DAILY_TOTALS = "WITH " + DAILY + """
SELECT Date, coalesce(sum(Confirmed), 0)::BIGINT AS Confirmed, coalesce(sum(Deaths), 0)::BIGINT AS Deaths,
       coalesce(sum(Active), 0)::BIGINT AS Active, coalesce(sum(New_cases), 0)::BIGINT AS New_cases,
       coalesce(sum(New_deaths), 0)::BIGINT AS New_deaths,
       CASE WHEN sum(Confirmed) = 0 THEN NULL ELSE sum(Deaths) / (sum(Confirmed) / 100.0) END AS Deaths_per_100,
       count(*) AS No_countries
FROM daily GROUP BY Date"""

PROVINCE_DAILY_SERIES = "WITH " + CLEANED + """,
s AS (SELECT Date, Combined_Key, coalesce(sum(Confirmed), 0)::BIGINT AS Confirmed,
             coalesce(sum(Deaths), 0)::BIGINT AS Deaths, coalesce(sum(Active), 0)::BIGINT AS Active
      FROM cleaned GROUP BY Date, Combined_Key)
SELECT Date, Combined_Key, Confirmed, Deaths, Active,
       Confirmed - lag(Confirmed) OVER w AS New_cases, Deaths - lag(Deaths) OVER w AS New_deaths
FROM s WINDOW w AS (PARTITION BY Combined_Key ORDER BY Date)"""

QUARANTINE_BAD_REPORT_ROWS = "WITH " + PARSED_ROWS + """
SELECT * FROM (
SELECT source, file_name, line_no::INTEGER AS line_no, line,
  CASE WHEN len(fields) <> n_columns THEN 'field_count'
       WHEN (c_conf IS NOT NULL AND NOT regexp_full_match(c_conf, '(|NA|N/A|n/a|NULL|null|NaN|nan|-NaN|-nan|None|<NA>|#N/A|#NA)')
             AND TRY_CAST(CASE WHEN regexp_full_match(c_conf, '[+-]?[0-9]+(\\.0*)?') THEN regexp_extract(c_conf, '^([+-]?[0-9]+)', 1) END AS BIGINT) IS NULL)
         OR (c_dead IS NOT NULL AND NOT regexp_full_match(c_dead, '(|NA|N/A|n/a|NULL|null|NaN|nan|-NaN|-nan|None|<NA>|#N/A|#NA)')
             AND TRY_CAST(CASE WHEN regexp_full_match(c_dead, '[+-]?[0-9]+(\\.0*)?') THEN regexp_extract(c_dead, '^([+-]?[0-9]+)', 1) END AS BIGINT) IS NULL)
         OR (c_act IS NOT NULL AND NOT regexp_full_match(c_act, '(|NA|N/A|n/a|NULL|null|NaN|nan|-NaN|-nan|None|<NA>|#N/A|#NA)')
             AND TRY_CAST(CASE WHEN regexp_full_match(c_act, '[+-]?[0-9]+(\\.0*)?') THEN regexp_extract(c_act, '^([+-]?[0-9]+)', 1) END AS BIGINT) IS NULL)
       THEN 'bad_number' END AS reason
FROM cells) WHERE reason IS NOT NULL"""

REPORT_LAYOUT_CENSUS = "WITH " + PARSED_ROWS + """
SELECT h.header, any_value(h.n_columns)::INTEGER AS n_columns, count(*) AS n_files,
       min(v.report_date) AS first_date, max(v.report_date) AS last_date
FROM layouts h JOIN versions v USING (source, file_name, fetched_at) GROUP BY h.header"""

LATE_REPORT_FILES = "WITH " + CURRENT_EVENTS + """,
dated AS (
  SELECT DISTINCT source, file_name, fetched_at, action,
         try_strptime(substr(file_name, 1, 10), '%m-%d-%Y')::DATE AS report_date
  FROM events WHERE action IN ('added', 'revised')
    AND regexp_full_match(file_name, '[0-9]{2}-[0-9]{2}-[0-9]{4}\\.csv'))
SELECT source, file_name, fetched_at, report_date, action,
       (fetched_at::DATE - report_date)::INTEGER AS days_late
FROM dated WHERE (fetched_at::DATE - report_date) >= 2"""

MISSING_REPORT_DATES = "WITH " + CURRENT_EVENTS + """,
present AS (SELECT DISTINCT report_date AS d FROM inventory WHERE is_report AND report_date IS NOT NULL),
cal AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM present)
SELECT c.d AS missing_date, (SELECT max(p.d) FROM present p WHERE p.d < c.d) AS prev_date
FROM cal c WHERE c.d NOT IN (SELECT d FROM present)"""

DUPLICATE_LOOKUP_KEYS = """
WITH k AS (SELECT CASE WHEN combined_key = 'Northwest Territories,Canada' THEN 'Northwest Territories, Canada'
                       ELSE combined_key END AS Combined_Key, uid, population FROM place_lookup)
SELECT Combined_Key, count(*) AS n_rows, list_sort(list(uid)) AS uids,
       (count(population) = count(*) AND min(population) = max(population)) AS same_population
FROM k GROUP BY Combined_Key HAVING count(*) >= 2"""

NEGATIVE_NEW_CASE_DAYS = "WITH " + DAILY + """
SELECT Date, Country_Region, Confirmed, New_cases, New_deaths FROM daily WHERE New_cases < 0 OR New_deaths < 0"""

COUNTRY_REPORTING_GAPS = "WITH " + DAILY + """,
g AS (SELECT Country_Region, lag(Date) OVER (PARTITION BY Country_Region ORDER BY Date) AS prev_date, Date FROM daily)
SELECT Country_Region, prev_date, Date, (Date - prev_date)::INTEGER AS gap_days FROM g WHERE Date - prev_date > 1"""

STOPPED_REPORTING_COUNTRIES = "WITH " + DAILY + """,
c AS (SELECT Country_Region, max(Date) AS last_date, arg_max(Confirmed, Date) AS Confirmed FROM daily GROUP BY Country_Region)
SELECT Country_Region, last_date, ((SELECT max(Date) FROM daily) - last_date)::INTEGER AS days_silent, Confirmed
FROM c WHERE last_date < (SELECT max(Date) FROM daily)"""

ROLLING_WEEK_NEW_CASES = "WITH " + DAILY + """
SELECT Country_Region, Date, avg(New_cases) OVER w AS New_cases_7d_avg, avg(New_deaths) OVER w AS New_deaths_7d_avg,
       (count(*) OVER w)::INTEGER AS Rows_in_window
FROM daily WINDOW w AS (PARTITION BY Country_Region ORDER BY Date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

COUNTRY_FIRST_CASE_DATES = "WITH " + DAILY + """
SELECT Country_Region, min(Date) AS First_report, min(Date) FILTER (WHERE Confirmed > 0) AS First_case,
       min(Date) FILTER (WHERE Deaths > 0) AS First_death
FROM daily GROUP BY Country_Region"""

COUNTRY_MONTHLY_SUMMARY = "WITH " + DAILY + """
SELECT Country_Region, date_trunc('month', Date)::DATE AS Month, max(Date) AS Last_date,
       arg_max(Confirmed, Date) AS Confirmed, arg_max(Deaths, Date) AS Deaths, arg_max(Active, Date) AS Active,
       sum(New_cases)::BIGINT AS New_cases, sum(New_deaths)::BIGINT AS New_deaths
FROM daily GROUP BY Country_Region, date_trunc('month', Date)"""

CONTINENT_DAILY_TOTALS = "WITH " + DAILY + """
SELECT Date, Continent, coalesce(sum(Confirmed), 0)::BIGINT AS Confirmed, coalesce(sum(Deaths), 0)::BIGINT AS Deaths,
       coalesce(sum(New_cases), 0)::BIGINT AS New_cases, coalesce(sum(New_deaths), 0)::BIGINT AS New_deaths,
       count(*) AS No_countries
FROM daily GROUP BY Date, Continent"""

DAILY_COUNTRY_RANK = "WITH " + DAILY + """,
r AS (SELECT Date, (rank() OVER (PARTITION BY Date ORDER BY Confirmed DESC))::INTEGER AS Rank, Country_Region,
             Confirmed, New_cases, sum(Confirmed) OVER (PARTITION BY Date) AS total FROM daily)
SELECT Date, Rank, Country_Region, Confirmed, New_cases,
       CASE WHEN total = 0 THEN NULL ELSE 100.0 * Confirmed / total END AS Share_pct
FROM r WHERE Rank <= 10"""

# Every calendar day of each country's span, counts carried forward, with deltas.
CALENDAR = DAILY + """,
span AS (SELECT Country_Region, min(Date) AS a, max(Date) AS b FROM daily GROUP BY Country_Region),
days AS (SELECT Country_Region, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS Date FROM span),
f AS (
  SELECT d.Country_Region, d.Date, x.Date IS NOT NULL AS Reported,
         last_value(x.Confirmed IGNORE NULLS) OVER w AS Confirmed, last_value(x.Deaths IGNORE NULLS) OVER w AS Deaths
  FROM days d LEFT JOIN daily x USING (Country_Region, Date)
  WINDOW w AS (PARTITION BY d.Country_Region ORDER BY d.Date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
calendar AS (
  SELECT Country_Region, Date, Reported, Confirmed, Deaths,
         Confirmed - lag(Confirmed) OVER w AS New_cases, Deaths - lag(Deaths) OVER w AS New_deaths
  FROM f WINDOW w AS (PARTITION BY Country_Region ORDER BY Date))
"""

CALENDAR_FILLED_COUNTRY_SERIES = "WITH " + CALENDAR + "SELECT * FROM calendar"

CONTINENT_MONTHLY_PIVOT = "WITH " + DAILY + """
SELECT date_trunc('month', Date)::DATE AS Month,
  coalesce(sum(New_cases) FILTER (WHERE Continent = 'Africa'), 0)::BIGINT AS Africa,
  coalesce(sum(New_cases) FILTER (WHERE Continent = 'Asia'), 0)::BIGINT AS Asia,
  coalesce(sum(New_cases) FILTER (WHERE Continent = 'Europe'), 0)::BIGINT AS Europe,
  coalesce(sum(New_cases) FILTER (WHERE Continent = 'North America'), 0)::BIGINT AS North_America,
  coalesce(sum(New_cases) FILTER (WHERE Continent = 'South America'), 0)::BIGINT AS South_America,
  coalesce(sum(New_cases) FILTER (WHERE Continent = 'Oceania'), 0)::BIGINT AS Oceania,
  coalesce(sum(New_cases) FILTER (WHERE Continent = 'Antarctica'), 0)::BIGINT AS Antarctica,
  coalesce(sum(New_cases) FILTER (WHERE Continent IS NULL OR Continent NOT IN
    ('Africa', 'Asia', 'Europe', 'North America', 'South America', 'Oceania', 'Antarctica')), 0)::BIGINT AS Unknown,
  coalesce(sum(New_cases), 0)::BIGINT AS World
FROM daily GROUP BY date_trunc('month', Date)"""

CONTINENT_COUNTRY_ROLLUP = "WITH " + DAILY + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY Country_Region ORDER BY Date DESC) AS rn FROM daily),
latest AS (
  SELECT Country_Region, any_value(Continent) AS Continent, any_value(Population) AS Population,
         arg_max(Confirmed, Date) AS Confirmed, arg_max(Deaths, Date) AS Deaths,
         arg_max(Confirmed, Date) - max(CASE WHEN rn = 8 THEN Confirmed END) AS New_cases_last_week
  FROM ranked GROUP BY Country_Region),
g AS (
  SELECT CASE grouping(Continent, Country_Region) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'world' END AS Level,
         Continent, Country_Region, count(*) AS Countries,
         coalesce(sum(Confirmed), 0)::BIGINT AS Confirmed, coalesce(sum(Deaths), 0)::BIGINT AS Deaths,
         coalesce(sum(New_cases_last_week), 0)::BIGINT AS New_cases_last_week, coalesce(sum(Population), 0)::BIGINT AS Population
  FROM latest GROUP BY ROLLUP (Continent, Country_Region))
SELECT *, CASE WHEN Confirmed = 0 THEN NULL ELSE Deaths / (Confirmed / 100.0) END AS Deaths_per_100 FROM g"""


# Data lines of current report files with their quarantine reason (NULL when the line is fine).
REASONS = PARSED_ROWS + """,
reasons AS (
  SELECT source, file_name, fetched_at, line_no, line,
    CASE WHEN len(fields) <> n_columns THEN 'field_count'
         WHEN (c_conf IS NOT NULL AND NOT regexp_full_match(c_conf, '(|NA|N/A|n/a|NULL|null|NaN|nan|-NaN|-nan|None|<NA>|#N/A|#NA)')
               AND TRY_CAST(CASE WHEN regexp_full_match(c_conf, '[+-]?[0-9]+(\\.0*)?') THEN regexp_extract(c_conf, '^([+-]?[0-9]+)', 1) END AS BIGINT) IS NULL)
           OR (c_dead IS NOT NULL AND NOT regexp_full_match(c_dead, '(|NA|N/A|n/a|NULL|null|NaN|nan|-NaN|-nan|None|<NA>|#N/A|#NA)')
               AND TRY_CAST(CASE WHEN regexp_full_match(c_dead, '[+-]?[0-9]+(\\.0*)?') THEN regexp_extract(c_dead, '^([+-]?[0-9]+)', 1) END AS BIGINT) IS NULL)
           OR (c_act IS NOT NULL AND NOT regexp_full_match(c_act, '(|NA|N/A|n/a|NULL|null|NaN|nan|-NaN|-nan|None|<NA>|#N/A|#NA)')
               AND TRY_CAST(CASE WHEN regexp_full_match(c_act, '[+-]?[0-9]+(\\.0*)?') THEN regexp_extract(c_act, '^([+-]?[0-9]+)', 1) END AS BIGINT) IS NULL)
         THEN 'bad_number' END AS reason
  FROM cells)
"""

VALIDATE_REPORT_FILES = "WITH " + REASONS + """,
per_version AS (SELECT source, file_name, fetched_at, count(*) AS n_data_lines, count(reason) AS n_bad_lines
                FROM reasons GROUP BY source, file_name, fetched_at)
SELECT v.source, v.file_name, v.report_date, h.n_columns::INTEGER AS n_columns,
       (h.p_prov > 0 AND h.p_ctry > 0 AND h.p_conf > 0 AND h.p_dead > 0) AS layout_ok,
       (h.p_act > 0) AS has_active, v.report_date IS NOT NULL AS date_ok,
       coalesce(p.n_data_lines, 0)::BIGINT AS n_data_lines, coalesce(p.n_bad_lines, 0)::BIGINT AS n_bad_lines
FROM versions v LEFT JOIN layouts h USING (source, file_name, fetched_at)
LEFT JOIN per_version p USING (source, file_name, fetched_at)"""

DUPLICATE_REPORT_LINES = "WITH " + PARSED_ROWS + """
SELECT source, file_name, line, count(*) AS n_copies, min(line_no)::INTEGER AS first_line_no
FROM lines WHERE line_no > 1 AND line <> '' GROUP BY source, file_name, line HAVING count(*) > 1"""

REPORT_ARRIVAL_LAG_STATS = "WITH " + CURRENT_EVENTS + """,
firsts AS (SELECT source, file_name, min(fetched_at) AS first_at FROM events
           WHERE action IN ('added', 'revised') GROUP BY source, file_name),
lags AS (
  SELECT i.source, (epoch_us(f.first_at) - epoch_us(i.report_date::TIMESTAMP)) / 3.6e9 AS lag_hours
  FROM inventory i JOIN firsts f USING (source, file_name)
  WHERE i.is_report AND i.report_date IS NOT NULL)
SELECT source, count(*) AS Files, min(lag_hours) AS Min_lag, median(lag_hours) AS Median_lag,
       max(lag_hours) AS Max_lag, count(*) FILTER (WHERE lag_hours > 48) AS Over_48h
FROM lags GROUP BY source"""

CROSS_SOURCE_DISAGREEMENT = "WITH " + PARSED_ROWS + """,
per_source AS (
  SELECT report_date, country_region, province_state, source,
         coalesce(sum(confirmed), 0) AS c, coalesce(sum(deaths), 0) AS d
  FROM parsed GROUP BY report_date, country_region, province_state, source)
SELECT report_date, country_region, province_state, count(*) AS Sources,
       min(c)::BIGINT AS Min_confirmed, max(c)::BIGINT AS Max_confirmed, min(d)::BIGINT AS Min_deaths, max(d)::BIGINT AS Max_deaths
FROM per_source GROUP BY report_date, country_region, province_state
HAVING count(*) >= 2 AND (min(c) <> max(c) OR min(d) <> max(d))"""

EXCLUDED_SHIP_ROWS = "WITH " + CLEANED + """
SELECT * FROM raw
WHERE coalesce(Province_State LIKE '%Grand Princess%' OR Province_State LIKE '%Diamond Princess%'
               OR Province_State LIKE '%Cruise Ship%', false)
   OR coalesce(Country_Region LIKE '%Grand Princess%' OR Country_Region LIKE '%Diamond Princess%'
               OR Country_Region LIKE '%MS Zaandam%' OR Country_Region LIKE '%Summer Olympics 2020%', false)"""

PLACE_LABEL_MAPPING = "WITH " + CLEANED + """,
pairs AS (SELECT Country_Region AS raw_country, Province_State AS raw_province, count(*) AS n_rows,
                 min(Date) AS first_date, max(Date) AS last_date
          FROM kept GROUP BY Country_Region, Province_State),
mapped AS (
  SELECT *,
    CASE WHEN raw_country IN ('Mainland China', 'Macau', 'Hong Kong') THEN 'China'
         WHEN raw_country = 'South Korea' THEN 'Korea, South'
         WHEN raw_country = 'Iran (Islamic Republic of)' THEN 'Iran'
         WHEN raw_country = 'UK' THEN 'United Kingdom' ELSE raw_country END AS country,
    CASE WHEN raw_province IN ('Unknown', 'Recovered', 'Repatriated Travellers', 'Port Quarantine', 'External territories') THEN NULL
         WHEN raw_province IN ('London, ON', 'Toronto, ON') THEN 'Ontario'
         WHEN raw_province IN ('Denmark', 'France', 'Netherlands', 'Taiwan', 'UK', 'United Kingdom') THEN ''
         ELSE raw_province END AS province
  FROM pairs),
keyed_pairs AS (SELECT *, CASE WHEN coalesce(province, '') = '' THEN country ELSE province || ', ' || country END AS Combined_Key FROM mapped),
stats AS (SELECT Combined_Key, count(*) AS n, bool_or(Lat IS NOT NULL) AS loc FROM geo WHERE Combined_Key IS NOT NULL GROUP BY Combined_Key)
SELECT k.raw_country, k.raw_province, k.country, k.province, k.Combined_Key,
       coalesce(s.n, 0)::BIGINT AS n_lookup_rows, coalesce(s.loc, false) AS located, k.n_rows, k.first_date, k.last_date
FROM keyed_pairs k LEFT JOIN stats s ON k.Combined_Key = s.Combined_Key"""

UNLOCATED_REPORT_KEYS = "WITH " + CLEANED + """
SELECT Combined_Key, count(*) AS n_rows, min(Date) AS first_date, max(Date) AS last_date, max(Confirmed) AS max_confirmed
FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM geo g WHERE g.Combined_Key = k.Combined_Key AND g.Lat IS NOT NULL)
GROUP BY Combined_Key"""

COUNTRIES_WITHOUT_GEOGRAPHY = "WITH " + DAILY + """,
stats AS (SELECT Combined_Key, count(*) AS n_geo, count(Population) AS n_pop FROM geo WHERE Combined_Key IS NOT NULL GROUP BY Combined_Key),
c AS (SELECT Country_Region, count(*) AS n_dates FROM daily GROUP BY Country_Region),
r AS (SELECT c.Country_Region, CASE WHEN s.n_geo IS NULL THEN 'no_lookup_row' WHEN s.n_pop = 0 THEN 'no_population' END AS reason, c.n_dates
      FROM c LEFT JOIN stats s ON c.Country_Region = s.Combined_Key)
SELECT * FROM r WHERE reason IS NOT NULL"""

TOP_COUNTRIES_PER_CAPITA = "WITH " + LATEST + """
SELECT (row_number() OVER (ORDER BY Cases_per_million DESC, Country_Region))::INTEGER AS rank,
       Country_Region, Cases_per_million, Confirmed, Population
FROM latest WHERE Cases_per_million IS NOT NULL
ORDER BY Cases_per_million DESC, Country_Region LIMIT 10"""

CONTINENT_TOP_INCIDENCE = "WITH " + LATEST + """,
r AS (SELECT Continent, (row_number() OVER (PARTITION BY Continent ORDER BY Cases_per_million DESC, Country_Region))::INTEGER AS Rank,
             Country_Region, Cases_per_million, Confirmed, Population
      FROM latest WHERE Continent IS NOT NULL AND Cases_per_million IS NOT NULL)
SELECT * FROM r WHERE Rank <= 5"""

CONTINENT_LATEST_SUMMARY = "WITH " + LATEST + """
SELECT Continent, coalesce(sum(Confirmed), 0)::BIGINT AS Confirmed, coalesce(sum(Deaths), 0)::BIGINT AS Deaths,
       sum(Population)::BIGINT AS Population, count(*) AS No_countries,
       CASE WHEN sum(Confirmed) = 0 THEN NULL ELSE sum(Deaths) / (sum(Confirmed) / 100.0) END AS Deaths_per_100
FROM latest GROUP BY Continent"""

COUNTRY_PEAK_NEW_CASES = "WITH " + DAILY + """
SELECT Country_Region, max(New_cases) AS Peak_new_cases,
       min(Date) FILTER (WHERE New_cases = pc) AS Peak_date,
       max(New_deaths) AS Peak_new_deaths, min(Date) FILTER (WHERE New_deaths = pd) AS Peak_deaths_date
FROM (SELECT *, max(New_cases) OVER (PARTITION BY Country_Region) AS pc,
             max(New_deaths) OVER (PARTITION BY Country_Region) AS pd FROM daily)
GROUP BY Country_Region"""

DAYS_SINCE_FIRST_CASE_SERIES = "WITH " + DAILY + """,
f AS (SELECT *, min(Date) FILTER (WHERE Confirmed > 0) OVER (PARTITION BY Country_Region) AS fc FROM daily)
SELECT Country_Region, (Date - fc)::INTEGER AS Day_number, Date, Confirmed, Deaths,
       CASE WHEN Population IS NULL OR Population = 0 THEN NULL ELSE Confirmed / (Population / 1000000.0) END AS Cases_per_million
FROM f WHERE fc IS NOT NULL AND Date >= fc"""

COUNTRY_WEEKLY_NEW_CASES = "WITH " + DAILY + """
SELECT Country_Region, date_trunc('week', Date)::DATE AS Week_start, sum(New_cases)::BIGINT AS New_cases,
       sum(New_deaths)::BIGINT AS New_deaths, arg_max(Confirmed, Date) AS Confirmed, arg_max(Deaths, Date) AS Deaths,
       count(*)::INTEGER AS Report_days
FROM daily GROUP BY Country_Region, date_trunc('week', Date)"""

PROVINCE_LATEST_SUMMARY = "WITH " + CLEANED + """,
per_day AS (
  SELECT Combined_Key, Date, coalesce(sum(Confirmed), 0)::BIGINT AS Confirmed, coalesce(sum(Deaths), 0)::BIGINT AS Deaths,
         coalesce(sum(Active), 0)::BIGINT AS Active, min({'p': Population, 'la': Lat, 'lo': Long}) AS g
  FROM cleaned GROUP BY Combined_Key, Date),
l AS (SELECT Combined_Key, max(Date) AS Last_date, arg_max(Confirmed, Date) AS Confirmed, arg_max(Deaths, Date) AS Deaths,
             arg_max(Active, Date) AS Active, min(g) AS g FROM per_day GROUP BY Combined_Key)
SELECT Combined_Key, Last_date, Confirmed, Deaths, Active, g.p AS Population, g.la AS Lat, g.lo AS Long,
       CASE WHEN g.p IS NULL OR g.p = 0 THEN NULL ELSE Confirmed / (g.p / 100000.0) END AS Incidence_Rate,
       CASE WHEN Confirmed = 0 THEN NULL ELSE Deaths / Confirmed * 100.0 END AS Case_Fatality_pc
FROM l"""

CONTINENT_SHARE_OF_CASES = "WITH " + DAILY + """,
cd AS (SELECT Date, Continent, coalesce(sum(Confirmed), 0) AS Confirmed, coalesce(sum(Deaths), 0) AS Deaths FROM daily GROUP BY Date, Continent),
w AS (SELECT Date, sum(Confirmed) AS wc, sum(Deaths) AS wd FROM daily GROUP BY Date)
SELECT cd.Date, cd.Continent, cd.Confirmed::BIGINT AS Confirmed, cd.Deaths::BIGINT AS Deaths,
       CASE WHEN w.wc = 0 THEN NULL ELSE cd.Confirmed / w.wc::DOUBLE END AS Share_confirmed,
       CASE WHEN w.wd = 0 THEN NULL ELSE cd.Deaths / w.wd::DOUBLE END AS Share_deaths
FROM cd JOIN w USING (Date)"""

GROWTH_RATE_FIT = "WITH " + DAILY + """,
m AS (SELECT *, max(Date) OVER (PARTITION BY Country_Region) AS last FROM daily),
u AS (SELECT *, (Date >= last - INTERVAL 13 DAYS AND Confirmed > 0) AS used FROM m),
fit AS (
  SELECT Country_Region, (count(*) FILTER (WHERE used))::INTEGER AS Points,
         regr_slope(ln(Confirmed::DOUBLE), epoch(Date::TIMESTAMP) / 86400.0) FILTER (WHERE used) AS s,
         var_pop(epoch(Date::TIMESTAMP) / 86400.0) FILTER (WHERE used) AS vx
  FROM u GROUP BY Country_Region)
SELECT Country_Region, Points, CASE WHEN Points >= 2 AND vx > 0 THEN s END AS Growth_rate,
       CASE WHEN Points >= 2 AND vx > 0 AND s > 0 THEN ln(2) / s END AS Doubling_days
FROM fit"""

POPULATION_REPORTING_COVERAGE = "WITH " + DAILY + """,
world AS (SELECT coalesce(sum(population), 0) AS wp FROM place_lookup WHERE province_state IS NULL)
SELECT Date, count(*) AS Reporting_countries, coalesce(sum(Population), 0)::BIGINT AS Covered_population,
       CASE WHEN (SELECT wp FROM world) = 0 THEN NULL
            ELSE 100.0 * coalesce(sum(Population), 0) / (SELECT wp FROM world) END AS Coverage_pct
FROM daily GROUP BY Date"""

WEEKDAY_REPORTING_PATTERN = "WITH " + DAILY + """,
g AS (SELECT Country_Region, isodow(Date)::INTEGER AS Weekday, count(*) AS Reports, avg(New_cases) AS Mean_new_cases,
             sum(New_cases) AS s
      FROM daily WHERE New_cases IS NOT NULL GROUP BY Country_Region, isodow(Date))
SELECT Country_Region, Weekday, Reports, Mean_new_cases,
       CASE WHEN sum(s) OVER (PARTITION BY Country_Region) = 0 THEN NULL
            ELSE 100.0 * s / sum(s) OVER (PARTITION BY Country_Region) END AS Share_pct
FROM g"""

COUNTRY_CHANGE_OVER_REPORTS = "WITH " + DAILY + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY Country_Region ORDER BY Date DESC) AS rn FROM daily),
a AS (SELECT Country_Region, max(CASE WHEN rn = 15 THEN Date END) AS Back_date,
             arg_max(Confirmed, Date) FILTER (WHERE Confirmed IS NOT NULL) AS Confirmed,
             arg_max(Deaths, Date) FILTER (WHERE Deaths IS NOT NULL) AS Deaths,
             max(CASE WHEN rn = 15 THEN Confirmed END) AS Confirmed_back, max(CASE WHEN rn = 15 THEN Deaths END) AS Deaths_back
      FROM ranked GROUP BY Country_Region)
SELECT Country_Region, Back_date, Confirmed, Deaths, Confirmed_back, Deaths_back,
       Confirmed - Confirmed_back AS Change_cases, Deaths - Deaths_back AS Change_deaths
FROM a"""

WEEK_OVER_WEEK_CHANGE = "WITH " + CALENDAR + """,
c AS (SELECT a.Country_Region, a.Date, a.Confirmed - b.Confirmed AS This_week, b.Confirmed - z.Confirmed AS Last_week
      FROM calendar a JOIN calendar b ON a.Country_Region = b.Country_Region AND b.Date = a.Date - INTERVAL 7 DAYS
      JOIN calendar z ON a.Country_Region = z.Country_Region AND z.Date = a.Date - INTERVAL 14 DAYS)
SELECT Country_Region, Date, This_week, Last_week,
       CASE WHEN Last_week > 0 THEN 100.0 * (This_week - Last_week) / Last_week END AS Change_pct,
       CASE WHEN This_week > Last_week THEN 'rising' WHEN This_week < Last_week THEN 'falling' ELSE 'flat' END AS Trend
FROM c"""

CASE_DEATH_CORRELATION = "WITH " + CALENDAR + """,
lags AS (SELECT unnest(range(0, 15)) AS Lag),
pairs AS (SELECT a.Country_Region, l.Lag, a.New_cases::DOUBLE AS x, b.New_deaths::DOUBLE AS y
          FROM calendar a CROSS JOIN lags l
          JOIN calendar b ON a.Country_Region = b.Country_Region AND b.Date = a.Date + l.Lag * INTERVAL 1 DAY
          WHERE a.New_cases IS NOT NULL AND b.New_deaths IS NOT NULL),
stats AS (SELECT Country_Region, Lag, count(*) AS n, covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS r, stddev_pop(x) AS sx, stddev_pop(y) AS sy
          FROM pairs GROUP BY Country_Region, Lag),
grid AS (SELECT c.Country_Region, l.Lag FROM (SELECT DISTINCT Country_Region FROM calendar) c CROSS JOIN lags l),
out AS (SELECT g.Country_Region, g.Lag::INTEGER AS Lag, coalesce(s.n, 0)::BIGINT AS Pairs,
               CASE WHEN s.n >= 3 AND s.sx > 0 AND s.sy > 0 AND NOT isnan(s.r) THEN s.r END AS Pearson
        FROM grid g LEFT JOIN stats s USING (Country_Region, Lag))
SELECT *, (arg_max(Lag, struct_pack(p := Pearson, nl := -Lag)) FILTER (WHERE Pearson IS NOT NULL)
             OVER (PARTITION BY Country_Region))::INTEGER AS Best_lag
FROM out"""

PROVINCE_SHARE_OF_COUNTRY = "WITH " + LATEST + """,
per_day AS (SELECT Combined_Key, Date, coalesce(sum(Confirmed), 0) AS Confirmed, coalesce(sum(Deaths), 0) AS Deaths
            FROM cleaned GROUP BY Combined_Key, Date),
pl AS (SELECT Combined_Key, arg_max(Confirmed, Date) AS Confirmed, arg_max(Deaths, Date) AS Deaths FROM per_day GROUP BY Combined_Key),
labels AS (SELECT Combined_Key, arg_max({'p': Province_State, 'c': Country_Region}, Date) AS l FROM cleaned GROUP BY Combined_Key)
SELECT pl.Combined_Key, lb.l.p AS Province_State, lb.l.c AS Country_Region, pl.Confirmed::BIGINT AS Confirmed,
       pl.Deaths::BIGINT AS Deaths,
       CASE WHEN la.Confirmed IS NULL OR la.Confirmed = 0 THEN NULL ELSE 100.0 * pl.Confirmed / la.Confirmed END AS Confirmed_share_pct,
       CASE WHEN la.Deaths IS NULL OR la.Deaths = 0 THEN NULL ELSE 100.0 * pl.Deaths / la.Deaths END AS Deaths_share_pct
FROM pl JOIN labels lb USING (Combined_Key)
LEFT JOIN latest la ON la.Country_Region = lb.l.c
WHERE lb.l.p IS NOT NULL AND lb.l.p <> ''"""

COUNTRY_INCIDENCE_SERIES = "WITH " + DAILY + """,
w AS (SELECT *, last_value(Confirmed) OVER (PARTITION BY Country_Region ORDER BY Date
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 7 DAYS PRECEDING) AS wk FROM daily)
SELECT Country_Region, Date, Population,
       CASE WHEN Population IS NULL OR Population = 0 THEN NULL ELSE Confirmed / (Population / 100000.0) END AS Incidence_rate,
       CASE WHEN Population IS NULL OR Population = 0 THEN NULL ELSE Deaths / (Population / 100000.0) END AS Deaths_per_100k,
       CASE WHEN Confirmed = 0 THEN NULL ELSE 100.0 * Deaths / Confirmed END AS Case_fatality_pct,
       Confirmed - wk AS Week_new_cases,
       CASE WHEN Population IS NULL OR Population = 0 THEN NULL ELSE (Confirmed - wk) / (Population / 100000.0) END AS Week_per_100k
FROM w"""

DOUBLING_TIME_SERIES = "WITH " + DAILY + """,
pos AS (SELECT Country_Region, Date, Confirmed FROM daily WHERE Confirmed > 0)
SELECT a.Country_Region, a.Date, a.Confirmed,
       (SELECT max(b.Date) FROM pos b WHERE b.Country_Region = a.Country_Region AND b.Date < a.Date
                                      AND b.Confirmed <= a.Confirmed / 2.0) AS Base_date,
       (a.Date - (SELECT max(b.Date) FROM pos b WHERE b.Country_Region = a.Country_Region AND b.Date < a.Date
                                                  AND b.Confirmed <= a.Confirmed / 2.0))::INTEGER AS Doubling_days
FROM pos a"""


FILE_REVISION_CHANGES = "WITH " + VERSION_TOTALS + """,
chained AS (
  SELECT source, file_name, fetched_at, is_revision,
         lag(fetched_at) OVER (PARTITION BY source, file_name ORDER BY fetched_at) AS prev_fetched_at
  FROM versions)
SELECT r.source, r.file_name, r.fetched_at, r.prev_fetched_at,
       CASE WHEN r.prev_fetched_at IS NOT NULL THEN coalesce(b.c, 0) END AS confirmed_before,
       coalesce(a.c, 0) AS confirmed_after,
       CASE WHEN r.prev_fetched_at IS NOT NULL THEN coalesce(b.d, 0) END AS deaths_before,
       coalesce(a.d, 0) AS deaths_after,
       CASE WHEN r.prev_fetched_at IS NOT NULL THEN coalesce(b.n, 0) END AS rows_before,
       coalesce(a.n, 0) AS rows_after
FROM chained r
LEFT JOIN totals a ON a.source = r.source AND a.file_name = r.file_name AND a.fetched_at = r.fetched_at
LEFT JOIN totals b ON b.source = r.source AND b.file_name = r.file_name AND b.fetched_at = r.prev_fetched_at
WHERE r.is_revision"""

WITHDRAWN_REPORT_FILES = "WITH " + VERSION_TOTALS + """,
ranked_all AS (
  SELECT *, row_number() OVER (PARTITION BY source, file_name ORDER BY fetched_at DESC,
    CASE action WHEN 'removed' THEN 2 WHEN 'revised' THEN 1 WHEN 'added' THEN 0 ELSE -1 END DESC) AS rn
  FROM events),
removed AS (SELECT source, file_name, fetched_at AS Removed_at FROM ranked_all WHERE rn = 1 AND action = 'removed'),
last AS (
  SELECT r.source, r.file_name, r.Removed_at,
         (SELECT max(e.fetched_at) FROM events e
          WHERE e.source = r.source AND e.file_name = r.file_name AND e.action IN ('added', 'revised')
            AND e.fetched_at < r.Removed_at) AS Last_version_at
  FROM removed r)
SELECT l.source, l.file_name, ends_with(l.file_name, '.csv') AS is_report, l.Removed_at, l.Last_version_at,
       coalesce(t.n, 0) AS Data_rows, coalesce(t.c, 0) AS Confirmed_sum, coalesce(t.d, 0) AS Deaths_sum
FROM last l
LEFT JOIN totals t ON t.source = l.source AND t.file_name = l.file_name AND t.fetched_at = l.Last_version_at"""


# The feed as it stood halfway between the first and last logged events: the log and the
# lines fetched by then, under their own names, feeding the same daily series.
AS_OF_MIDPOINT = """
moment AS (SELECT make_timestamp((epoch_us(min(fetched_at)) + epoch_us(max(fetched_at))) // 2) AS t FROM file_log),
log_as_of AS (SELECT * FROM file_log WHERE fetched_at <= (SELECT t FROM moment)),
lines_as_of AS (SELECT * FROM report_lines WHERE fetched_at <= (SELECT t FROM moment)),
"""

AS_OF_COUNTRY_DAILY = "WITH " + AS_OF_MIDPOINT + DAILY.replace(
    "FROM file_log", "FROM log_as_of").replace("FROM report_lines l", "FROM lines_as_of l") + "SELECT * FROM daily"


# Labels of single report lines, excluded or recoded as in CLEANED.
LINE_LABELS = """,
labels AS (SELECT DISTINCT country_region AS c, province_state AS p FROM parsed),
judged AS (
  SELECT c, p,
    coalesce(p LIKE '%Grand Princess%' OR p LIKE '%Diamond Princess%' OR p LIKE '%Cruise Ship%', false)
    OR coalesce(c LIKE '%Grand Princess%' OR c LIKE '%Diamond Princess%' OR c LIKE '%MS Zaandam%' OR c LIKE '%Summer Olympics 2020%', false) AS left_out,
    CASE WHEN c IN ('Mainland China', 'Macau', 'Hong Kong') THEN 'China' WHEN c = 'South Korea' THEN 'Korea, South'
         WHEN c = 'Iran (Islamic Republic of)' THEN 'Iran' WHEN c = 'UK' THEN 'United Kingdom' ELSE c END AS country,
    nullif(CASE WHEN p IN ('Unknown', 'Recovered', 'Repatriated Travellers', 'Port Quarantine', 'External territories') THEN NULL
         WHEN p IN ('London, ON', 'Toronto, ON') THEN 'Ontario'
         WHEN p IN ('Denmark', 'France', 'Netherlands', 'Taiwan', 'UK', 'United Kingdom') THEN '' ELSE p END, '') AS province
  FROM labels),
labelled AS (
  SELECT l.*, j.left_out, j.country, j.province, CASE WHEN j.province IS NULL THEN j.country ELSE j.province || ', ' || j.country END AS place
  FROM parsed l JOIN judged j ON l.country_region IS NOT DISTINCT FROM j.c AND l.province_state IS NOT DISTINCT FROM j.p)
"""

COUNTY_DAILY_SERIES = "WITH " + PARSED_ROWS + LINE_LABELS + """,
counties AS (
  SELECT report_date AS Date, country AS Country_Region, province AS Province_State, admin2 AS Admin2, min(fips) AS FIPS,
         coalesce(sum(confirmed), 0)::BIGINT AS Confirmed, coalesce(sum(deaths), 0)::BIGINT AS Deaths
  FROM labelled WHERE admin2 IS NOT NULL AND NOT left_out GROUP BY ALL)
SELECT *, Confirmed - lag(Confirmed) OVER county AS New_cases, Deaths - lag(Deaths) OVER county AS New_deaths
FROM counties WINDOW county AS (PARTITION BY Country_Region, Province_State, Admin2 ORDER BY Date)
"""

TRACE_REPORT_LINES = "WITH " + PARSED_ROWS + LINE_LABELS + "," + GEO + """,
places AS (SELECT Combined_Key, count(*) AS n FROM geo WHERE Lat IS NOT NULL GROUP BY Combined_Key)
SELECT source, file_name, line_no, report_date AS Date, CASE WHEN NOT left_out THEN country END AS Country_Region,
       CASE WHEN NOT left_out THEN place END AS Combined_Key,
       CASE WHEN left_out THEN 'excluded' WHEN n IS NULL THEN 'unlocated' ELSE 'published' END AS Fate,
       CASE WHEN left_out THEN 0 ELSE coalesce(n, 0) END AS Times_counted, confirmed, deaths
FROM labelled LEFT JOIN places ON place = Combined_Key
"""

COUNTRY_ACTIVE_SERIES = "WITH " + PARSED_ROWS + LINE_LABELS + "," + GEO + """,
active_cases AS (
  SELECT country AS Country_Region, report_date AS Date, coalesce(sum(confirmed), 0)::BIGINT AS Confirmed,
         sum(coalesce(active, confirmed - coalesce(deaths, 0) - coalesce(recovered, 0)))::BIGINT AS Active
  FROM labelled JOIN geo ON place = Combined_Key
  WHERE Lat IS NOT NULL AND country IS NOT NULL AND NOT left_out GROUP BY ALL)
SELECT *, Active - lag(Active) OVER (PARTITION BY Country_Region ORDER BY Date) AS Active_change FROM active_cases
"""


def all_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    return {
        "report_file_inventory": REPORT_FILE_INVENTORY,
        "parse_report_rows": PARSE_REPORT_ROWS,
        "build_geo_lookup": BUILD_GEO_LOOKUP,
        "ingest_daily_reports": INGEST_DAILY_REPORTS,
        "clean_daily_reports": CLEAN_DAILY_REPORTS,
        "country_daily_series": COUNTRY_DAILY_SERIES,
        "country_latest_summary": COUNTRY_LATEST_SUMMARY,
        "world_daily_totals": WORLD_DAILY_TOTALS,
        "province_daily_series": PROVINCE_DAILY_SERIES,
        "county_daily_series": COUNTY_DAILY_SERIES,
        "country_active_series": COUNTRY_ACTIVE_SERIES,
        "trace_report_lines": TRACE_REPORT_LINES,
        "quarantine_bad_report_rows": QUARANTINE_BAD_REPORT_ROWS,
        "report_layout_census": REPORT_LAYOUT_CENSUS,
        "late_report_files": LATE_REPORT_FILES,
        "missing_report_dates": MISSING_REPORT_DATES,
        "duplicate_lookup_keys": DUPLICATE_LOOKUP_KEYS,
        "negative_new_case_days": NEGATIVE_NEW_CASE_DAYS,
        "country_reporting_gaps": COUNTRY_REPORTING_GAPS,
        "stopped_reporting_countries": STOPPED_REPORTING_COUNTRIES,
        "rolling_week_new_cases": ROLLING_WEEK_NEW_CASES,
        "country_first_case_dates": COUNTRY_FIRST_CASE_DATES,
        "country_monthly_summary": COUNTRY_MONTHLY_SUMMARY,
        "continent_daily_totals": CONTINENT_DAILY_TOTALS,
        "daily_country_rank": DAILY_COUNTRY_RANK,
        "calendar_filled_country_series": CALENDAR_FILLED_COUNTRY_SERIES,
        "continent_monthly_pivot": CONTINENT_MONTHLY_PIVOT,
        "continent_country_rollup": CONTINENT_COUNTRY_ROLLUP,
        "validate_report_files": VALIDATE_REPORT_FILES,
        "duplicate_report_lines": DUPLICATE_REPORT_LINES,
        "report_arrival_lag_stats": REPORT_ARRIVAL_LAG_STATS,
        "cross_source_disagreement": CROSS_SOURCE_DISAGREEMENT,
        "excluded_ship_rows": EXCLUDED_SHIP_ROWS,
        "place_label_mapping": PLACE_LABEL_MAPPING,
        "unlocated_report_keys": UNLOCATED_REPORT_KEYS,
        "countries_without_geography": COUNTRIES_WITHOUT_GEOGRAPHY,
        "top_countries_per_capita": TOP_COUNTRIES_PER_CAPITA,
        "continent_top_incidence": CONTINENT_TOP_INCIDENCE,
        "continent_latest_summary": CONTINENT_LATEST_SUMMARY,
        "country_peak_new_cases": COUNTRY_PEAK_NEW_CASES,
        "days_since_first_case_series": DAYS_SINCE_FIRST_CASE_SERIES,
        "country_weekly_new_cases": COUNTRY_WEEKLY_NEW_CASES,
        "province_latest_summary": PROVINCE_LATEST_SUMMARY,
        "continent_share_of_cases": CONTINENT_SHARE_OF_CASES,
        "growth_rate_fit": GROWTH_RATE_FIT,
        "population_reporting_coverage": POPULATION_REPORTING_COVERAGE,
        "weekday_reporting_pattern": WEEKDAY_REPORTING_PATTERN,
        "country_change_over_reports": COUNTRY_CHANGE_OVER_REPORTS,
        "week_over_week_change": WEEK_OVER_WEEK_CHANGE,
        "case_death_correlation": CASE_DEATH_CORRELATION,
        "province_share_of_country": PROVINCE_SHARE_OF_COUNTRY,
        "country_incidence_series": COUNTRY_INCIDENCE_SERIES,
        "doubling_time_series": DOUBLING_TIME_SERIES,
        "file_revision_changes": FILE_REVISION_CHANGES,
        "withdrawn_report_files": WITHDRAWN_REPORT_FILES,
        "as_of_country_daily": AS_OF_COUNTRY_DAILY,
    }
