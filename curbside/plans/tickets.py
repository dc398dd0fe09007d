"""Ticket conversion, cleaning and profiling jobs, one function per report.

Each job takes a SparkSession and the folder holding the city tables and
returns a DataFrame. The `*_SQL` constants are DuckDB reference queries over
the same tables, used by the tests to check the Spark results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions import codes as C
from curbside.operators import analytics as A
from curbside.operators import cleaning
from curbside.plans import common
from curbside.plans.sql_parts import WITH_CLEANED, WITH_CONVERTED, county


def convert_raw_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ticket table from the raw yearly rows."""
    return common.converted_tickets(spark, folder)


def clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return common.cleaned_tickets(spark, folder)


CONVERT_RAW_TICKETS_SQL = WITH_CONVERTED + "SELECT * FROM converted"
CLEAN_TICKETS_SQL = WITH_CLEANED + "SELECT * FROM cleaned"


def distinct_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.distinct_rows(common.converted_tickets(spark, folder))


DISTINCT_TICKETS_SQL = WITH_CONVERTED + "SELECT DISTINCT * FROM converted"


def collapse_rare_makes(spark: SparkSession, folder: str) -> DataFrame:
    raw = common.raw_tickets(spark, folder).select("summons_number", "vehicle_make")
    return cleaning.collapse_rare(raw, "vehicle_make", min_count=100).select("summons_number", "vehicle_make")


COLLAPSE_RARE_MAKES_SQL = """
WITH t AS (SELECT summons_number, upper(vehicle_make) AS make FROM tickets_raw),
c AS (SELECT make, count(*) AS n FROM t WHERE make IS NOT NULL GROUP BY make)
SELECT t.summons_number, CASE WHEN t.make IS NULL THEN NULL WHEN c.n < 100 THEN 'OTHER' ELSE t.make END AS vehicle_make
FROM t LEFT JOIN c ON t.make = c.make
"""


RAW_SAMPLE_COLUMNS = [
    "plate_id", "registration_state", "plate_type", "vehicle_body_type", "vehicle_make", "issuing_agency",
    "vehicle_expiration_date", "violation_location", "issuer_command", "issuer_squad", "violation_time",
    "time_first_observed", "violation_county", "violation_in_front_of_or_opposite", "house_number", "street_name",
    "intersecting_street", "date_first_observed", "sub_division", "violation_legal_code", "days_parking_in_effect",
    "from_hours_in_effect", "to_hours_in_effect", "vehicle_color", "unregistered_vehicle", "meter_number",
    "violation_post_code", "violation_description", "no_standing_or_stopping_violation", "hydrant_violation",
    "double_parking_violation", "source_file", "summons_number", "violation_code", "street_code1", "street_code2",
    "street_code3", "issue_date", "law_section", "vehicle_year", "feet_from_curb", "violation_precinct",
    "issuer_precinct", "issuer_code",
]


def ticket_dev_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% sample of raw tickets, keyed on the summons number."""
    raw = common.raw_tickets(spark, folder)
    return cleaning.sample_fraction(raw, 0.01, seed=42, key=["summons_number"]).select(*RAW_SAMPLE_COLUMNS)


def max_string_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return A.max_string_lengths(common.raw_tickets(spark, folder), "source_file")


def non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    conv = common.converted_tickets(spark, folder)
    return A.non_null_counts(conv, F.col("street_code1") != 0)


def parse_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = common.raw_tickets(spark, folder)
    return A.parse_loss_report(A.parsed_ticket_columns(raw), raw)


def ticket_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return A.ticket_row_count(common.converted_tickets(spark, folder))


TICKET_ROW_COUNT_SQL = WITH_CONVERTED + (
    "SELECT count(*) AS total_rows, "
    "count(*) FILTER (WHERE street_code1 <> 0 OR street_code2 <> 0 OR street_code3 <> 0) AS with_street FROM converted"
)


def _top_clean(column: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return A.top_values(common.cleaned_tickets(spark, folder), column, k=10)

    run.__name__ = f"top_{column}"
    run.__doc__ = f"Ten most frequent `{column}` values of cleaned tickets, null a group."
    return run


top_vehicle_makes = _top_clean("vehicle_make")
top_violation_descriptions = _top_clean("violation_description")
top_street_names = _top_clean("street_name")


def _top_sql(column: str) -> str:
    return WITH_CLEANED + (
        f"SELECT CAST(row_number() OVER (ORDER BY n DESC, {column} ASC NULLS LAST) AS INTEGER) AS rank, {column}, n "
        f"FROM (SELECT {column}, count(*) AS n FROM cleaned GROUP BY {column}) "
        f"ORDER BY n DESC, {column} ASC NULLS LAST LIMIT 10"
    )


TOP_VEHICLE_MAKES_SQL = _top_sql("vehicle_make")
TOP_VIOLATION_DESCRIPTIONS_SQL = _top_sql("violation_description")
TOP_STREET_NAMES_SQL = _top_sql("street_name")


def tickets_by_clock_hour(spark: SparkSession, folder: str) -> DataFrame:
    return A.tickets_by_clock_hour(common.raw_tickets(spark, folder))


TICKETS_BY_CLOCK_HOUR_SQL = """
SELECT half, hour, count(*) AS n FROM (
  SELECT 'A' AS half, substr(violation_time, 1, 2) AS hour FROM tickets_raw WHERE contains(violation_time, 'A')
  UNION ALL
  SELECT 'P' AS half, substr(violation_time, 1, 2) AS hour FROM tickets_raw WHERE contains(violation_time, 'P')
) GROUP BY half, hour ORDER BY half, hour
"""


def top_cross_streets_broadway(spark: SparkSession, folder: str, street: str = "Broadway") -> DataFrame:
    return A.top_cross_streets(common.cleaned_tickets(spark, folder), street, k=10)


TOP_CROSS_STREETS_BROADWAY_SQL = WITH_CLEANED + """
, x AS (SELECT CASE WHEN len(string_split(intersecting_street, ' ')) >= 2
          THEN string_split(intersecting_street, ' ')[-2] END AS "cross"
        FROM cleaned WHERE street_name = 'Broadway')
SELECT CAST(row_number() OVER (ORDER BY n DESC, "cross") AS INTEGER) AS rank, "cross", n
FROM (SELECT "cross", count(*) AS n FROM x WHERE "cross" IS NOT NULL GROUP BY "cross")
ORDER BY n DESC, "cross" LIMIT 10
"""


def tickets_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return A.tickets_per_year(common.converted_tickets(spark, folder))


TICKETS_PER_YEAR_SQL = WITH_CONVERTED + (
    "SELECT data_year, count(*) AS n FROM converted GROUP BY data_year ORDER BY n DESC, data_year"
)


def county_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.county_value_counts(common.raw_tickets(spark, folder))


COUNTY_VALUE_COUNTS_SQL = (
    f"SELECT violation_county, count(*) AS n, {county('violation_county', 'null')} AS borough "
    "FROM tickets_raw GROUP BY violation_county"
)


def rare_make_report(spark: SparkSession, folder: str) -> DataFrame:
    return A.rare_value_report(common.raw_tickets(spark, folder), "vehicle_make", min_count=100)


RARE_MAKE_REPORT_SQL = """
WITH c AS (SELECT upper(vehicle_make) AS v, count(*) AS n FROM tickets_raw GROUP BY upper(vehicle_make))
SELECT count(*) AS n_distinct, count(*) FILTER (WHERE n < 100) AS n_rare,
       count(*) - count(*) FILTER (WHERE n < 100) AS n_kept,
       100.0 * count(*) FILTER (WHERE n < 100) / count(*) AS pct_rare
FROM c
"""


def precinct_location_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    raw = common.raw_tickets(spark, folder)
    return A.column_mismatch(
        raw, C.strip_leading_zeros(F.col("violation_location")), C.strip_leading_zeros(F.col("violation_precinct"))
    )


PRECINCT_LOCATION_MISMATCH_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE regexp_replace(violation_location, '^0+', '') IS DISTINCT FROM
                              regexp_replace(violation_precinct, '^0+', '')) AS n_differ
FROM tickets_raw
"""


def daily_ticket_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_ticket_counts(common.cleaned_tickets(spark, folder))


DAILY_TICKET_COUNTS_SQL = WITH_CLEANED + (
    "SELECT violation_county AS borough, issue_day, count(*) AS n FROM cleaned GROUP BY violation_county, issue_day"
)


def tickets_by_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.tickets_by_time_of_day(common.cleaned_tickets(spark, folder))


TICKETS_BY_TIME_OF_DAY_SQL = WITH_CLEANED + """
SELECT violation_county AS borough,
       CASE WHEN hour(issue_date) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(issue_date) BETWEEN 12 AND 17 THEN 'afternoon'
            WHEN hour(issue_date) BETWEEN 18 AND 23 THEN 'evening' ELSE 'night' END AS band,
       count(*) AS n
FROM cleaned GROUP BY ALL
"""


def expired_registration_share(spark: SparkSession, folder: str) -> DataFrame:
    return A.expired_registration_share(common.cleaned_tickets(spark, folder))


EXPIRED_REGISTRATION_SHARE_SQL = WITH_CLEANED + """
SELECT violation_county AS borough, CAST(year(issue_day) AS INTEGER) AS year, count(*) AS n,
       count(*) FILTER (WHERE COALESCE(vehicle_expiration_date < issue_day, false)) AS n_expired,
       count(*) FILTER (WHERE COALESCE(vehicle_expiration_date < issue_day, false)) / count(*) AS share
FROM cleaned GROUP BY ALL
"""


def repeat_offender_plates(spark: SparkSession, folder: str) -> DataFrame:
    return A.repeat_offender_plates(common.cleaned_tickets(spark, folder), k=100)


REPEAT_OFFENDER_PLATES_SQL = WITH_CLEANED + """
, p AS (SELECT plate_id, registration_state, count(DISTINCT summons_number) AS n_tickets,
               min(issue_day) AS first_day, max(issue_day) AS last_day
        FROM cleaned WHERE plate_id IS NOT NULL GROUP BY plate_id, registration_state)
SELECT CAST(row_number() OVER (ORDER BY n_tickets DESC, plate_id ASC NULLS LAST, registration_state ASC NULLS LAST)
            AS INTEGER) AS rank, plate_id, registration_state, n_tickets, first_day, last_day
FROM p ORDER BY rank LIMIT 100
"""


def approx_distinct_plates_per_precinct(spark: SparkSession, folder: str) -> DataFrame:
    clean = common.cleaned_tickets(spark, folder).where(
        F.col("plate_id").isNotNull() & F.col("violation_precinct").isNotNull()
    )
    return A.approx_distinct_per_group(clean, ["violation_precinct", "data_year"], "plate_id", "approx_plates")


def approx_daily_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    daily = A.daily_ticket_counts(common.cleaned_tickets(spark, folder)).where(F.col("borough").isNotNull())
    return A.approx_quartiles(daily, "borough", "n")


def _raw_columns_sql_union(select_for_column, columns) -> str:
    return "\nUNION ALL\n".join(select_for_column(c) for c in columns)


_RAW_PROFILE_COLUMNS = [c for c in RAW_SAMPLE_COLUMNS if c != "source_file"]

MAX_STRING_LENGTHS_SQL = _raw_columns_sql_union(
    lambda c: f"SELECT source_file, '{c}' AS column_name, CAST(max(length(CAST({c} AS VARCHAR))) AS INTEGER) AS max_length "
    "FROM tickets_raw GROUP BY source_file",
    _RAW_PROFILE_COLUMNS,
)

NON_NULL_COUNTS_SQL = WITH_CONVERTED + _raw_columns_sql_union(
    lambda c: f"SELECT '{c}' AS column_name, count({c}) AS non_null FROM converted WHERE street_code1 <> 0",
    cleaning.CONVERTED_COLUMNS,
)


def _parse_loss_sql() -> str:
    from curbside.plans.sql_parts import bigint_or_zero, clock_text, combine, compact_date, mixed_date, plate

    day = f"CAST({mixed_date('issue_date')} AS DATE)"
    parsed = {
        "violation_time": clock_text("violation_time"),
        "time_first_observed": clock_text("time_first_observed"),
        "vehicle_expiration_date": compact_date("vehicle_expiration_date"),
        "date_first_observed": combine(compact_date("date_first_observed"), "time_first_observed"),
        "issue_date": combine(day, "violation_time"),
        "from_hours_in_effect": clock_text("from_hours_in_effect"),
        "to_hours_in_effect": clock_text("to_hours_in_effect"),
        "vehicle_year": f"(CASE WHEN {bigint_or_zero('vehicle_year')} <> 0 AND {bigint_or_zero('vehicle_year')} <= 2024 "
        f"THEN {bigint_or_zero('vehicle_year')} END)",
        "plate_id": plate("plate_id"),
    }
    return _raw_columns_sql_union(
        lambda c: f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct_before, "
        f"100.0 * count(*) FILTER (WHERE {parsed[c]} IS NULL) / count(*) AS pct_after, "
        f"100.0 * count(*) FILTER (WHERE {parsed[c]} IS NULL) / count(*) - 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) "
        "AS pct_lost FROM tickets_raw",
        list(parsed),
    )


PARSE_LOSS_REPORT_SQL = _parse_loss_sql()
