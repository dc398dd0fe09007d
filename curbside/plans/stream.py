"""Stream jobs over the ticket message table, which is read as a stream.

Each job takes a SparkSession and the folder of city tables and returns a
DataFrame. `*_SQL` constants are DuckDB reference queries for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions import codes as C
from curbside.operators import cleaning
from curbside.plans import common
from curbside.plans.linking import STREET_CENTROIDS_SQL, street_centroids
from curbside.plans.sql_parts import CLEANED_ALL_CTE, bigint_or_zero, compact_date
from curbside.session import scratch_path
from curbside.streaming import clusters, ledger, reports
from curbside.streaming.daily_counts import QUARANTINE_SCHEMA, start_quarantine_stream
from curbside.streaming.ledger import start_ledger
from curbside.streaming.clean_tickets import start_ticket_stream, stored_tickets
from curbside.streaming.records import RECORD_TEXT_FIELDS, encode_records


def message_source(folder: str) -> str:
    """The message table as a pattern: a streaming source takes a single file only that way."""
    return f"{folder.rstrip('/')}/ticket_messages[.]parquet"


def run_ledger(spark: SparkSession, folder: str, *steps) -> str:
    """Reads the message table as a stream to its end into a new store and returns the store's path."""
    store = scratch_path(spark, "ticket-stream")
    start_ledger(spark, message_source(folder), store, f"{store}/checkpoint", steps).awaitTermination()
    return store


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.daily_counts(spark, run_ledger(spark, folder))


def stream_quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be used, with the reason, as the stream sets them aside."""
    sink = scratch_path(spark, "quarantine")
    start_quarantine_stream(spark, message_source(folder), sink, f"{sink}-checkpoint").awaitTermination()
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(sink)


def stream_message_drop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages read, and those dropped as invalid, late or duplicate."""
    return ledger.message_counts(spark, run_ledger(spark, folder))


def stream_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.running_totals(spark, run_ledger(spark, folder, ledger.keep_periods))


def stream_running_moments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.moments_of_parts(ledger.month_tables(spark, run_ledger(spark, folder, ledger.keep_periods))[0])


def stream_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.monthly_report(spark, run_ledger(spark, folder, ledger.keep_periods))


def stream_yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_report(stream_monthly_report(spark, folder))


def stream_lifetime_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lifetime_report(ledger.month_tables(spark, run_ledger(spark, folder, ledger.keep_periods))[1])


def stream_top_streets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_streets(stream_monthly_report(spark, folder))


def stream_points(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all tickets that the stream counts."""
    return clusters.usable_points(ledger.accepted_records(spark, run_ledger(spark, folder)))


def stream_micro_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Density cells as the stream leaves them; cells that have faded away are gone."""
    store = run_ledger(spark, folder, clusters.keep_cells)
    return clusters.live_cells(spark, store, ledger.last_batch(spark, store))


def stream_density_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.density_cluster_report(stream_points(spark, folder))


def label_recent_points(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.label_recent_points(stream_points(spark, folder), n=100_000)


def stream_clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tickets with their street's location, as the stream appends them to the ticket table."""
    store = scratch_path(spark, "clean-stream")
    lines = f"{folder.rstrip('/')}/street_lines.parquet"
    start_ticket_stream(spark, message_source(folder), lines, store, f"{store}/checkpoint").awaitTermination()
    return stored_tickets(spark, store)


def publish_ticket_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, deduplicated, geocoded tickets as keyed JSON stream records."""
    conv = common.converted_tickets(spark, folder)
    clean = cleaning.cleaned_projection(conv, county_unknown="null", keep=["violation_location"])
    kept = clean.where(
        F.col("summons_number").isNotNull()
        & F.col("street_code").isNotNull()
        & F.col("issue_date").isNotNull()
        & F.col("violation_county").isNotNull()
        & F.year("issue_date").between(2013, 2024)
    ).distinct()
    places = street_centroids(spark, folder).select(
        F.col("borough").alias("_b"), F.col("street_code").alias("_c"), "latitude", "longitude"
    )
    with_digit = kept.withColumn("_bd", C.borough_code_to_digit(F.col("violation_county")))
    geo = with_digit.join(places, (F.col("_bd") == F.col("_b")) & (F.col("street_code") == F.col("_c")), "inner")
    record = geo.withColumn("violation_county", F.col("_bd").cast("string"))
    for f in ("vehicle_expiration_date", "date_first_observed"):
        record = record.withColumn(f, F.date_format(F.col(f), "yyyyMMdd"))
    return encode_records(record.select("summons_number", *[f for f in RECORD_TEXT_FIELDS if f in record.columns]))


# -------------------------------------------------------------- reference SQL

_DUCK_SCHEMA = json.dumps({"summons_number": "BIGINT", **{f: "VARCHAR" for f in RECORD_TEXT_FIELDS}})

COUNTED_RECORDS_CTE = f"""
m AS (SELECT *, CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS is_obj FROM ticket_messages),
d AS (SELECT msg_key, topic_partition, msg_offset, msg_time,
             CASE WHEN is_obj THEN json_transform(msg_value, '{_DUCK_SCHEMA}') END AS r
      FROM m WHERE is_obj),
p AS (SELECT *,
        CASE WHEN regexp_matches(r.issue_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d$')
              AND TRY_CAST(substr(r.issue_date, 1, 4) AS INTEGER) BETWEEN 1678 AND 2261
             THEN try_strptime(r.issue_date, '%Y-%m-%d %H:%M:%S') END AS issue_ts,
        CASE WHEN TRY_CAST(r.violation_county AS DOUBLE) = floor(TRY_CAST(r.violation_county AS DOUBLE))
              AND TRY_CAST(r.violation_county AS DOUBLE) BETWEEN 1 AND 5
             THEN CAST(TRY_CAST(r.violation_county AS DOUBLE) AS INTEGER) END AS borough
      FROM d),
v AS (SELECT * FROM p WHERE r.summons_number IS NOT NULL AND r.street_code IS NOT NULL AND issue_ts IS NOT NULL
        AND borough IS NOT NULL),
w AS (SELECT *, max(issue_ts) OVER (ORDER BY msg_time, topic_partition, msg_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM v),
k AS (SELECT DISTINCT r, issue_ts, borough FROM w WHERE prev_max IS NULL OR NOT (issue_ts < prev_max - INTERVAL 1 DAY)),
s AS (SELECT 'all' AS scope, 'all' AS scope_key, CAST(issue_ts AS DATE) AS day FROM k
      UNION ALL SELECT 'borough', CAST(borough AS VARCHAR), CAST(issue_ts AS DATE) FROM k
      UNION ALL SELECT 'street', CAST(borough AS VARCHAR) || '-' || r.street_code, CAST(issue_ts AS DATE) FROM k
                WHERE r.street_code NOT IN ('None', 'nan')),
daily AS (SELECT scope, scope_key, day, count(*) AS n FROM s GROUP BY ALL)"""

STREAM_DAILY_COUNTS_SQL = f"WITH {COUNTED_RECORDS_CTE} SELECT * FROM daily"

STREAM_RUNNING_TOTALS_SQL = f"WITH {COUNTED_RECORDS_CTE} SELECT scope, scope_key, CAST(sum(n) AS BIGINT) AS total FROM daily GROUP BY ALL"

STREAM_RUNNING_MOMENTS_SQL = f"""WITH {COUNTED_RECORDS_CTE}
SELECT scope, scope_key, count(n) AS count, CAST(sum(n) AS BIGINT) AS sum, avg(n) AS mean, stddev_pop(n) AS std,
       min(n) AS min, max(n) AS max FROM daily GROUP BY ALL"""

_MONTHLY_CTE = f"""{COUNTED_RECORDS_CTE},
obs AS (SELECT DISTINCT day FROM daily WHERE scope = 'all'),
firsts AS (SELECT scope, scope_key, min(day) AS first_day FROM daily GROUP BY ALL),
grid AS (SELECT f.scope, f.scope_key, o.day, COALESCE(d.n, 0) AS n FROM firsts f JOIN obs o ON o.day >= f.first_day
         LEFT JOIN daily d ON d.scope = f.scope AND d.scope_key = f.scope_key AND d.day = o.day),
monthly AS (SELECT scope, scope_key, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS count, CAST(sum(n) AS BIGINT) AS sum,
                   avg(n) AS mean, stddev_pop(n) AS std, min(n) AS min, max(n) AS max FROM grid GROUP BY ALL),
monthly_total AS (SELECT *, CAST(sum(sum) OVER (PARTITION BY scope, scope_key ORDER BY month) AS BIGINT) AS total_so_far FROM monthly)"""

STREAM_MONTHLY_REPORT_SQL = f"WITH {_MONTHLY_CTE} SELECT * FROM monthly_total"

STREAM_YEARLY_REPORT_SQL = f"""WITH {_MONTHLY_CTE},
y AS (SELECT scope, scope_key, CAST(year(month) AS INTEGER) AS year, count(sum) AS count, CAST(sum(sum) AS BIGINT) AS sum,
             avg(sum) AS mean, stddev_pop(sum) AS std, min(sum) AS min, max(sum) AS max FROM monthly_total GROUP BY ALL)
SELECT *, CAST(sum(sum) OVER (PARTITION BY scope, scope_key ORDER BY year) AS BIGINT) AS total_so_far FROM y"""

STREAM_LIFETIME_REPORT_SQL = f"""WITH {COUNTED_RECORDS_CTE},
c AS (SELECT day, n FROM daily WHERE scope = 'all'),
mo AS (SELECT date_trunc('month', day) AS p, CAST(sum(n) AS BIGINT) AS n FROM c GROUP BY ALL),
yr AS (SELECT year(day) AS p, CAST(sum(n) AS BIGINT) AS n FROM c GROUP BY ALL)
SELECT 'day' AS level, count(n) AS count, CAST(sum(n) AS BIGINT) AS sum, avg(n) AS mean, stddev_pop(n) AS std, min(n) AS min, max(n) AS max FROM c
UNION ALL SELECT 'month', count(n), CAST(sum(n) AS BIGINT), avg(n), stddev_pop(n), min(n), max(n) FROM mo
UNION ALL SELECT 'year', count(n), CAST(sum(n) AS BIGINT), avg(n), stddev_pop(n), min(n), max(n) FROM yr"""

STREAM_TOP_STREETS_SQL = f"""WITH {_MONTHLY_CTE},
r AS (SELECT month, scope, CAST(row_number() OVER (PARTITION BY month, scope ORDER BY total_so_far DESC, scope_key) AS INTEGER)
             AS rank, scope_key, total_so_far FROM monthly_total WHERE scope IN ('street', 'borough'))
SELECT * FROM r WHERE scope = 'borough' OR rank <= 10"""

STREAM_QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH m AS (SELECT *, CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS is_obj FROM ticket_messages),
d AS (SELECT msg_key, topic_partition, msg_offset, CASE WHEN is_obj THEN json_transform(msg_value, '{_DUCK_SCHEMA}') END AS r
      FROM m WHERE is_obj)
SELECT msg_key, topic_partition, msg_offset, 'invalid_json' AS reason FROM m WHERE NOT is_obj
UNION ALL
SELECT msg_key, topic_partition, msg_offset, 'missing_field' FROM d
WHERE r.summons_number IS NULL OR r.street_code IS NULL OR NOT COALESCE(
  regexp_matches(r.issue_date, '^\\d{{4}}-\\d{{2}}-\\d{{2}} ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d$')
  AND TRY_CAST(substr(r.issue_date, 1, 4) AS INTEGER) BETWEEN 1678 AND 2261
  AND try_strptime(r.issue_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
"""

STREAM_MESSAGE_DROP_COUNTS_SQL = f"""WITH {COUNTED_RECORDS_CTE}
SELECT (SELECT count(*) FROM ticket_messages) AS messages,
       (SELECT count(*) FROM ticket_messages) - (SELECT count(*) FROM v) AS invalid,
       (SELECT count(*) FROM w WHERE issue_ts < prev_max - INTERVAL 1 DAY) AS late,
       (SELECT count(*) FROM v) - (SELECT count(*) FROM w WHERE issue_ts < prev_max - INTERVAL 1 DAY)
         - (SELECT count(*) FROM k) AS duplicate"""

_OF_RECORD = {"summons_number": "r.summons_number", "issue_date": "issue_ts", "data_year": "NULL", "street_code2": "0", "street_code3": "0"}
_OF_RECORD |= {c: f"{bigint_or_zero('r.' + c)}" for c in ["violation_code", *cleaning.INTEGER_FILLED_COLUMNS]}
_OF_RECORD["street_code1"] = bigint_or_zero("r.street_code")
_OF_RECORD |= {c: f"r.{c}" if c in RECORD_TEXT_FIELDS else "NULL::VARCHAR" for c in cleaning.CONVERTED_STRING_COLUMNS}

STREAM_CLEAN_TICKETS_SQL = f"""WITH {COUNTED_RECORDS_CTE},
once AS (SELECT DISTINCT r, issue_ts, borough FROM v WHERE year(issue_ts) BETWEEN 2013 AND 2024),
converted AS (SELECT {", ".join(f"{v} AS {k}" for k, v in _OF_RECORD.items())}, issue_ts, borough, r.date_first_observed AS observed FROM once),
{CLEANED_ALL_CTE.replace(" FROM converted)", ", issue_ts, borough, observed FROM converted)")},
places AS ({STREET_CENTROIDS_SQL})
SELECT c.* EXCLUDE (data_year, issue_ts, borough, observed) REPLACE (
         CASE c.borough WHEN 1 THEN 'NY' WHEN 2 THEN 'BX' WHEN 3 THEN 'K' WHEN 4 THEN 'Q' ELSE 'R' END AS violation_county,
         issue_ts AS issue_date, {compact_date("observed")} AS date_first_observed),
       p.latitude, p.longitude
FROM cleaned_all c JOIN places p ON p.borough = c.borough AND p.street_code = c.street_code AND p.latitude IS NOT NULL"""
