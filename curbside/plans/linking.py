"""Street dictionary, side-table linking and per-street counts.

Each job takes a SparkSession and the folder of city tables and returns a
DataFrame. `*_SQL` constants are DuckDB reference queries for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions import streets as S
from curbside.operators import analytics as A
from curbside.operators import cleaning, linking, street_stats
from curbside.operators.geo import street_centroids as centroids
from curbside.plans import common
from curbside.plans.sql_parts import DICTIONARY_CTE, fuzzy_match, street_rules, token_sort
from curbside.sources.tables import read_table


def build_street_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return common.street_dictionary(spark, folder)


BUILD_STREET_DICTIONARY_SQL = f"WITH {DICTIONARY_CTE} SELECT street_name, borough, street_code FROM dict"


def link_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return common.linked_businesses(spark, folder)


_BIZ_NORM = street_rules("lower(address_street_name)", S.BUSINESS_RULES)
_ACTIVE_BIZ_CTE = (
    f"biz AS (SELECT *, {_BIZ_NORM} AS normalised_name FROM businesses "
    "WHERE license_status = 'Active' AND address_street_name IS NOT NULL AND borough_code IS NOT NULL)"
)

LINK_BUSINESSES_SQL = f"""
WITH {DICTIONARY_CTE}, {_ACTIVE_BIZ_CTE}
SELECT b.normalised_name AS address_street_name, d.borough, d.street_code, b.license_status, b.license_type, b.industry,
       b.business_name, b.business_name_2, b.dca_license_number, b.longitude, b.latitude, b.location
FROM biz b JOIN dict d ON b.normalised_name = d.street_name AND b.borough_code = CAST(d.borough AS VARCHAR)
"""


def unmatched_business_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return linking.unmatched_businesses(read_table(spark, folder, "businesses"), common.street_dictionary(spark, folder))


UNMATCHED_BUSINESS_ADDRESSES_SQL = f"""
WITH {DICTIONARY_CTE}, {_ACTIVE_BIZ_CTE}
SELECT dca_license_number, address_street_name, normalised_name, borough_code FROM biz b
WHERE NOT EXISTS (SELECT 1 FROM dict d WHERE d.street_name = b.normalised_name AND CAST(d.borough AS VARCHAR) = b.borough_code)
"""


def link_schools(spark: SparkSession, folder: str) -> DataFrame:
    return common.linked_schools(spark, folder)


_SCHOOL_STREET = street_rules("lower(regexp_replace(primary_address_line_1, '^\\s*\\S+\\s*', ''))", S.SCHOOL_RULES)
_SCHOOL_BOROUGH = "CASE boro WHEN 'M' THEN 1 WHEN 'X' THEN 2 WHEN 'K' THEN 3 WHEN 'Q' THEN 4 WHEN 'R' THEN 5 END"

LINK_SCHOOLS_SQL = f"""
WITH {DICTIONARY_CTE},
s AS (SELECT *, {_SCHOOL_BOROUGH} AS borough, {token_sort(_SCHOOL_STREET)} AS k
      FROM schools WHERE primary_address_line_1 IS NOT NULL),
d AS (SELECT *, {token_sort('street_name')} AS k FROM dict)
SELECT s.dbn, s.school_name, s.data_year, s.total_students, s.bus, s.subway, s.city, d.borough, d.street_code, d.street_name
FROM s JOIN d ON s.borough = d.borough AND {fuzzy_match('s.k', 'd.k')}
"""


def link_attractions(spark: SparkSession, folder: str) -> DataFrame:
    return common.linked_attractions(spark, folder)


def _attraction_ctes() -> str:
    """CTEs `f` (one fix per spot), `a0`..`a3` (corrected, cut, split and keyed
    attractions) and `d` (keyed dictionary); they follow the dictionary CTE."""
    places = [("Manhattan", 1), ("New York", 1), ("Brooklyn", 3), ("Bronx", 2), ("Queens", 4), ("Staten Island", 5)]
    cut = "regexp_replace(address, '\\d{5}.*$', '')"
    borough = "CASE " + " ".join(f"WHEN contains(cut, '{p}') THEN {d}" for p, d in places) + " END"
    street = "CASE " + " ".join(f"WHEN contains(cut, '{p}') THEN split_part(cut, '{p}', 1)" for p, _ in places) + " END"
    return f"""f AS (SELECT tourist_spot, max(address) AS fix FROM attraction_fixes GROUP BY tourist_spot),
a0 AS (SELECT a.tourist_spot, COALESCE(f.fix, a.address) AS address FROM attractions a LEFT JOIN f USING (tourist_spot)),
a1 AS (SELECT tourist_spot, {cut} AS cut FROM a0),
a2 AS (SELECT tourist_spot, {borough} AS borough, regexp_replace({street}, '[,\\s]+$', '') AS street FROM a1),
a3 AS (SELECT tourist_spot, borough, {token_sort(_attraction_street("street"))} AS k FROM a2 WHERE borough IS NOT NULL),
d AS (SELECT *, {token_sort('street_name')} AS k FROM dict)"""


def _attraction_street(col: str) -> str:
    stripped = f"trim(regexp_replace(regexp_replace({col}, '^\\s*\\d*', ''), '\\s+', ' ', 'g'))"
    return street_rules(f"lower({stripped})", S.ATTRACTION_RULES)


def _attraction_sql() -> str:
    return f"""
WITH {DICTIONARY_CTE},
{_attraction_ctes()}
SELECT a3.tourist_spot, d.borough, d.street_code, d.street_name
FROM a3 JOIN d ON a3.borough = d.borough AND {fuzzy_match('a3.k', 'd.k')}
"""


LINK_ATTRACTIONS_SQL = _attraction_sql()


def prepare_park_events(spark: SparkSession, folder: str) -> DataFrame:
    return common.prepared_park_events(spark, folder)


_BOROUGH_NAME = (
    "CASE lower(trim({c})) WHEN 'manhattan' THEN 1 WHEN 'bronx' THEN 2 WHEN 'brooklyn' THEN 3 "
    "WHEN 'queens' THEN 4 WHEN 'staten island' THEN 5 END"
)

PREPARE_PARK_EVENTS_SQL = f"""
WITH {DICTIONARY_CTE},
e AS (SELECT event_id, CAST(date_and_time AS DATE) AS event_date, strftime(date_and_time, '%H:%M:%S') AS event_time,
             {_BOROUGH_NAME.format(c='borough')} AS borough, {street_rules('lower(location)', S.PARK_EVENT_RULES)} AS loc
      FROM park_events WHERE date_and_time IS NOT NULL AND borough IS NOT NULL AND location IS NOT NULL)
SELECT e.event_id, e.event_date, e.event_time, e.borough, d.street_code
FROM e JOIN dict d ON e.loc = d.street_name AND e.borough = d.borough
"""


def prepare_permitted_events(spark: SparkSession, folder: str) -> DataFrame:
    return common.prepared_permitted_events(spark, folder)


_PERMITTED_LOC = street_rules("regexp_replace(lower(event_location), '( between|:).*$', '')", S.PERMITTED_EVENT_RULES)
_PERMITTED_CTE = f"""
e AS (SELECT event_id, CAST(start_date_time AS DATE) AS event_date, event_type,
             {_BOROUGH_NAME.format(c='event_borough')} AS borough, {_PERMITTED_LOC} AS location, police_precinct
      FROM permitted_events
      WHERE year(start_date_time) >= 2014 AND CAST(start_date_time AS DATE) = CAST(end_date_time AS DATE)
        AND event_borough IS NOT NULL AND event_location IS NOT NULL)"""

PREPARE_PERMITTED_EVENTS_SQL = f"""
WITH {DICTIONARY_CTE}, {_PERMITTED_CTE}
SELECT e.event_id, e.event_date, e.event_type, e.borough, d.street_code, e.police_precinct
FROM e JOIN dict d ON e.location = d.street_name AND e.borough = d.borough
"""


def unmatched_event_locations(spark: SparkSession, folder: str) -> DataFrame:
    return linking.unmatched_event_locations(read_table(spark, folder, "permitted_events"), common.street_dictionary(spark, folder))


UNMATCHED_EVENT_LOCATIONS_SQL = f"""
WITH {DICTIONARY_CTE}, {_PERMITTED_CTE}
SELECT location, borough, count(*) AS n_events FROM e
WHERE borough IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dict d WHERE d.street_name = e.location AND d.borough = e.borough)
GROUP BY location, borough
"""


def earliest_permitted_events(spark: SparkSession, folder: str) -> DataFrame:
    events = common.prepared_permitted_events(spark, folder).drop("police_precinct")
    order = [F.col(c).asc_nulls_last() for c in ("event_date", "event_id", "borough", "street_code")]
    return A.ranked_top(events, 100, order)


EARLIEST_PERMITTED_EVENTS_SQL = f"""
WITH {DICTIONARY_CTE}, {_PERMITTED_CTE},
p AS (SELECT e.event_id, e.event_date, e.event_type, e.borough, d.street_code
      FROM e JOIN dict d ON e.location = d.street_name AND e.borough = d.borough)
SELECT CAST(row_number() OVER (ORDER BY event_date, event_id, borough, street_code) AS INTEGER) AS rank, *
FROM p ORDER BY rank LIMIT 100
"""


def sample_permitted_events(spark: SparkSession, folder: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    events = common.prepared_permitted_events(spark, folder).drop("police_precinct")
    return cleaning.sample_exact(events, n, seed, key=["event_id", "event_date", "borough", "street_code"])


def prepare_weather(spark: SparkSession, folder: str) -> DataFrame:
    return common.prepared_weather(spark, folder)


_WEATHER_CTE = """
w AS (SELECT CASE borough WHEN 'manhattan' THEN 'NY' WHEN 'bronx' THEN 'BX' WHEN 'brooklyn' THEN 'K'
                          WHEN 'queens' THEN 'Q' WHEN 'staten_island' THEN 'R' END AS borough,
             CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour, temp,
             CASE WHEN isnan(prcp) THEN NULL ELSE prcp END AS prcp, wspd, pres
      FROM weather_hourly)"""

PREPARE_WEATHER_SQL = f"WITH {_WEATHER_CTE} SELECT * FROM w"


def daily_rain(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_rain(common.prepared_weather(spark, folder))


DAILY_RAIN_SQL = f"WITH {_WEATHER_CTE} SELECT borough, date, bool_or(COALESCE(prcp > 0, false)) AS is_rainy FROM w GROUP BY ALL"


def street_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return centroids(read_table(spark, folder, "street_lines"))


def duplicate_street_codes(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "street_lines").select("segment_id", "street_code", "street")
    dup = A.duplicate_rows(lines, "street_code", "n_rows")
    return dup.select("segment_id", "street_code", "street", "n_rows").orderBy("street_code", "segment_id")


DUPLICATE_STREET_CODES_SQL = """
SELECT segment_id, street_code, street, n_rows FROM (
  SELECT segment_id, street_code, street, count(*) OVER (PARTITION BY street_code) AS n_rows FROM street_lines)
WHERE n_rows > 1 ORDER BY street_code, segment_id
"""


def precinct_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return A.precinct_count_histogram(read_table(spark, folder, "permitted_events"))


PRECINCT_COUNT_HISTOGRAM_SQL = """
WITH h AS (SELECT CAST(COALESCE(len(regexp_extract_all(police_precinct, '\\S+')), 0) AS INTEGER) AS n_precincts,
                  count(*) AS n_events FROM permitted_events GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, n_precincts) AS INTEGER) AS rank, n_precincts, n_events
FROM h ORDER BY rank LIMIT 10
"""


def businesses_per_street(spark: SparkSession, folder: str) -> DataFrame:
    return street_stats.businesses_per_street(common.linked_businesses(spark, folder), common.street_dictionary(spark, folder))


BUSINESSES_PER_STREET_SQL = f"""
WITH {DICTIONARY_CTE}, {_ACTIVE_BIZ_CTE},
l AS (SELECT b.normalised_name AS street_name, d.borough FROM biz b
      JOIN dict d ON b.normalised_name = d.street_name AND b.borough_code = CAST(d.borough AS VARCHAR)),
c AS (SELECT street_name, borough, count(*) AS n FROM l GROUP BY ALL)
SELECT d.street_name, d.borough, d.street_code, COALESCE(c.n, 0) AS n_businesses
FROM dict d LEFT JOIN c ON d.street_name = c.street_name AND d.borough = c.borough
"""


def schools_per_street_year(spark: SparkSession, folder: str) -> DataFrame:
    return street_stats.schools_per_street_year(common.linked_schools(spark, folder), common.street_dictionary(spark, folder))


SCHOOLS_PER_STREET_YEAR_SQL = f"""
WITH l AS ({LINK_SCHOOLS_SQL}),
{DICTIONARY_CTE},
c AS (SELECT street_code, borough, data_year, count(*) AS n FROM l GROUP BY ALL)
SELECT d.street_code, d.borough, d.street_name, c.data_year, COALESCE(c.n, 0) AS n_schools
FROM dict d LEFT JOIN c ON d.street_code = c.street_code AND d.borough = c.borough
"""


def attractions_per_street(spark: SparkSession, folder: str) -> DataFrame:
    return street_stats.attractions_per_street(common.linked_attractions(spark, folder))


ATTRACTIONS_PER_STREET_SQL = f"""
WITH l AS ({LINK_ATTRACTIONS_SQL})
SELECT street_code, borough, street_name, count(*) AS n_attractions FROM l GROUP BY ALL
"""


# ------------------------------------------------------------ match rates


def _match_row(step: str, rows: DataFrame, matches: DataFrame, keys) -> DataFrame:
    """One report row: input rows, joined rows and matched input rows, from
    the input and the per-key match counts of the side it joins."""
    joined = rows.join(matches, keys, "left")
    n = F.coalesce(F.col("_matches"), F.lit(0))
    return joined.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows_after"),
        F.count_if(n > 0).alias("matched_before"),
    ).select(F.lit(step).alias("step"), "*")


def join_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after each linking join, matched input rows and the rate."""
    streets = common.street_dictionary(spark, folder)
    by_name = streets.groupBy(F.col("street_name").alias("_k"), F.col("borough").alias("_b")).agg(
        F.count(F.lit(1)).alias("_matches")
    )

    biz = linking.active_businesses(read_table(spark, folder, "businesses")).select(
        F.col("normalised_name").alias("_k"), F.col("borough_code").alias("_b")
    )
    biz_matches = by_name.select("_k", F.col("_b").cast("string").alias("_b"), "_matches")
    rows = [_match_row("link_businesses", biz, biz_matches, ["_k", "_b"])]

    def fuzzy(step, prepared, name_col):
        left = prepared.select(F.col("borough").alias("_b"), S.token_sort_key(F.col(name_col)).alias("_k"))
        right = streets.select("borough", "street_code", S.token_sort_key(F.col("street_name")).alias("key")).where(
            F.col("key") != ""
        )
        keys = left.where((F.col("_k") != "") & F.col("_b").isNotNull()).select(
            F.col("_b").alias("borough"), F.col("_k").alias("key")
        )
        pairs = linking.fuzzy_key_pairs(keys, right)
        per_key = pairs.join(right.withColumnRenamed("key", "key_r"), ["borough", "key_r"]).groupBy(
            F.col("borough").alias("_b"), F.col("key_l").alias("_k")
        ).agg(F.count(F.lit(1)).alias("_matches"))
        return _match_row(step, left, per_key, ["_b", "_k"])

    rows.append(fuzzy("link_schools", linking.prepare_schools(read_table(spark, folder, "schools")), "_school_street"))
    rows.append(
        fuzzy(
            "link_attractions",
            linking.prepare_attractions(read_table(spark, folder, "attractions"), read_table(spark, folder, "attraction_fixes")),
            "_attraction_street",
        )
    )
    park = linking.park_event_locations(read_table(spark, folder, "park_events")).select(
        F.col("_location").alias("_k"), F.col("_borough_digit").alias("_b")
    )
    rows.append(_match_row("prepare_park_events", park, by_name, ["_k", "_b"]))
    permitted = linking.permitted_event_locations(read_table(spark, folder, "permitted_events")).where(
        F.col("borough").isNotNull()
    ).select(F.col("location").alias("_k"), F.col("borough").alias("_b"))
    rows.append(_match_row("prepare_permitted_events", permitted, by_name, ["_k", "_b"]))

    weather = common.prepared_weather(spark, folder)
    per_hour = weather.groupBy(
        F.col("borough").alias("_wb"), F.col("date").alias("_wd"), F.col("hour").alias("_wh")
    ).agg(F.count(F.lit(1)).alias("_matches"))
    from curbside.functions.dates import hour_or_noon

    tickets = common.cleaned_tickets(spark, folder).select(
        F.col("violation_county").alias("_wb"), F.col("issue_day").alias("_wd"), hour_or_noon(F.col("issue_date")).alias("_wh")
    )
    rows.append(_match_row("enrich_weather", tickets, per_hour, ["_wb", "_wd", "_wh"]))

    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    rate = F.when(F.col("rows_before") > 0, F.col("matched_before") / F.col("rows_before"))
    return out.withColumn("rate", rate)


def _street_centroids_sql() -> str:
    import math

    from curbside.functions import geo

    e2, n, big_f, rho0 = geo.projection_constants()
    e4, e6, e8 = e2**2, e2**3, e2**4
    c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
    c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
    c6 = 7 * e6 / 120 + 81 * e8 / 1120
    c8 = 4279 * e8 / 161280
    return f"""
WITH v AS (SELECT street_code, geometry, unnest(generate_series(1, len(geometry) - 1)) AS i
           FROM street_lines WHERE len(geometry) >= 2),
s AS (SELECT street_code, geometry[i] AS a, geometry[i + 1] AS b FROM v),
c AS (SELECT DISTINCT street_code,
        CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN a.x ELSE b.x END AS x1,
        CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN a.y ELSE b.y END AS y1,
        CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN b.x ELSE a.x END AS x2,
        CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN b.y ELSE a.y END AS y2 FROM s),
l AS (SELECT *, sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2)) AS len FROM c),
agg AS (SELECT street_code, sum(len) AS tl, sum(len * (x1 + x2) / 2) AS sx, sum(len * (y1 + y2) / 2) AS sy
        FROM l GROUP BY street_code),
names AS (SELECT street_code, array_to_string(list_sort(list_distinct(list(street))), ', ') AS street
          FROM street_lines GROUP BY street_code),
xy AS (SELECT names.street_code AS code, names.street,
              CASE WHEN tl > 0 THEN sx / tl END AS x, CASE WHEN tl > 0 THEN sy / tl END AS y
       FROM names LEFT JOIN agg USING (street_code)),
p AS (SELECT *, x * {geo.US_FOOT_M!r} - {geo.FALSE_EASTING_M!r} AS xs, {rho0!r} - (y * {geo.US_FOOT_M!r} - {geo.FALSE_NORTHING_M!r}) AS dy
      FROM xy),
q AS (SELECT *, atan2(xs, dy) AS theta,
             {math.pi / 2!r} - 2 * atan(pow(sqrt(xs * xs + dy * dy) / {geo.SEMI_MAJOR_M * big_f!r}, {1 / n!r})) AS chi FROM p)
SELECT TRY_CAST(substr(code, 1, 1) AS INTEGER) AS borough, TRY_CAST(substr(code, 2) AS BIGINT) AS street_code, street, x, y,
       degrees(theta / {n!r}) + {geo.ORIGIN_LONGITUDE!r} AS longitude,
       degrees(chi + {c2!r} * sin(2 * chi) + {c4!r} * sin(4 * chi) + {c6!r} * sin(6 * chi) + {c8!r} * sin(8 * chi)) AS latitude
FROM q
"""


STREET_CENTROIDS_SQL = _street_centroids_sql()


def _join_match_rates_sql() -> str:
    from curbside.plans.sql_parts import CLEANED_ALL_CTE, CLEANED_CTE, CONVERTED_CTE

    park_loc = street_rules("lower(location)", S.PARK_EVENT_RULES)

    def report(step, rows, matches):
        return (
            f"SELECT '{step}' AS step, count(*) AS rows_before, CAST(COALESCE(sum(m), 0) AS BIGINT) AS rows_after, "
            f"count(*) FILTER (WHERE m > 0) AS matched_before FROM (SELECT ({matches}) AS m FROM {rows})"
        )

    return f"""
WITH {DICTIONARY_CTE}, {_ACTIVE_BIZ_CTE}, {_PERMITTED_CTE.strip()},
{_attraction_ctes()},
s AS (SELECT {_SCHOOL_BOROUGH} AS borough, {token_sort(_SCHOOL_STREET)} AS k
      FROM schools WHERE primary_address_line_1 IS NOT NULL),
pk AS (SELECT {_BOROUGH_NAME.format(c='borough')} AS borough, {park_loc} AS loc
       FROM park_events WHERE date_and_time IS NOT NULL AND borough IS NOT NULL AND location IS NOT NULL),
{CONVERTED_CTE}, {CLEANED_ALL_CTE}, {CLEANED_CTE}, {_WEATHER_CTE},
r AS (
{report('link_businesses', 'biz b', "SELECT count(*) FROM dict d WHERE d.street_name = b.normalised_name AND CAST(d.borough AS VARCHAR) = b.borough_code")}
UNION ALL
{report('link_schools', 's', "SELECT count(*) FROM d WHERE d.borough = s.borough AND " + fuzzy_match('s.k', 'd.k'))}
UNION ALL
{report('link_attractions', 'a2 WHERE borough IS NOT NULL', "SELECT count(*) FROM d WHERE d.borough = a2.borough AND " + fuzzy_match(token_sort(_attraction_street("a2.street")), 'd.k'))}
UNION ALL
{report('prepare_park_events', 'pk WHERE borough IS NOT NULL', "SELECT count(*) FROM dict d WHERE d.street_name = pk.loc AND d.borough = pk.borough")}
UNION ALL
{report('prepare_permitted_events', 'e WHERE borough IS NOT NULL', "SELECT count(*) FROM dict d WHERE d.street_name = e.location AND d.borough = e.borough")}
UNION ALL
{report('enrich_weather', 'cleaned c', "SELECT count(*) FROM w WHERE w.borough = c.violation_county AND w.date = c.issue_day AND w.hour = COALESCE(hour(c.issue_date), 12)")}
)
SELECT *, CASE WHEN rows_before > 0 THEN matched_before / rows_before END AS rate FROM r
"""


JOIN_MATCH_RATES_SQL = _join_match_rates_sql()
