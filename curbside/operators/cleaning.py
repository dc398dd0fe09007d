"""Ticket conversion and cleaning.

Both jobs are a single projection (plus one filter for cleaning): no shuffle,
no Python, one pass over the data, so they scale linearly with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions import codes as C
from curbside.functions import dates as D
from curbside.functions import lookups as L

# Raw text columns that become integers, 0 standing for missing or bad values.
INTEGER_FILLED_COLUMNS = ["law_section", "vehicle_year", "feet_from_curb", "violation_precinct", "issuer_precinct", "issuer_code"]

CONVERTED_STRING_COLUMNS = [
    "plate_id", "registration_state", "plate_type", "vehicle_body_type", "vehicle_make", "issuing_agency",
    "vehicle_expiration_date", "violation_location", "issuer_command", "issuer_squad", "violation_time",
    "time_first_observed", "violation_county", "violation_in_front_of_or_opposite", "house_number", "street_name",
    "intersecting_street", "date_first_observed", "sub_division", "violation_legal_code", "days_parking_in_effect",
    "from_hours_in_effect", "to_hours_in_effect", "vehicle_color", "unregistered_vehicle", "meter_number",
    "violation_post_code", "violation_description", "no_standing_or_stopping_violation", "hydrant_violation",
    "double_parking_violation", "source_file",
]

CONVERTED_COLUMNS = (
    ["summons_number", "violation_code", "street_code1", "street_code2", "street_code3", "issue_date", "data_year"]
    + INTEGER_FILLED_COLUMNS
    + CONVERTED_STRING_COLUMNS
)

CLEANED_COLUMNS = [
    "summons_number", "plate_id", "registration_state", "plate_type", "violation_code", "vehicle_body_type",
    "vehicle_make", "issuing_agency", "street_code", "vehicle_expiration_date", "violation_precinct",
    "issuer_precinct", "issuer_code", "issuer_command", "issuer_squad", "violation_county",
    "violation_in_front_of_or_opposite", "house_number", "street_name", "intersecting_street", "issue_date",
    "issue_day", "date_first_observed", "law_section", "sub_division", "violation_legal_code",
    "days_parking_in_effect", "from_hours_in_effect", "to_hours_in_effect", "vehicle_color", "unregistered_vehicle",
    "vehicle_year", "meter_number", "feet_from_curb", "violation_post_code", "violation_description",
    "no_standing_or_stopping_violation", "hydrant_violation", "double_parking_violation", "data_year",
]

# Values that stand for "unknown" in the cleaned table.
ZERO_IS_NULL_COLUMNS = ["violation_code", "violation_precinct", "issuer_precinct", "issuer_code", "law_section"]
METER_SENTINELS = ["0", "-"]


def data_year_from_file(c) -> F.Column:
    """The four-digit year in a yearly file name (`tickets_fy2018.csv` gives 2018)."""
    return F.regexp_extract(c, r"(\d{4})", 1).try_cast("int")


def convert_raw_tickets(raw: DataFrame) -> DataFrame:
    """Typed ticket table from raw rows bound by header name.

    Integer-like text columns become BIGINT (0 when null or not an integer);
    `issue_date` becomes a timestamp from whichever accepted format fits; the
    data year comes from the file name (or an existing `data_year` column).
    """
    cols = set(raw.columns)
    data_year = F.col("data_year").cast("int") if "data_year" in cols else data_year_from_file(F.col("source_file"))
    return raw.select(
        *[F.col(c).cast("bigint").alias(c) for c in ["summons_number", "violation_code", "street_code1", "street_code2", "street_code3"]],
        D.parse_mixed_date(F.col("issue_date").cast("string")).alias("issue_date"),
        data_year.alias("data_year"),
        *[C.to_bigint_or_zero(F.col(c).cast("string")).alias(c) for c in INTEGER_FILLED_COLUMNS],
        *[F.col(c).cast("string").alias(c) for c in CONVERTED_STRING_COLUMNS],
    )


def cleaned_projection(converted: DataFrame, max_year: int = L.MAX_VEHICLE_YEAR, county_unknown: str = "keep", keep=()):
    """Every cleaned ticket column, computed for every row (no row dropped).

    Columns named in keep pass through unchanged.
    """
    c = F.col
    issue_day = c("issue_date").cast("date")
    return converted.select(
        c("summons_number"),
        C.clean_plate_id(c("plate_id")).alias("plate_id"),
        C.keep_allowed(c("registration_state"), L.ALLOWED_STATES).alias("registration_state"),
        C.keep_allowed(c("plate_type"), L.ALLOWED_PLATE_TYPES).alias("plate_type"),
        F.nullif(c("violation_code"), F.lit(0)).alias("violation_code"),
        c("vehicle_body_type"),
        F.upper(c("vehicle_make")).alias("vehicle_make"),
        c("issuing_agency"),
        C.first_street_code(c("street_code1"), c("street_code2"), c("street_code3")).alias("street_code"),
        D.parse_compact_date(c("vehicle_expiration_date")).alias("vehicle_expiration_date"),
        F.nullif(c("violation_precinct"), F.lit(0)).alias("violation_precinct"),
        F.nullif(c("issuer_precinct"), F.lit(0)).alias("issuer_precinct"),
        F.nullif(c("issuer_code"), F.lit(0)).alias("issuer_code"),
        c("issuer_command"),
        c("issuer_squad"),
        C.canonical_county(c("violation_county"), county_unknown).alias("violation_county"),
        c("violation_in_front_of_or_opposite"),
        c("house_number"),
        c("street_name"),
        c("intersecting_street"),
        D.combine_date_time(issue_day, c("violation_time")).alias("issue_date"),
        issue_day.alias("issue_day"),
        D.combine_date_time(D.parse_compact_date(c("date_first_observed")), c("time_first_observed")).alias(
            "date_first_observed"
        ),
        F.nullif(c("law_section"), F.lit(0)).alias("law_section"),
        c("sub_division"),
        c("violation_legal_code"),
        C.pad_day_mask(c("days_parking_in_effect")).alias("days_parking_in_effect"),
        D.parse_clock_time(c("from_hours_in_effect")).alias("from_hours_in_effect"),
        D.parse_clock_time(c("to_hours_in_effect")).alias("to_hours_in_effect"),
        c("vehicle_color"),
        C.unregistered_flag(c("unregistered_vehicle")).alias("unregistered_vehicle"),
        C.valid_vehicle_year(c("vehicle_year"), max_year).alias("vehicle_year"),
        C.nullify_values(c("meter_number"), METER_SENTINELS).alias("meter_number"),
        c("feet_from_curb"),
        c("violation_post_code"),
        c("violation_description"),
        c("no_standing_or_stopping_violation"),
        c("hydrant_violation"),
        c("double_parking_violation"),
        c("data_year"),
        *keep,
    )


def clean_tickets(converted: DataFrame, max_year: int = L.MAX_VEHICLE_YEAR, county_unknown: str = "keep") -> DataFrame:
    """Cleaned tickets: parsed dates and clocks, canonical codes, real nulls.

    Rows without an issue time or a street code are dropped; repeated rows stay.
    """
    return cleaned_projection(converted, max_year, county_unknown).where(
        F.col("issue_date").isNotNull() & F.col("street_code").isNotNull()
    )


def collapse_rare(df: DataFrame, column: str, min_count: int = 100, other: str = "OTHER", upper: bool = True):
    """Replace values seen fewer than `min_count` times by `other`; null stays null.

    Values with more than a thousandth of all rows, of which there are at most
    1,000, are looked up in every task. Only the others are joined by value, so
    no task receives all rows of a frequent one.
    """
    value = F.upper(F.col(column)) if upper else F.col(column)
    keyed = df.withColumn(column, value)
    present = keyed.where(F.col(column).isNotNull())
    total = present.count()
    counts = present.groupBy(column).agg(F.count(F.lit(1)).alias("_value_count"))
    hot = counts.where(F.col("_value_count") * 1000 > total).select(F.col(column).alias("_hot"), F.col("_value_count").alias("_hot_count"))
    marked = keyed.join(F.broadcast(hot), F.col(column) == F.col("_hot"), "left")
    # Rows that need no lookup are spread by keys that no value equals.
    spread = F.concat(F.lit("\0"), F.pmod(F.xxhash64(*df.columns), F.lit(10_000)).cast("string"))
    marked = marked.withColumn("_key", F.when(F.col("_hot").isNull() & F.col(column).isNotNull(), F.col(column)).otherwise(spread))
    rest = counts.where(F.col("_value_count") * 1000 <= total).withColumnRenamed(column, "_key")
    joined = marked.join(rest, "_key", "left")
    seen = F.coalesce("_hot_count", "_value_count")
    return joined.withColumn(column, F.when(seen < min_count, F.lit(other)).otherwise(F.col(column))).select(*df.columns)


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Drop rows with a null in any of `subset` (or in any column)."""
    return df.dropna(how="any", subset=subset)


def hash_unit(key_cols, seed: int) -> F.Column:
    """A reproducible pseudo-random number in [0, 1) from key columns and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in key_cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_fraction(df: DataFrame, fraction: float, seed: int = 42, key=("summons_number",)) -> DataFrame:
    """Keep rows whose key hashes below `fraction`.

    Whether a row is kept depends only on its key and the seed, so copies of a
    row stay together and a re-run returns the same rows. No shuffle.
    """
    return df.where(hash_unit(list(key), seed) < fraction)


def smallest_n(df: DataFrame, score, n: int, tiebreak=(), buckets: int = 1000) -> DataFrame:
    """The `n` rows with the smallest numeric `score`, ties broken by `tiebreak`.

    A plain sort-and-limit merges up to n rows from every partition in one
    place. Instead, rows are counted in equal ranges of the score, and the range
    that holds the n-th row is divided again until little more than n rows lie
    up to its end. Only those are sorted. Each pass sends the driver at most
    `buckets` counts.
    """
    scored = df.withColumn("_score", score.cast("double"))
    low, high, total = scored.agg(F.min("_score"), F.max("_score"), F.count("*")).first()
    if total <= n:
        return scored.drop("_score")
    below, upto = 0, total
    while upto > 1.05 * n + 1000 and low < high:
        place = F.least(F.floor((F.col("_score") - low) / ((high - low) / buckets)), F.lit(buckets - 1))
        inside = scored.where(F.col("_score").between(low, high)).groupBy(place.alias("place"))
        for _, count, low, high in sorted(map(tuple, inside.agg(F.count("*"), F.min("_score"), F.max("_score")).collect())):
            upto = below + count
            if upto >= n:
                break
            below = upto
    order = [F.col("_score").asc()] + [F.col(k).asc_nulls_last() for k in tiebreak]
    return scored.where(F.col("_score") <= high).orderBy(*order).limit(n).drop("_score")


def sample_exact(df: DataFrame, n: int, seed: int = 42, key=None) -> DataFrame:
    """Exactly min(n, rows) rows, the n with the smallest seeded key hash;
    the same seed gives the same rows."""
    key = list(key or df.columns)
    return smallest_n(df, hash_unit(key, seed), n, tiebreak=key)


def distinct_rows(df: DataFrame, cols=None) -> DataFrame:
    """Each distinct row once (nulls equal to nulls), or distinct values of `cols`."""
    return df.dropDuplicates(cols) if cols else df.distinct()


def nullify_sentinels(df: DataFrame, sentinels: dict) -> DataFrame:
    """Null out sentinel values per column, e.g. `{"meter_number": ["0", "-"]}`."""
    return df.withColumns({c: C.nullify_values(F.col(c), values) for c, values in sentinels.items()})


def union_tagged(frames: dict, tag_col: str) -> DataFrame:
    """Stack tables (per borough, per year, ...) by column name, keeping
    duplicates, with the dict key of each table in `tag_col`."""
    out = None
    for tag, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
