"""Side tables linked to the street dictionary.

Side tables (businesses, schools, attractions, events, weather, street lines)
grow to a fixed size, far smaller than the tickets. They are prepared here with
column expressions and equi-joins; the fuzzy street match is expressed as
equi-joins on deletion variants or, for long names, on segments, so no pair of
names is ever compared by a nested loop.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions import codes as C
from curbside.functions import streets as S

# Zero-based, end-excluded slices of a street-dictionary line.
DICTIONARY_LAYOUT = {"street_name": (2, 34), "flag": (35, 36), "borough": (36, 37), "street_code": (37, 42)}


def build_street_dictionary(raw: DataFrame, column: str = "record") -> DataFrame:
    """Normalised (street_name, borough, street_code) rows of the fixed-width dictionary.

    Repeated lines collapse to one row; alias names of one code stay separate
    rows. Lines whose borough or code is not a digit string are dropped.
    """
    rec = F.col(column)

    def piece(name):
        start, end = DICTIONARY_LAYOUT[name]
        return F.trim(F.substring(rec, start + 1, end - start))

    borough, code = piece("borough"), piece("street_code")
    return (
        raw.select(
            S.dictionary_name(piece("street_name")).alias("street_name"),
            F.when(borough.rlike(r"^\d+$"), borough.cast("int")).alias("borough"),
            F.when(code.rlike(r"^\d+$"), code.cast("bigint")).alias("street_code"),
        )
        .where(F.col("borough").isNotNull() & F.col("street_code").isNotNull())
        .distinct()
    )


def match_street_exact(df: DataFrame, streets: DataFrame, name_col: str, borough_col: str) -> DataFrame:
    """Inner equi-join of rows to dictionary streets on (name, borough)."""
    right = streets.select(
        F.col("street_name").alias("_dict_name"), F.col("borough").alias("_dict_borough"), "street_code"
    )
    joined = df.join(
        right, (F.col(name_col) == F.col("_dict_name")) & (F.col(borough_col) == F.col("_dict_borough")), "inner"
    )
    return joined.drop("_dict_name", "_dict_borough")


def unmatched_addresses(df: DataFrame, streets: DataFrame, name_col: str, borough_col: str) -> DataFrame:
    """Rows whose (name, borough) finds no dictionary street (a left anti join)."""
    right = streets.select(F.col("street_name").alias("_dict_name"), F.col("borough").alias("_dict_borough"))
    return df.join(
        right, (F.col(name_col) == F.col("_dict_name")) & (F.col(borough_col) == F.col("_dict_borough")), "left_anti"
    )


# ---------------------------------------------------------------- fuzzy match


def _deletion_variants(key: F.Column, max_deletions: int) -> F.Column:
    """Array of struct(v, d): `key` with every choice of up to `max_deletions`
    characters deleted, `d` being the number deleted."""

    def delete_one(e, d):
        positions = F.sequence(F.lit(1), F.greatest(F.length(e["v"]), F.lit(1)))
        return F.transform(
            positions,
            lambda i: F.struct(
                F.concat(F.substring(e["v"], F.lit(1), i - 1), F.substring(e["v"], i + 1, F.length(e["v"]))).alias("v"),
                F.lit(d).alias("d"),
            ),
        )

    def deleter(d):
        return lambda e: delete_one(e, d)

    level = F.array(F.struct(key.alias("v"), F.lit(0).alias("d")))
    out = level
    for d in range(1, max_deletions + 1):
        level = F.array_distinct(F.flatten(F.transform(level, deleter(d))))
        out = F.concat(out, level)
    return out


def max_indel_distance(threshold: int, max_len: int) -> int:
    """Largest insert/delete distance a pair can have and still score above
    `threshold`, when one name has at most `max_len` characters."""
    f = (99.5 - threshold) / 100.0
    if f <= 0:
        return 0
    return int((2 * max_len * f) / (1 - f) + 1e-9)


def _within(dist, threshold: int) -> F.Column:
    """score > threshold  <=>  100 * (1 - dist / T) >= threshold + 0.5, kept in integers."""
    total = F.length("key_l") + F.length("key_r")
    return 200 * (total - dist) >= (2 * threshold + 1) * total


def _pairs_by_variants(left: DataFrame, right: DataFrame, threshold: int, deletions: int, longest: int) -> DataFrame:
    """Pairs of short keys: each shares a variant with at most `deletions` characters left out.

    The smallest number of deletions over the shared variants is the distance itself.
    """

    def variants(df, side):
        return df.select(
            "borough", F.col("key").alias(f"key_{side}"), F.explode(_deletion_variants(F.col("key"), deletions)).alias("e")
        ).select("borough", f"key_{side}", F.col("e.v").alias("variant"), F.col("e.d").alias(f"d_{side}")).groupBy(
            "borough", f"key_{side}", "variant"
        ).agg(F.min(f"d_{side}").alias(f"d_{side}"))

    # A key longer than that is too far from every one on the right.
    lv = variants(left.where(F.length("key") <= longest + deletions), "l")
    pairs = (
        lv.join(variants(right, "r"), ["borough", "variant"], "inner")
        .groupBy("borough", "key_l", "key_r")
        .agg(F.min(F.col("d_l") + F.col("d_r")).alias("dist"))
    )
    return pairs.where(_within(F.col("dist"), threshold)).select("borough", "key_l", "key_r")


def shared_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, by one step on bit rows for each character."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    row = whole = (1 << len(a)) - 1
    for c in b:
        hit = row & places.get(c, 0)
        row = (row + hit) | (row - hit)
    return len(a) - (row & whole).bit_count()


@F.pandas_udf(T.IntegerType())
def _indel_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(x) + len(y) - 2 * shared_length(x, y) for x, y in zip(a, b)], dtype="int32")


def _pairs_by_segments(left: DataFrame, right: DataFrame, threshold: int) -> DataFrame:
    """Pairs with long keys on the right.

    A key that may differ by d insertions and deletions is cut into d + 1
    segments, of which at least one stays whole. Keys with an equal piece are
    candidates, and their distance decides.
    """
    size = F.length("key")
    share = (99.5 - threshold) / 100.0
    parts = F.least(size, F.floor(2 * size * share / (1 - share) + 1e-9).cast("int") + 1)
    start = lambda i: F.floor(i * size / parts).cast("int")
    cuts = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.substring(F.col("key"), start(i) + 1, start(i + 1) - start(i)))
    pieces = right.select("borough", F.col("key").alias("key_r"), F.explode(F.array_distinct(cuts)).alias("piece"))
    # At most as many as the longest key has characters.
    lengths = [r[0] for r in pieces.select(F.length("piece")).distinct().collect()]
    none = F.array().cast("array<string>")

    def pieces_of(n: int) -> F.Column:
        starts = F.sequence(F.lit(1), F.greatest(size - n + 1, F.lit(1)))
        return F.when(size >= n, F.transform(starts, lambda i: F.substring(F.col("key"), i, F.lit(n)))).otherwise(none)

    all_pieces = F.flatten(F.array(none, *map(pieces_of, lengths)))
    mine = left.select("borough", F.col("key").alias("key_l"), F.explode(F.array_distinct(all_pieces)).alias("piece"))
    candidates = mine.join(pieces, ["borough", "piece"]).select("borough", "key_l", "key_r").distinct()
    # The difference in length is the least possible distance.
    candidates = candidates.where(_within(F.abs(F.length("key_l") - F.length("key_r")), threshold))
    return candidates.where(_within(_indel_distance("key_l", "key_r"), threshold))


def fuzzy_key_pairs(left_keys: DataFrame, right_keys: DataFrame, threshold: int = 97, max_deletions: int = 1):
    """Pairs of (borough, key) whose token-sort score is above `threshold`.

    The score is round(100 * (1 - d / T)), with T the summed key lengths and d
    the insertions plus deletions turning one key into the other. The distance
    allowed grows with the length of the dictionary key. Up to max_deletions,
    keys are joined on their variants with characters left out; longer keys are
    joined on segments. Both find every pair.
    """
    left, right = (keys.select("borough", "key").distinct() for keys in (left_keys, right_keys))
    longest = right.agg(F.max(F.length("key"))).first()[0] or 0
    short = longest
    while max_indel_distance(threshold, short) > max_deletions:
        short -= 1
    found = _pairs_by_variants(left, right.where(F.length("key") <= short), threshold, max_indel_distance(threshold, short), short)
    if short == longest:
        return found
    return found.union(_pairs_by_segments(left, right.where(F.length("key") > short), threshold))


def match_street_fuzzy(df: DataFrame, streets: DataFrame, name_col: str, borough_col: str, threshold: int = 97,
                       max_deletions: int = 1) -> DataFrame:
    """Rows joined to every dictionary street of the same borough whose name
    scores above `threshold`. Empty names never match; repeated rows repeat.

    Adds `street_code` and `street_name` (the dictionary name).
    """
    left = df.withColumn("_fz_key", S.token_sort_key(F.col(name_col))).withColumn("_fz_borough", F.col(borough_col))
    left = left.where((F.col("_fz_key") != "") & F.col("_fz_borough").isNotNull())
    right = streets.select(
        "borough", "street_code", F.col("street_name").alias("_fz_dict_name"), S.token_sort_key(F.col("street_name")).alias("key")
    ).where(F.col("key") != "")
    pairs = fuzzy_key_pairs(
        left.select(F.col("_fz_borough").alias("borough"), F.col("_fz_key").alias("key")), right, threshold, max_deletions
    )
    matched_keys = pairs.join(right.withColumnRenamed("key", "key_r"), ["borough", "key_r"], "inner").select(
        F.col("borough").alias("_fz_borough"), F.col("key_l").alias("_fz_key"), "street_code",
        F.col("_fz_dict_name").alias("street_name"),
    )
    existing = [c for c in ("street_code", "street_name") if c in df.columns]
    return left.drop(*existing).join(matched_keys, ["_fz_borough", "_fz_key"], "inner").drop("_fz_borough", "_fz_key")


# ---------------------------------------------------------------- side tables


BUSINESS_COLUMNS = [
    "address_street_name", "borough", "street_code", "license_status", "license_type", "industry", "business_name",
    "business_name_2", "dca_license_number", "longitude", "latitude", "location",
]


def active_businesses(biz: DataFrame) -> DataFrame:
    """Active licences with a street name and borough, street name normalised."""
    return biz.where(
        (F.col("license_status") == "Active") & F.col("address_street_name").isNotNull() & F.col("borough_code").isNotNull()
    ).withColumn("normalised_name", S.normalize_street(F.col("address_street_name"), "business"))


def link_businesses(biz: DataFrame, streets: DataFrame) -> DataFrame:
    """Active businesses with the street code of their exact (name, borough) match.

    `address_street_name` holds the normalised name that matched.
    """
    kept = active_businesses(biz).withColumn("_borough_text", F.col("borough_code"))
    right = streets.select(
        F.col("street_name").alias("normalised_name"), F.col("borough").cast("string").alias("_borough_text"),
        F.col("borough"), "street_code",
    )
    joined = kept.join(right, ["normalised_name", "_borough_text"], "inner")
    return joined.select(F.col("normalised_name").alias("address_street_name"), *BUSINESS_COLUMNS[1:])


def unmatched_businesses(biz: DataFrame, streets: DataFrame) -> DataFrame:
    kept = active_businesses(biz).withColumn("_borough_text", F.col("borough_code"))
    right = streets.select(F.col("street_name").alias("normalised_name"), F.col("borough").cast("string").alias("_borough_text"))
    return kept.join(right, ["normalised_name", "_borough_text"], "left_anti").select(
        "dca_license_number", "address_street_name", "normalised_name", "borough_code"
    )


SCHOOL_COLUMNS = ["dbn", "school_name", "data_year", "total_students", "bus", "subway", "city", "borough", "street_code", "street_name"]


def prepare_schools(schools: DataFrame) -> DataFrame:
    """Directory rows with a borough digit and the street part of the address."""
    street = S.normalize_street(S.strip_house_number(F.col("primary_address_line_1"), "token"), "schools")
    return schools.where(F.col("primary_address_line_1").isNotNull()).select(
        "*", C.school_letter_to_digit(F.col("boro")).alias("borough"), street.alias("_school_street")
    )


def link_schools(schools: DataFrame, streets: DataFrame, threshold: int = 97) -> DataFrame:
    """Yearly school rows fuzzy-matched to dictionary streets of their borough."""
    prepared = prepare_schools(schools)
    matched = match_street_fuzzy(prepared, streets, "_school_street", "borough", threshold)
    return matched.select(*SCHOOL_COLUMNS)


def apply_overrides(df: DataFrame, fixes: DataFrame, key: str, column: str) -> DataFrame:
    """Replace `column` by the correction of the same `key`, where one exists."""
    one_fix = fixes.groupBy(key).agg(F.max(column).alias("_fix"))
    return df.join(one_fix, key, "left").withColumn(column, F.coalesce(F.col("_fix"), F.col(column))).drop("_fix")


def prepare_attractions(attractions: DataFrame, fixes: DataFrame) -> DataFrame:
    fixed = apply_overrides(attractions, fixes, "tourist_spot", "address")
    street, borough = S.split_address_borough(F.col("address"))
    out = fixed.select("*", street.alias("_street_raw"), borough.alias("borough")).where(F.col("borough").isNotNull())
    return out.withColumn(
        "_attraction_street", S.normalize_street(S.strip_house_number(F.col("_street_raw"), "digits"), "attractions")
    )


def link_attractions(attractions: DataFrame, fixes: DataFrame, streets: DataFrame, threshold: int = 97) -> DataFrame:
    """Attractions with borough split from the address, corrections applied and
    streets fuzzy-matched."""
    prepared = prepare_attractions(attractions, fixes)
    matched = match_street_fuzzy(prepared, streets, "_attraction_street", "borough", threshold)
    return matched.select("tourist_spot", "borough", "street_code", "street_name")


def park_event_locations(events: DataFrame) -> DataFrame:
    kept = events.where(F.col("date_and_time").isNotNull() & F.col("borough").isNotNull() & F.col("location").isNotNull())
    return kept.select(
        "*",
        F.to_date("date_and_time").alias("event_date"),
        F.date_format("date_and_time", "HH:mm:ss").alias("event_time"),
        C.borough_name_to_digit(F.col("borough")).alias("_borough_digit"),
        S.normalize_street(F.col("location"), "park_events").alias("_location"),
    ).where(F.col("_borough_digit").isNotNull())


def prepare_park_events(events: DataFrame, streets: DataFrame) -> DataFrame:
    """Park events with date, time, borough digit and matched street code."""
    located = park_event_locations(events).drop("borough").withColumnRenamed("_borough_digit", "borough")
    joined = match_street_exact(located, streets, "_location", "borough")
    return joined.select("event_id", "event_date", "event_time", "borough", "street_code")


def permitted_event_locations(events: DataFrame) -> DataFrame:
    """Same-day permitted events from 2014 on, with borough digit and the cut,
    normalised location."""
    kept = events.where(
        (F.year("start_date_time") >= 2014)
        & (F.to_date("start_date_time") == F.to_date("end_date_time"))
        & F.col("event_borough").isNotNull()
        & F.col("event_location").isNotNull()
    )
    return kept.select(
        "*",
        F.to_date("start_date_time").alias("event_date"),
        C.borough_name_to_digit(F.col("event_borough")).alias("borough"),
        S.normalize_street(F.col("event_location"), "permitted_events").alias("location"),
    )


def prepare_permitted_events(events: DataFrame, streets: DataFrame) -> DataFrame:
    located = permitted_event_locations(events).where(F.col("borough").isNotNull())
    joined = match_street_exact(located, streets, "location", "borough")
    return joined.select("event_id", "event_date", "event_type", "borough", "street_code", "police_precinct")


def unmatched_event_locations(events: DataFrame, streets: DataFrame) -> DataFrame:
    located = permitted_event_locations(events).where(F.col("borough").isNotNull())
    counts = located.groupBy("location", "borough").agg(F.count(F.lit(1)).alias("n_events"))
    return unmatched_addresses(counts, streets, "location", "borough")


def prepare_weather(weather: DataFrame) -> DataFrame:
    """Hourly weather keyed by borough code, date and hour; NaN rain becomes null."""
    return weather.select(
        C.weather_slug_to_code(F.col("borough")).alias("borough"),
        F.to_date("time").alias("date"),
        F.hour("time").alias("hour"),
        "temp",
        F.when(~F.isnan("prcp"), F.col("prcp")).alias("prcp"),
        "wspd",
        "pres",
    )
