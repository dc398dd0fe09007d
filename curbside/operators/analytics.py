"""Exploratory aggregates, profiles and top-k reports.

All aggregates are hash aggregations that Spark runs in two phases (partial
per task, final after the shuffle), so a hot key is combined map-side before
it moves. Top-k reports sort only the aggregated groups, never the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import codes as C
from curbside.functions import dates as D


def _order_key(name: str, ascending: bool = True, nulls_last: bool = True):
    c = F.col(name)
    if ascending:
        return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
    return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()


def ranked_top(df: DataFrame, k: int, order, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of `df` by `order`, numbered 1..k.

    `df` is an aggregate; the limit runs as a per-partition top-k and one
    merge of at most k rows per partition, and only those k rows are numbered.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)


def top_values(df: DataFrame, column: str, k: int = 10, count_col: str = "n", drop_null: bool = False) -> DataFrame:
    """Most frequent values of a column; null is a group unless `drop_null`.

    Ties break by value ascending, null last.
    """
    src = df.where(F.col(column).isNotNull()) if drop_null else df
    counts = src.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    return ranked_top(counts, k, [F.col(count_col).desc(), _order_key(column)])


def value_counts(df: DataFrame, column: str, dropna: bool = False, count_col: str = "n") -> DataFrame:
    src = df.where(F.col(column).isNotNull()) if dropna else df
    return src.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))


def row_count(df: DataFrame, predicate=None) -> int:
    return (df.where(predicate) if predicate is not None else df).count()


def ticket_row_count(converted: DataFrame) -> DataFrame:
    """All rows, and rows with any non-zero street code."""
    any_street = (F.col("street_code1") != 0) | (F.col("street_code2") != 0) | (F.col("street_code3") != 0)
    return converted.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.coalesce(any_street, F.lit(False))).alias("with_street")
    )


def _unpivot_single_row(row_df: DataFrame, columns, name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row aggregate with one column per input column into rows."""
    return row_df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).alias(value_col)) for c in columns])).alias("_kv")
    ).select("_kv.*")


def non_null_counts(df: DataFrame, predicate=None) -> DataFrame:
    """Non-null count of every column (optionally among rows matching `predicate`).

    One aggregate pass computes all counts; only the one-row result is unpivoted.
    """
    src = df.where(predicate) if predicate is not None else df
    agg = src.agg(*[F.count(F.col(c)).alias(c) for c in src.columns])
    return _unpivot_single_row(agg, src.columns, "column_name", "non_null")


def max_string_lengths(df: DataFrame, group_col: str = "source_file") -> DataFrame:
    """Longest value, in characters, of every column per file.

    The aggregate keeps one row per file with one maximum per column; only that
    small result is unpivoted to (file, column, length) rows.
    """
    cols = [c for c in df.columns if c != group_col]
    agg = df.groupBy(group_col).agg(*[F.max(F.char_length(F.col(c).cast("string"))).cast("int").alias(c) for c in cols])
    return agg.select(
        group_col,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("max_length")) for c in cols])).alias("_kv"),
    ).select(group_col, "_kv.column_name", "_kv.max_length")


def parse_loss_report(pairs: dict, df: DataFrame) -> DataFrame:
    """Percent null before and after a parse, per column, in one pass.

    `pairs` maps a column name to (raw column, parsed column).
    """
    names = list(pairs)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name in names:
        raw, parsed = pairs[name]
        aggs.append(F.count_if(raw.isNull()).alias(f"{name}__before"))
        aggs.append(F.count_if(parsed.isNull()).alias(f"{name}__after"))
    agg = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    (100.0 * F.col(f"{n}__before") / F.nullif(F.col("_rows"), F.lit(0))).alias("pct_before"),
                    (100.0 * F.col(f"{n}__after") / F.nullif(F.col("_rows"), F.lit(0))).alias("pct_after"),
                )
                for n in names
            ]
        )
    )
    out = agg.select(rows.alias("_r")).select("_r.*")
    return out.withColumn("pct_lost", F.col("pct_after") - F.col("pct_before"))


def rare_value_report(df: DataFrame, column: str, min_count: int = 100, upper: bool = True) -> DataFrame:
    """Distinct values, rare values (fewer than `min_count` rows), the rest,
    and the percent rare. Null counts as one value."""
    value = F.upper(F.col(column)) if upper else F.col(column)
    counts = df.groupBy(value.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    agg = counts.agg(F.count(F.lit(1)).alias("n_distinct"), F.count_if(F.col("_n") < min_count).alias("n_rare"))
    return agg.select(
        "n_distinct",
        "n_rare",
        (F.col("n_distinct") - F.col("n_rare")).alias("n_kept"),
        (100.0 * F.col("n_rare") / F.nullif(F.col("n_distinct"), F.lit(0))).alias("pct_rare"),
    )


def column_mismatch(df: DataFrame, a, b) -> DataFrame:
    """Rows, and rows where two columns differ (two nulls agree)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(~a.eqNullSafe(b)).alias("n_differ"))


def tickets_by_clock_hour(raw: DataFrame, column: str = "violation_time") -> DataFrame:
    """Counts by the first two characters of raw clock values, per A/P mark."""
    t = F.col(column)
    halves = F.filter(
        F.array(F.when(F.instr(t, "A") > 0, F.lit("A")), F.when(F.instr(t, "P") > 0, F.lit("P"))), lambda x: x.isNotNull()
    )
    out = raw.select(F.explode(halves).alias("half"), F.substring(t, 1, 2).alias("hour"))
    return out.groupBy("half", "hour").agg(F.count(F.lit(1)).alias("n")).orderBy("half", "hour")


def precinct_count_histogram(events: DataFrame, k: int = 10) -> DataFrame:
    """Events by the number of whitespace-separated precincts they list."""
    n = F.coalesce(F.size(F.regexp_extract_all(F.col("police_precinct"), F.lit(r"\S+"), 0)), F.lit(0))
    counts = events.groupBy(n.cast("int").alias("n_precincts")).agg(F.count(F.lit(1)).alias("n_events"))
    return ranked_top(counts, k, [F.col("n_events").desc(), F.col("n_precincts").asc()])


def second_last_word(c) -> F.Column:
    words = F.split(c, " ")
    return F.when(F.size(words) >= 2, F.try_element_at(words, F.lit(-2)))


def top_cross_streets(clean: DataFrame, street: str = "Broadway", k: int = 10) -> DataFrame:
    """Most named cross streets on tickets written on one exact street name."""
    cross = clean.where(F.col("street_name") == street).select(second_last_word(F.col("intersecting_street")).alias("cross"))
    counts = cross.where(F.col("cross").isNotNull()).groupBy("cross").agg(F.count(F.lit(1)).alias("n"))
    return ranked_top(counts, k, [F.col("n").desc(), F.col("cross").asc()])


def tickets_per_year(converted: DataFrame) -> DataFrame:
    counts = converted.groupBy("data_year").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("data_year").asc_nulls_last())


def county_value_counts(raw: DataFrame) -> DataFrame:
    counts = raw.groupBy("violation_county").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("borough", C.canonical_county(F.col("violation_county"), "null"))


def daily_counts(df: DataFrame, keys=("borough",), day_col: str = "issue_day", count_col: str = "n") -> DataFrame:
    return df.groupBy(*keys, day_col).agg(F.count(F.lit(1)).alias(count_col))


def daily_ticket_counts(clean: DataFrame) -> DataFrame:
    """Tickets per (borough, issue day); null borough is its own group."""
    return daily_counts(clean.withColumnRenamed("violation_county", "borough"))


def daily_rain(weather: DataFrame) -> DataFrame:
    """Per (borough, date): true if any hour had rain; null or NaN is no rain."""
    rainy = F.coalesce((F.col("prcp") > 0) & ~F.isnan("prcp"), F.lit(False))
    return weather.groupBy("borough", "date").agg(F.bool_or(rainy).alias("is_rainy"))


def time_of_day(hour) -> F.Column:
    """Band of an hour: morning 6-11, afternoon 12-17, evening 18-23, else night."""
    return (
        F.when(hour.between(6, 11), "morning")
        .when(hour.between(12, 17), "afternoon")
        .when(hour.between(18, 23), "evening")
        .otherwise("night")
    )


def tickets_by_time_of_day(clean: DataFrame) -> DataFrame:
    band = time_of_day(F.hour("issue_date"))
    return clean.groupBy(F.col("violation_county").alias("borough"), band.alias("band")).agg(F.count(F.lit(1)).alias("n"))


def expired_registration_share(clean: DataFrame) -> DataFrame:
    expired = F.coalesce(F.col("vehicle_expiration_date") < F.col("issue_day"), F.lit(False))
    return (
        clean.groupBy(F.col("violation_county").alias("borough"), F.year("issue_day").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(expired).alias("n_expired"))
        .withColumn("share", F.col("n_expired") / F.col("n"))
    )


def repeat_offender_plates(clean: DataFrame, k: int = 100) -> DataFrame:
    """Plates with the most distinct tickets, with first and last issue day."""
    per_plate = clean.where(F.col("plate_id").isNotNull()).groupBy("plate_id", "registration_state").agg(
        F.count_distinct("summons_number").alias("n_tickets"),
        F.min("issue_day").alias("first_day"),
        F.max("issue_day").alias("last_day"),
    )
    return ranked_top(
        per_plate, k, [F.col("n_tickets").desc(), F.col("plate_id").asc_nulls_last(), F.col("registration_state").asc_nulls_last()]
    )


def approx_distinct_per_group(df: DataFrame, keys, column: str, out_col: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct count per group with an HLL sketch.

    Sketches merge across tasks, so a hot group costs a few kilobytes of state,
    not a set of its values. Small groups stay in the sketch's exact list mode.
    """
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_config_k)).alias(out_col)
    )


def approx_quartiles(df: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return df.groupBy(key).agg(q.alias("_q")).select(
        key,
        F.col("_q")[0].cast("bigint").alias("q25"),
        F.col("_q")[1].cast("bigint").alias("q50"),
        F.col("_q")[2].cast("bigint").alias("q75"),
    )


def duplicate_rows(df: DataFrame, key: str, count_col: str = "n_rows") -> DataFrame:
    """Every row whose key occurs more than once, with the key's row count.

    The counts are an aggregate joined back, so a hot key is counted map-side
    instead of being gathered into one window partition.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)
    return df.join(counts, key, "inner")


def parsed_ticket_columns(raw: DataFrame):
    """(raw, parsed) column pairs for the parse-loss report, using the cleaning rules."""
    issue_day = D.parse_mixed_date(F.col("issue_date")).cast("date")
    return {
        "violation_time": (F.col("violation_time"), D.parse_clock_time(F.col("violation_time"))),
        "time_first_observed": (F.col("time_first_observed"), D.parse_clock_time(F.col("time_first_observed"))),
        "vehicle_expiration_date": (F.col("vehicle_expiration_date"), D.parse_compact_date(F.col("vehicle_expiration_date"))),
        "date_first_observed": (
            F.col("date_first_observed"),
            D.combine_date_time(D.parse_compact_date(F.col("date_first_observed")), F.col("time_first_observed")),
        ),
        "issue_date": (F.col("issue_date"), D.combine_date_time(issue_day, F.col("violation_time"))),
        "from_hours_in_effect": (F.col("from_hours_in_effect"), D.parse_clock_time(F.col("from_hours_in_effect"))),
        "to_hours_in_effect": (F.col("to_hours_in_effect"), D.parse_clock_time(F.col("to_hours_in_effect"))),
        "vehicle_year": (
            F.col("vehicle_year"),
            C.valid_vehicle_year(C.to_bigint_or_zero(F.col("vehicle_year").cast("string"))),
        ),
        "plate_id": (F.col("plate_id"), C.clean_plate_id(F.col("plate_id"))),
    }
