"""Aggregates and profiles on small tables with results written by hand. All rows are made up for the test."""

import math
from datetime import date, datetime

from pyspark.sql import functions as F

from curbside.operators import analytics as A
from curbside.operators import cleaning
from curbside.operators.linking import build_street_dictionary


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_top_values_break_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "b", "a", "c", None, None]], "v string")
    assert rows(A.top_values(df, "v", 3)) == [(1, "a", 2), (2, "b", 2), (3, None, 2)]
    assert rows(A.top_values(df, "v", 9, drop_null=True)) == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
    assert rows(A.value_counts(df, "v")) == [("a", 2), ("b", 2), ("c", 1), (None, 2)]
    assert rows(A.duplicate_rows(df, "v")) == [("a", 2), ("a", 2), ("b", 2), ("b", 2)]


def test_profiles(spark):
    df = spark.createDataFrame([("f1", "abc", 7), ("f1", None, 1234), ("f2", "é", None)], "source_file string, s string, n int")
    assert rows(A.non_null_counts(df)) == [("n", 2), ("s", 2), ("source_file", 3)]
    assert rows(A.max_string_lengths(df)) == [("f1", "n", 4), ("f1", "s", 3), ("f2", "n", None), ("f2", "s", 1)]
    assert rows(A.parse_loss_report({"s": (F.col("s"), F.expr("try_cast(s AS int)"))}, df)) == [("s", 100 / 3, 100.0, 100 - 100 / 3)]
    assert rows(A.rare_value_report(spark.createDataFrame([("a",), ("A",), ("b",), (None,)], "v string"), "v", 2)) == [(3, 2, 1, 200 / 3)]
    pairs = spark.createDataFrame([("1", "1"), ("1", "2"), (None, None), (None, "1")], "a string, b string")
    assert rows(A.column_mismatch(pairs, F.col("a"), F.col("b"))) == [(4, 2)]


def test_ticket_counts(spark):
    df = spark.createDataFrame([(0, 0, 0, 2017), (0, 5, 0, 2017), (None, None, None, None)], "street_code1 long, street_code2 long, street_code3 long, data_year int")
    assert rows(A.ticket_row_count(df)) == [(3, 1)]
    assert [tuple(r) for r in A.tickets_per_year(df).collect()] == [(2017, 2), (None, 1)]
    clocks = spark.createDataFrame([("0830A",), ("0845A",), ("0830P",), ("1200",), (None,)], "violation_time string")
    assert rows(A.tickets_by_clock_hour(clocks)) == [("A", "08", 2), ("P", "08", 1)]
    counties = spark.createDataFrame([("Kings",), ("BK",), ("BK",), ("A",), (None,)], "violation_county string")
    assert rows(A.county_value_counts(counties)) == [("A", 1, None), ("BK", 2, "K"), ("Kings", 1, "K"), (None, 1, None)]
    events = spark.createDataFrame([("1, 5,",), ("9",), ("10",), ("",), (None,)], "police_precinct string")
    assert rows(A.precinct_count_histogram(events)) == [(1, 0, 2), (2, 1, 2), (3, 2, 1)]


def test_days(spark):
    day = date(2018, 5, 1)
    df = spark.createDataFrame([("NY", day), ("NY", day), (None, day)], "violation_county string, issue_day date")
    assert rows(A.daily_ticket_counts(df)) == [("NY", day, 2), (None, day, 1)]
    hours = [("NY", day, 0.0), ("NY", day, 0.1), ("K", day, None), ("K", day, math.nan)]
    assert rows(A.daily_rain(spark.createDataFrame(hours, "borough string, date date, prcp double"))) == [("K", day, False), ("NY", day, True)]


def test_plates_and_registrations(spark):
    found = [(1, "P1", "NY", date(2018, 1, 1), date(2017, 1, 1)), (1, "P1", "NY", date(2018, 1, 1), None), (2, "P1", "NY", date(2018, 3, 1), date(2019, 1, 1)),
             (3, "P1", "NJ", date(2018, 2, 1), date(2018, 2, 1)), (4, None, "NY", date(2018, 2, 1), None)]
    df = spark.createDataFrame(found, "summons_number long, plate_id string, registration_state string, issue_day date, vehicle_expiration_date date")
    assert rows(A.repeat_offender_plates(df)) == [
        (1, "P1", "NY", 2, date(2018, 1, 1), date(2018, 3, 1)), (2, "P1", "NJ", 1, date(2018, 2, 1), date(2018, 2, 1))
    ]
    assert rows(A.expired_registration_share(df.withColumn("violation_county", F.lit("K")))) == [("K", 2018, 5, 1, 0.2)]


def test_street_dictionary_lines(spark):
    line = lambda name, borough, code: "  " + name.ljust(32) + " " + "F" + borough + code + "   rest"
    lines = [line("MAIN  STREET", "1", "00100"), line("MAIN  STREET", "1", "00100"), line("OLD MAIN ROAD", "1", "00100"), line("BAD", "x", "00100"), "short"]
    found = build_street_dictionary(spark.createDataFrame([(v,) for v in lines], "record string"))
    assert rows(found) == [("main street", 1, 100), ("old main road", 1, 100)]


def test_row_filters(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None)], "summons_number long, v string")
    assert rows(cleaning.distinct_rows(df)) == [(1, "a"), (2, None)]
    assert rows(cleaning.drop_incomplete(df)) == [(1, "a"), (1, "a")] and cleaning.drop_incomplete(df, ["summons_number"]).count() == 4
    many = spark.range(10_000).selectExpr("id DIV 2 AS summons_number")
    kept = cleaning.sample_fraction(many, 0.1)
    assert 800 < kept.count() < 1200 and kept.count() == 2 * kept.distinct().count()
