"""Edge cases of the column functions, on small tables built here."""

import datetime

import pytest
from pyspark.sql import functions as F

from curbside.functions import codes as C
from curbside.functions import dates as D
from curbside.functions import streets as S
from curbside.operators.analytics import rare_value_report, second_last_word, time_of_day


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clock_times(spark):
    good = one_col(spark, ["0830A", "0830p", "0030A", "0030P", "1230A"], D.parse_clock_time)
    assert good == ["08:30:00", "20:30:00", "00:30:00", "12:30:00", "00:30:00"]
    bad = one_col(spark, ["1330P", "0860A", "0830", "830A", None, " 830A"], D.parse_clock_time)
    assert bad == [None] * 6


def test_compact_dates(spark):
    out = one_col(spark, ["20240131", "0", "20240231", "88888888", "88880101", None], D.parse_compact_date)
    assert out == [datetime.date(2024, 1, 31), None, None, None, None, None]


def test_mixed_dates(spark):
    values = ["10/06/2017", "2016-10-04", "2016-12-29T14:05:09.250", "02/31/2017", "2017-1-5", "12/01/2300", "junk"]
    out = one_col(spark, values, D.parse_mixed_date)
    assert out[:3] == [
        datetime.datetime(2017, 10, 6),
        datetime.datetime(2016, 10, 4),
        datetime.datetime(2016, 12, 29, 14, 5, 9, 250000),
    ]
    assert out[3:] == [None, None, None, None]


def test_date_and_clock_combine_null_if_either_missing(spark):
    df = spark.createDataFrame(
        [(datetime.date(2017, 3, 2), "0115P"), (None, "0115P"), (datetime.date(2017, 3, 2), "1330P")], "d date, t string"
    )
    out = [r[0] for r in df.select(D.combine_date_time(F.col("d"), F.col("t"))).collect()]
    assert out == [datetime.datetime(2017, 3, 2, 13, 15), None, None]


def test_county_map(spark):
    keep = one_col(spark, ["Kings", "103", "ABX", "K   F", "ZZ", None], lambda c: C.canonical_county(c, "keep"))
    assert keep == ["K", "R", None, "K", "ZZ", None]
    null = one_col(spark, ["K   F", "ZZ", "NEW Y"], lambda c: C.canonical_county(c, "null"))
    assert null == ["K", None, "NY"]


def test_first_street_code(spark):
    df = spark.createDataFrame([(5, 6, 7), (0, 6, 7), (0, 0, 7), (0, 0, 0)], "a long, b long, c long")
    assert [r[0] for r in df.select(C.first_street_code("a", "b", "c")).collect()] == [5, 6, 7, None]


def test_vehicle_year_states_plates(spark):
    assert one_col(spark, [0, 2024, 2025], C.valid_vehicle_year, "long") == [None, 2024, None]
    from curbside.functions.lookups import ALLOWED_PLATE_TYPES, ALLOWED_STATES

    assert len(ALLOWED_STATES) == 67 and len(ALLOWED_PLATE_TYPES) == 87
    assert one_col(spark, ["NY", "99"], lambda c: C.keep_allowed(c, ALLOWED_STATES)) == ["NY", None]
    assert one_col(spark, ["PAS", "999"], lambda c: C.keep_allowed(c, ALLOWED_PLATE_TYPES)) == ["PAS", None]


def test_plates_masks_flags(spark):
    plates = one_col(spark, ["abc1234", "AB12", "ABCDEFGHI", "AB-123", "BLANKPLATE"], C.clean_plate_id)
    assert plates == ["ABC1234", None, None, None, None]
    assert one_col(spark, [None, "Y Y", "YYYYYYYY"], C.pad_day_mask) == ["BBBBBBB", "YBYBBBB", "YYYYYYYY"]
    assert one_col(spark, ["0", "1", None], C.unregistered_flag) == [True, False, False]


def test_integer_fill(spark):
    out = one_col(spark, ["0012", " 12 ", "12.0", "x", None, "-3"], C.to_bigint_or_zero)
    assert out == [12, 12, 0, 0, 0, -3]


@pytest.mark.parametrize(
    "raw,expected",
    [("W 42nd  St", "west 42 street"), ("Saint Marks Pl", "st marks place"), ("Main St.", "main st")],
)
def test_business_street_profile(spark, raw, expected):
    assert one_col(spark, [raw], lambda c: S.normalize_street(c, "business")) == [expected]


def test_permitted_location_cut(spark):
    out = one_col(
        spark,
        ["BROADWAY between WEST 149 STREET and 55 STREET", "Ashholmor Park: Bandshell", "E 12th St"],
        lambda c: S.normalize_street(c, "permitted_events"),
    )
    assert out == ["broadway", "ashholmor park", "east 12 street"]


def test_address_borough_priority(spark):
    df = spark.createDataFrame([("1 Main St Brooklyn, New York 11201",), ("Pier 52",)], "a string")
    street, borough = S.split_address_borough(F.col("a"))
    rows = df.select(street, borough).collect()
    assert rows[0][1] == 1 and rows[0][0] == "1 Main St Brooklyn"
    assert rows[1][1] is None


def test_cross_street_word(spark):
    out = one_col(spark, ["W 42nd St", "Canal", None], second_last_word)
    assert out == ["42nd", None, None]


def test_time_of_day_bands(spark):
    out = one_col(spark, [5, 6, 12, 18, None], time_of_day, "int")
    assert out == ["night", "morning", "afternoon", "evening", "night"]


def test_values_with_a_trailing_newline_are_invalid(spark):
    df = spark.createDataFrame([("01/02/2019\n", "20190102\n", "ABC12\n")], "a string, b string, c string")
    row = df.select(D.parse_mixed_date("a"), D.parse_compact_date("b"), C.clean_plate_id("c")).first()
    assert tuple(row) == (None, None, None)


def test_share_of_rare_values_in_an_empty_table(spark):
    row = rare_value_report(spark.createDataFrame([], "make string"), "make").first()
    assert tuple(row) == (0, 0, 0, None)
