"""Side tables linked to streets and joined to tickets, with rows written by hand. All rows are made up for the test."""

import math
from datetime import date, datetime

import pytest

from curbside.operators import linking, street_stats


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.fixture(scope="module")
def streets(spark):
    found = [("main street", 1, 100), ("main street", 3, 300), ("broadway", 1, 200), ("42 west street", 1, 42), ("grand avenue", 4, 500)]
    return spark.createDataFrame(found, "street_name string, borough int, street_code long").coalesce(1)


def test_exact_match_and_the_rest(spark, streets):
    places = [(1, "main street", 1), (1, "main street", 1), (2, "main street", 2), (3, None, 1), (4, "broadway", None)]
    df = spark.createDataFrame(places, "id int, name string, borough int")
    assert rows(linking.match_street_exact(df, streets, "name", "borough"), "id", "street_code") == [(1, 100), (1, 100)]
    assert rows(linking.unmatched_addresses(df, streets, "name", "borough"), "id") == [(2,), (3,), (4,)]


def test_businesses(spark, streets):
    found = [
        ("a", "Active", "MAIN ST", "1"), ("a", "Active", "MAIN ST", "1"), ("b", "Inactive", "MAIN ST", "1"),
        ("c", "Active", "MAIN ST", "Outside NYC"), ("d", "Active", "Broadway", "3"), ("e", "Active", None, "1"), ("f", "Active", "Broadway", None),
    ]
    df = spark.createDataFrame(found, "dca_license_number string, license_status string, address_street_name string, borough_code string")
    rest = ["license_type", "industry", "business_name", "business_name_2", "longitude", "latitude", "location"]
    df = df.selectExpr("*", *[f"'' AS {c}" for c in rest])
    linked = linking.link_businesses(df, streets)
    assert rows(linked, "dca_license_number", "address_street_name", "borough", "street_code") == [("a", "main street", 1, 100)] * 2
    assert rows(linking.unmatched_businesses(df, streets), "dca_license_number", "normalised_name") == [("c", "main street"), ("d", "broadway")]
    per_street = street_stats.businesses_per_street(linked, streets)
    assert rows(per_street, "street_code", "n_businesses") == [(100, 2), (200, 0), (300, 0), (42, 0), (500, 0)]


def test_schools(spark, streets):
    found = [("k1", "K", "10 Main Street", 2017), ("k1", "K", "10 Main Street", 2018), ("m1", "M", "5 West 42nd Street", 2018),
             ("m2", "M", None, 2018), ("x1", None, "10 Main Street", 2018), ("x2", "X", "10 Main Street", 2018)]
    df = spark.createDataFrame(found, "dbn string, boro string, primary_address_line_1 string, data_year int")
    df = df.selectExpr("*", "'' AS school_name", "'' AS bus", "'' AS subway", "'' AS city", "50L AS total_students")
    linked = linking.link_schools(df, streets)
    assert rows(linked, "dbn", "data_year", "borough", "street_code") == [("k1", 2017, 3, 300), ("k1", 2018, 3, 300), ("m1", 2018, 1, 42)]
    per_year = rows(street_stats.schools_per_street_year(linked, streets), "street_code", "data_year", "n_schools")
    assert per_year == [(100, None, 0), (200, None, 0), (300, 2017, 1), (300, 2018, 1), (42, 2018, 1), (500, None, 0)]


def test_attractions_take_corrections(spark, streets):
    spots = [("Hall", "123 Broadway, Manhattan, NY 10001"), ("Garden", "unknown"), ("Nowhere", "unknown"), ("Void", None)]
    fixes = spark.createDataFrame([("Garden", "7 Grand Avenue, Queens, NY 11101")], "tourist_spot string, address string")
    linked = linking.link_attractions(spark.createDataFrame(spots, "tourist_spot string, address string"), fixes, streets)
    assert rows(linked) == [("Garden", 4, 500, "grand avenue"), ("Hall", 1, 200, "broadway")]
    assert rows(street_stats.attractions_per_street(linked)) == [(200, 1, "broadway", 1), (500, 4, "grand avenue", 1)]


def test_events_and_weather(spark, streets):
    park = [(1, datetime(2018, 5, 1, 10, 30), "MANHATTAN", "Broadway"), (2, None, "Manhattan", "Broadway"),
            (3, datetime(2018, 5, 1), "Atlantis", "Broadway"), (4, datetime(2018, 5, 1), "Bronx", "Broadway")]
    df = spark.createDataFrame(park, "event_id long, date_and_time timestamp_ntz, borough string, location string")
    assert rows(linking.prepare_park_events(df, streets)) == [(1, date(2018, 5, 1), "10:30:00", 1, 200)]

    day = lambda y, d, h=9: datetime(y, 5, d, h)
    permits = [(1, day(2018, 1), day(2018, 1, 12), "Broadway between A St and B St"), (2, day(2018, 1), day(2018, 2), "Broadway"),
               (3, day(2013, 1), day(2013, 1), "Broadway"), (4, day(2018, 1), day(2018, 1), "Elm Park: lawn"), (5, day(2018, 1), day(2018, 1), None)]
    df = spark.createDataFrame(permits, "event_id long, start_date_time timestamp_ntz, end_date_time timestamp_ntz, event_location string")
    df = df.selectExpr("*", "'Manhattan' AS event_borough", "'Parade' AS event_type", "'1, 5' AS police_precinct")
    assert rows(linking.prepare_permitted_events(df, streets)) == [(1, date(2018, 5, 1), "Parade", 1, 200, "1, 5")]
    assert rows(linking.unmatched_event_locations(df, streets), "location", "n_events") == [("elm park", 1)]

    hours = [(datetime(2018, 1, 1, 5), "staten_island", math.nan), (datetime(2018, 1, 1, 6), "bronx", 0.5), (datetime(2018, 1, 1, 7), "bronx", None)]
    df = spark.createDataFrame(hours, "time timestamp_ntz, borough string, prcp double").selectExpr("*", "1D AS temp", "2D AS wspd", "3D AS pres")
    new_year = date(2018, 1, 1)
    assert rows(linking.prepare_weather(df), "borough", "date", "hour", "prcp") == [("BX", new_year, 6, 0.5), ("BX", new_year, 7, None), ("R", new_year, 5, None)]


@pytest.fixture(scope="module")
def tickets(spark):
    found = [(1, "NY", 100, datetime(2018, 5, 1, 10, 15)), (2, "K", 300, datetime(2018, 5, 2, 8)), (3, None, 100, datetime(2018, 5, 1, 10))]
    df = spark.createDataFrame(found, "summons_number long, violation_county string, street_code long, issue_date timestamp_ntz")
    return df.selectExpr("*", "CAST(issue_date AS date) AS issue_day", "2018 AS data_year")


@pytest.fixture(scope="module")
def sides(spark):
    may = date(2018, 5, 1)
    return {
        "events": spark.createDataFrame([(10, "Parade", 1, may), (11, "Fair", 1, may), (12, "Fair", 2, may)], "event_id long, event_type string, borough int, event_date date"),
        "weather": spark.createDataFrame([("NY", may, 10, 0.5), ("NY", may, 11, 9.0), ("K", may, 8, 1.0)], "borough string, date date, hour int, prcp double"),
        "schools": spark.createDataFrame([("k1", 50, 3, 300, 2018), ("k1", 40, 3, 300, 2017)], "dbn string, total_students long, borough int, street_code long, data_year int"),
        "businesses": spark.createDataFrame([("b1", "Garage", 1, 100), ("b2", None, 3, 100)], "dca_license_number string, industry string, borough int, street_code long"),
        "attractions": spark.createDataFrame([("Zoo", 3, 300), ("Tower", 1, 999)], "tourist_spot string, borough int, street_code long"),
    }
