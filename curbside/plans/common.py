"""Shared inputs of the query plans: each reads the folder of city tables and
builds the standard intermediate tables lazily, so every query is one plan
that Catalyst optimises end to end (pruned columns, pushed filters)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.operators import cleaning, linking
from curbside.sources.tables import read_table


def raw_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tickets_raw")


def converted_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.convert_raw_tickets(raw_tickets(spark, folder))


def cleaned_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_tickets(converted_tickets(spark, folder))


def street_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return linking.build_street_dictionary(read_table(spark, folder, "street_dictionary"))


def linked_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return linking.link_businesses(read_table(spark, folder, "businesses"), street_dictionary(spark, folder))


def linked_schools(spark: SparkSession, folder: str) -> DataFrame:
    return linking.link_schools(read_table(spark, folder, "schools"), street_dictionary(spark, folder))


def linked_attractions(spark: SparkSession, folder: str) -> DataFrame:
    return linking.link_attractions(
        read_table(spark, folder, "attractions"), read_table(spark, folder, "attraction_fixes"), street_dictionary(spark, folder)
    )


def prepared_park_events(spark: SparkSession, folder: str) -> DataFrame:
    return linking.prepare_park_events(read_table(spark, folder, "park_events"), street_dictionary(spark, folder))


def prepared_permitted_events(spark: SparkSession, folder: str) -> DataFrame:
    return linking.prepare_permitted_events(read_table(spark, folder, "permitted_events"), street_dictionary(spark, folder))


def prepared_weather(spark: SparkSession, folder: str) -> DataFrame:
    return linking.prepare_weather(read_table(spark, folder, "weather_hourly"))
