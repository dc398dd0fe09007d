"""Counts of linked side-table rows per dictionary street."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def businesses_per_street(linked: DataFrame, streets: DataFrame) -> DataFrame:
    """Every dictionary row with the number of linked businesses of equal
    (normalised name, borough); 0 when none."""
    counts = linked.groupBy(F.col("address_street_name").alias("street_name"), "borough").agg(
        F.count(F.lit(1)).alias("n_businesses")
    )
    return streets.join(counts, ["street_name", "borough"], "left").select(
        "street_name", "borough", "street_code", F.coalesce("n_businesses", F.lit(0)).cast("bigint").alias("n_businesses")
    )


def schools_per_street_year(linked: DataFrame, streets: DataFrame) -> DataFrame:
    """Per dictionary (code, borough, name) and directory year, linked school
    rows; streets without a school give one row with a null year and 0."""
    counts = linked.groupBy("street_code", "borough", "data_year").agg(F.count(F.lit(1)).alias("n_schools"))
    return streets.join(counts, ["street_code", "borough"], "left").select(
        "street_code", "borough", "street_name", "data_year", F.coalesce("n_schools", F.lit(0)).cast("bigint").alias("n_schools")
    )


def attractions_per_street(linked: DataFrame) -> DataFrame:
    return linked.groupBy("street_code", "borough", "street_name").agg(F.count(F.lit(1)).alias("n_attractions"))
