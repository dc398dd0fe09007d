"""Batch pipeline jobs that write the intermediate and final tables.

Each job reads its inputs, writes compressed Parquet under `out` and returns
the written paths. Ticket tables are partitioned by data year, so later jobs
that filter by year read only those folders, and are rebalanced into files of
about 100 MB whatever the input layout.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from curbside.operators import cleaning, enrich
from curbside.operators.geo import street_centroids
from curbside.plans import common
from curbside.sources.tables import read_table, write_parquet



def convert_job(spark: SparkSession, folder: str, out: str, target_file_mb: int = 100) -> str:
    path = f"{out}/tickets_converted"
    write_parquet(common.converted_tickets(spark, folder), path, partition_by=["data_year"], target_file_mb=target_file_mb)
    return path


def clean_job(spark: SparkSession, converted_path: str, out: str, target_file_mb: int = 100) -> str:
    path = f"{out}/tickets_clean"
    converted = spark.read.parquet(converted_path)
    write_parquet(cleaning.clean_tickets(converted), path, partition_by=["data_year"], target_file_mb=target_file_mb)
    return path


def side_tables_job(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Dictionary, linked and prepared side tables, and street locations."""
    tables = {
        "street_dictionary": common.street_dictionary(spark, folder),
        "businesses_linked": common.linked_businesses(spark, folder),
        "schools_linked": common.linked_schools(spark, folder),
        "attractions_linked": common.linked_attractions(spark, folder),
        "park_events_prepared": common.prepared_park_events(spark, folder),
        "permitted_events_prepared": common.prepared_permitted_events(spark, folder),
        "weather_prepared": common.prepared_weather(spark, folder),
        "street_locations": street_centroids(read_table(spark, folder, "street_lines")),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = write_parquet(df, f"{out}/{name}")
    return paths


def enrich_job(spark: SparkSession, clean_path: str, sides: dict[str, str], out: str) -> list[dict]:
    """The five enrichment joins, written one by one, with rows per second of each."""
    read = spark.read.parquet
    return enrich.enrich_tickets_timed(
        read(clean_path), read(sides["permitted_events_prepared"]), read(sides["weather_prepared"]),
        read(sides["schools_linked"]), read(sides["businesses_linked"]), read(sides["attractions_linked"]),
        out_path=f"{out}/tickets_enriched",
    )


def publish_job(spark: SparkSession, folder: str, sink: str, sink_format: str = "parquet", options=None) -> str:
    """Write the ticket messages to a new folder, or to any batch sink format
    (for example `kafka` with `kafka.bootstrap.servers` and `topic` options)."""
    from curbside.plans.stream import publish_ticket_messages

    writer = publish_ticket_messages(spark, folder).write.format(sink_format)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if sink_format in ("parquet", "json", "csv", "text", "orc"):
        writer.mode("errorifexists").save(sink)
    else:
        writer.save()
    return sink


def run_pipeline(spark: SparkSession, folder: str, out: str) -> dict:
    """Convert, clean, build side tables and enrich; returns paths and join rates."""
    converted = convert_job(spark, folder, out)
    clean = clean_job(spark, converted, out)
    sides = side_tables_job(spark, folder, out)
    joins = enrich_job(spark, clean, sides, out)
    return {"converted": converted, "clean": clean, "sides": sides, "joins": joins}



