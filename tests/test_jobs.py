"""The batch pipeline writes partitioned, compressed tables that read back whole."""

import os

from curbside.plans import common
from curbside.plans.jobs import publish_job, run_pipeline


def test_pipeline_writes_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    result = run_pipeline(spark, folder, scratch)
    years = sorted(p for p in os.listdir(result["converted"]) if p.startswith("data_year="))
    assert years and all(p.split("=")[1].isdigit() for p in years)
    assert spark.read.parquet(result["converted"]).count() == common.raw_tickets(spark, folder).count()
    assert spark.read.parquet(result["clean"]).count() == common.cleaned_tickets(spark, folder).count()
    assert [j["join"] for j in result["joins"]] == ["weather", "schools", "businesses", "attractions", "events"]
    assert all(j["rows_out"] >= j["rows_in"] for j in result["joins"])
    enriched = spark.read.parquet(f"{scratch}/tickets_enriched/enriched")
    assert "tourist_spot" in enriched.columns


def test_publish_to_folder(spark, data_root, scratch):
    sink = publish_job(spark, f"{data_root}/sf0.001", f"{scratch}/messages")
    df = spark.read.parquet(sink)
    assert df.columns == ["key", "value"] and df.count() > 0


def test_csv_round_trip(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from curbside.sources.tables import csv_to_parquet, read_table

    raw = read_table(spark, f"{data_root}/sf0.001", "tickets_raw")
    csv_dir = f"{scratch}/csv"
    raw.drop("source_file").write.option("header", True).csv(csv_dir)
    out = csv_to_parquet(spark, f"{csv_dir}/*.csv", f"{scratch}/converted")
    back = spark.read.parquet(out)
    assert back.count() == raw.count()
    key = ["summons_number", "violation_code", "street_code1", "law_section"]
    from curbside.plans import common

    want = common.converted_tickets(spark, f"{data_root}/sf0.001").select(*key)
    assert back.select(*key).exceptAll(want).count() == 0
    want_nulls = common.converted_tickets(spark, f"{data_root}/sf0.001").where(F.col("issue_date").isNull()).count()
    assert back.where(F.col("issue_date").isNull()).count() == want_nulls


def test_csv_headers_bound_by_name(spark, scratch):
    from curbside.sources.tables import header_groups, read_raw_ticket_csv

    a = spark.createDataFrame([(1, "NY", "20170101")], "summons_number long, registration_state string, vehicle_expiration_date string")
    b = spark.createDataFrame([("20180202", "NJ", 2)], "`Vehicle Expiration Date` string, `Registration State` string, `Summons Number` long")
    a.coalesce(1).write.option("header", True).csv(f"{scratch}/y2017")
    b.coalesce(1).write.option("header", True).csv(f"{scratch}/y2018")
    glob = f"{scratch}/y*/*.csv"
    assert header_groups(spark, glob).count() == 2
    rows = {r["summons_number"]: r for r in read_raw_ticket_csv(spark, glob).collect()}
    assert rows[1]["registration_state"] == "NY" and rows[2]["registration_state"] == "NJ"
    assert rows[2]["vehicle_expiration_date"] == "20180202" and rows[2]["plate_id"] is None
