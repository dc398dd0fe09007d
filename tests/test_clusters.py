"""Planted blobs of stream points come out as separate density clusters."""

import datetime

from pyspark.sql import functions as F

from curbside.streaming import clusters


def test_planted_blobs(spark):
    # Made-up points: two tight blobs far apart plus scattered noise.
    base = datetime.datetime(2020, 1, 1)
    rows = []
    for i in range(400):
        t = base + datetime.timedelta(minutes=i)
        rows.append((i, t, t, 40.7005 + (i % 10) * 0.0003, -73.9905 + (i % 7) * 0.0003))
        rows.append((1000 + i, t, t, 40.8505 + (i % 9) * 0.0003, -73.8005 + (i % 5) * 0.0003))
    for i in range(30):
        t = base + datetime.timedelta(minutes=400 + i)
        rows.append((5000 + i, t, t, 40.5 + i * 0.013, -74.2 + i * 0.017))
    points = spark.createDataFrame(rows, "summons_number long, msg_time timestamp_ntz, issue_ts timestamp_ntz, "
                                         "latitude double, longitude double")
    cells = clusters.micro_clusters(points)
    found = clusters.density_clusters(cells).collect()
    assert len(found) == 2
    labelled = clusters.label_recent_points(points, n=100)
    assert labelled.count() == 100
    noise = labelled.where(F.col("summons_number") >= 5000).select("cluster").distinct().collect()
    assert {r[0] for r in noise} == {-1}
    blob = labelled.where(F.col("summons_number") < 5000).select("cluster").distinct().collect()
    assert len(blob) >= 1 and -1 not in {r[0] for r in blob}


def test_quiet_cells_stay_until_they_fade(spark):
    # Made-up points: one busy cell in January only, one single point in each later month.
    january = datetime.datetime(2020, 1, 31, 12)
    later = [(1, datetime.datetime(2020, 3, 10), 40.9, -73.7), (2, datetime.datetime(2022, 6, 10), 40.9, -73.7)]
    rows = [(i, january, 40.7005, -73.9905) for i in range(10, 1010)] + later
    points = spark.createDataFrame(rows, "summons_number long, issue_ts timestamp_ntz, latitude double, longitude double")
    report = {r["report_day"]: (r["n_core_cells"], r["n_clusters"]) for r in clusters.density_cluster_report(points).collect()}
    assert len(report) == 30 and report[datetime.date(2020, 2, 29)] == report[datetime.date(2020, 3, 31)] == (1, 1)
    # 1,000 points weigh less than 30 after about 506 days.
    assert report[datetime.date(2021, 5, 31)] == (1, 1) and report[datetime.date(2021, 6, 30)] == (0, 0)


def test_records_with_one_number_and_time_get_their_own_labels(spark):
    # Made-up points: number 5 is seen at the same time inside a blob and far from it.
    t = datetime.datetime(2020, 1, 1)
    rows = [(i, t, t, 40.7005, -73.9905) for i in range(5, 105)] + [(5, t, t, 40.9, -73.7)]
    points = spark.createDataFrame(rows, "summons_number long, msg_time timestamp_ntz, issue_ts timestamp_ntz, latitude double, longitude double")
    found = clusters.label_recent_points(points, n=1000).where("summons_number = 5").collect()
    assert len(found) == 2 and all((r["cluster"] == -1) == (r["latitude"] > 40.8) for r in found)
