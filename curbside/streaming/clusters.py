"""Density clustering of ticket locations from the stream.

Micro-clusters follow the grid form of density stream clustering (D-Stream,
Chen and Tu, KDD 2007, with DenStream's fading weights, Cao et al., SDM 2006):
each grid cell of side `eps` degrees keeps a weight and weighted coordinate
sums, every point fading by 2^(-lambda * age in days), lambda 0.01 per day
by default (a half-life of about ten weeks). A cell is a core
micro-cluster at weight `mu`, a potential one at `beta * mu`, else an outlier.
Core cells whose centres lie within 2 * eps are joined into one cluster by
iterative minimum-label propagation over neighbour-cell edges.

Everything is keyed by cell, so the work is spread by Spark and a busy cell
is combined map-side; only per-cell summaries are ever joined.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.streaming.daily_counts import on_time_records

EPS = 0.01
MU = 30.0
BETA = 0.2
FADE_PER_DAY = 0.01
NOISE = -1
#: Cells are forgotten below this weight; a single point reaches it after about 22 months.
LEAST_WEIGHT = 0.01


def stream_points(messages: DataFrame, delay: str = "1 day") -> DataFrame:
    """On-time, distinct stream records with usable coordinates."""
    recs = on_time_records(messages, delay).select(
        "msg_time", "issue_ts", F.col("r.summons_number").alias("summons_number"),
        F.col("r.latitude").try_cast("double").alias("latitude"), F.col("r.longitude").try_cast("double").alias("longitude"),
    )
    return usable_points(recs)


def usable_points(records: DataFrame) -> DataFrame:
    return records.where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~F.isnan("latitude") & ~F.isnan("longitude")
    )


def _cell(eps: float):
    return F.floor(F.col("latitude") / eps).cast("bigint"), F.floor(F.col("longitude") / eps).cast("bigint")


def _days(ts) -> F.Column:
    return F.unix_micros(ts.cast("timestamp")) / 86_400_000_000.0


def micro_clusters(points: DataFrame, eps: float = EPS, mu: float = MU, beta: float = BETA,
                   fade: float = FADE_PER_DAY, at=None) -> DataFrame:
    """Faded weight, centre and kind of every grid cell at time `at`
    (default: the latest point's time)."""
    if at is None:
        at = points.agg(F.max("issue_ts").alias("t")).first()["t"]
    ci, cj = _cell(eps)
    age = (at if isinstance(at, Column) else F.lit(at)).cast("timestamp_ntz")
    w = F.pow(F.lit(2.0), -fade * (_days(age) - _days(F.col("issue_ts"))))
    cells = points.where(F.col("issue_ts") <= age).groupBy(ci.alias("cell_i"), cj.alias("cell_j")).agg(
        F.sum(w).alias("weight"),
        (F.sum(w * F.col("latitude")) / F.sum(w)).alias("center_lat"),
        (F.sum(w * F.col("longitude")) / F.sum(w)).alias("center_lon"),
        F.count(F.lit(1)).alias("n_points"),
    )
    return cells.withColumn("kind", _kind(mu, beta))


def _kind(mu: float, beta: float) -> Column:
    return F.when(F.col("weight") >= mu, "core").when(F.col("weight") >= beta * mu, "potential").otherwise("outlier")


def _neighbour_edges(cores: DataFrame, eps: float, keys) -> DataFrame:
    """Pairs of core cells (same `keys`) whose centres are within 2 * eps."""
    offsets = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a in range(-2, 3) for b in range(-2, 3)])
    probes = cores.select(*keys, "cell_i", "cell_j", "center_lat", "center_lon", F.explode(offsets).alias("o")).select(
        *keys, F.col("cell_i").alias("a_i"), F.col("cell_j").alias("a_j"),
        F.col("center_lat").alias("a_lat"), F.col("center_lon").alias("a_lon"),
        (F.col("cell_i") + F.col("o.di")).alias("cell_i"), (F.col("cell_j") + F.col("o.dj")).alias("cell_j"),
    )
    other = cores.select(*keys, "cell_i", "cell_j", F.col("center_lat").alias("b_lat"), F.col("center_lon").alias("b_lon"))
    joined = probes.join(other, list(keys) + ["cell_i", "cell_j"], "inner")
    close = F.pow(F.col("a_lat") - F.col("b_lat"), 2) + F.pow(F.col("a_lon") - F.col("b_lon"), 2) <= (2 * eps) ** 2
    return joined.where(close).select(
        *keys, F.col("a_i"), F.col("a_j"), F.col("cell_i").alias("b_i"), F.col("cell_j").alias("b_j")
    )


def connected_labels(cores: DataFrame, eps: float = EPS, keys=()) -> DataFrame:
    """Cluster label of every core cell: the smallest cell id reachable
    through neighbour edges, found by rounds of min-label propagation. The
    lineage is cut every few rounds with a reliable checkpoint."""
    keys = list(keys)
    cell_id = F.col("cell_i") * F.lit(1 << 32) + F.col("cell_j")
    labels = cores.select(*keys, "cell_i", "cell_j", cell_id.alias("label"))
    edges = _neighbour_edges(cores, eps, keys).cache()
    for round_no in count():
        incoming = edges.join(
            labels.select(*keys, F.col("cell_i").alias("b_i"), F.col("cell_j").alias("b_j"), F.col("label").alias("nb")),
            keys + ["b_i", "b_j"],
        ).groupBy(*keys, F.col("a_i").alias("cell_i"), F.col("a_j").alias("cell_j")).agg(F.min("nb").alias("nb"))
        updated = labels.join(incoming, keys + ["cell_i", "cell_j"], "left").select(
            *keys, "cell_i", "cell_j", F.least("label", F.coalesce("nb", "label")).alias("label"),
            (F.coalesce("nb", "label") < F.col("label")).alias("_changed"),
        )
        if round_no % 4 == 3:
            updated = updated.checkpoint()
        else:
            updated = updated.cache()
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    edges.unpersist()
    return labels


def density_clusters(cells: DataFrame, eps: float = EPS) -> DataFrame:
    """Clusters of core micro-clusters: id, cell count, weight and centre."""
    cores = cells.where(F.col("kind") == "core")
    labels = connected_labels(cores, eps)
    joined = cores.join(labels, ["cell_i", "cell_j"])
    return joined.groupBy(F.col("label").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("weight").alias("weight"),
        (F.sum(F.col("weight") * F.col("center_lat")) / F.sum("weight")).alias("center_lat"),
        (F.sum(F.col("weight") * F.col("center_lon")) / F.sum("weight")).alias("center_lon"),
    )


def monthly_cell_weights(points: DataFrame, eps: float = EPS, fade: float = FADE_PER_DAY) -> DataFrame:
    """Faded weight and centre of every cell at the end of every month of the
    stream (each point counted from its month on).

    Points are first summed per (cell, month) relative to the month end; the
    month-end weights then follow from a running sum per cell, scaled to each
    month's end, so no point is repeated for later months.
    """
    ci, cj = _cell(eps)
    month_end = F.add_months(F.trunc(F.col("issue_ts"), "month"), 1).cast("timestamp_ntz")
    keyed = points.select(ci.alias("cell_i"), cj.alias("cell_j"), month_end.alias("month_end"), "issue_ts", "latitude", "longitude")
    w = F.pow(F.lit(2.0), -fade * (_days(F.col("month_end")) - _days(F.col("issue_ts"))))
    per_month = keyed.groupBy("cell_i", "cell_j", "month_end").agg(
        F.sum(w).alias("_w"), F.sum(w * F.col("latitude")).alias("_wlat"), F.sum(w * F.col("longitude")).alias("_wlon")
    )
    first = per_month.groupBy("cell_i", "cell_j").agg(F.min("month_end").alias("_first"))
    scale_in = F.pow(F.lit(2.0), fade * (_days(F.col("month_end")) - _days(F.col("_first"))))
    by_cell = Window.partitionBy("cell_i", "cell_j").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    acc = per_month.join(first, ["cell_i", "cell_j"]).select(
        "cell_i", "cell_j", "month_end", "_first",
        F.sum(F.col("_w") * scale_in).over(by_cell).alias("_cw"),
        F.sum(F.col("_wlat") * scale_in).over(by_cell).alias("_clat"),
        F.sum(F.col("_wlon") * scale_in).over(by_cell).alias("_clon"),
    )
    scale_out = F.pow(F.lit(2.0), -fade * (_days(F.col("month_end")) - _days(F.col("_first"))))
    return acc.select(
        "cell_i", "cell_j", F.date_sub(F.col("month_end").cast("date"), 1).alias("month_last_day"),
        (F.col("_cw") * scale_out).alias("weight"),
        (F.col("_clat") / F.col("_cw")).alias("center_lat"), (F.col("_clon") / F.col("_cw")).alias("center_lon"),
    )


def core_cells_by_month(cells: DataFrame, last_day, mu: float = MU, fade: float = FADE_PER_DAY) -> DataFrame:
    """Core cells at each month's end up to `last_day`, from rows of months with points.

    A cell without new points stays a core until its faded weight is below `mu`,
    so a row is repeated only for the months in which it still counts.
    """
    following = F.lead("month_last_day").over(Window.partitionBy("cell_i", "cell_j").orderBy("month_last_day"))
    faded = F.date_add("month_last_day", F.ceil(F.log2(F.col("weight") / mu) / fade).cast("int"))
    until = F.least(F.coalesce(F.add_months(following, -1), F.lit(last_day).cast("date")), faded)
    months = F.sequence(F.trunc("month_last_day", "month"), F.trunc(F.greatest("until", "month_last_day"), "month"), F.expr("INTERVAL 1 MONTH"))
    rows = cells.withColumn("until", until).where(F.col("weight") >= mu)
    rows = rows.withColumn("day", F.explode(months)).withColumn("day", F.last_day("day"))
    weight = F.col("weight") * F.pow(F.lit(2.0), -fade * F.datediff("day", "month_last_day"))
    return rows.select("cell_i", "cell_j", F.col("day").alias("month_last_day"), weight.alias("weight"), "center_lat", "center_lon").where(
        F.col("weight") >= mu
    )


def density_cluster_report(points: DataFrame, eps: float = EPS, mu: float = MU) -> DataFrame:
    """Core micro-clusters and density clusters at the end of every month, from
    the first month with points to the last."""
    cells = monthly_cell_weights(points, eps)
    span = cells.agg(F.min("month_last_day").alias("low"), F.max("month_last_day").alias("high"))
    cores = core_cells_by_month(cells, span.first()["high"], mu)
    labels = connected_labels(cores, eps, keys=["month_last_day"])
    per_month = labels.groupBy("month_last_day").agg(
        F.count(F.lit(1)).alias("n_core_cells"), F.count_distinct("label").alias("n_clusters")
    )
    every = F.sequence(F.trunc("low", "month"), F.trunc("high", "month"), F.expr("INTERVAL 1 MONTH"))
    months = span.select(F.explode(every).alias("day")).select(F.last_day("day").alias("month_last_day"))
    return months.join(per_month, "month_last_day", "left").select(
        F.col("month_last_day").alias("report_day"),
        F.coalesce("n_core_cells", F.lit(0)).cast("bigint").alias("n_core_cells"),
        F.coalesce("n_clusters", F.lit(0)).cast("bigint").alias("n_clusters"),
    )


def label_recent_points(points: DataFrame, n: int = 100_000, eps: float = EPS) -> DataFrame:
    """The latest `n` points by arrival, each with the cluster of the nearest
    core micro-cluster centre within 2 * eps, or -1 (noise).

    The cluster depends on the place alone, so places are labelled, not records."""
    cells = micro_clusters(points, eps)
    cores = cells.where(F.col("kind") == "core")
    labels = connected_labels(cores, eps)
    centres = cores.join(labels, ["cell_i", "cell_j"]).select(
        "cell_i", "cell_j", F.col("center_lat").alias("c_lat"), F.col("center_lon").alias("c_lon"), F.col("label").alias("cluster")
    )
    from curbside.operators.cleaning import smallest_n

    latest_first = -F.unix_micros(F.col("msg_time").cast("timestamp")).cast("double")
    recent = smallest_n(points, latest_first, n, tiebreak=["summons_number"])
    ci, cj = _cell(eps)
    offsets = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a in range(-2, 3) for b in range(-2, 3)])
    places = points.select("latitude", "longitude").distinct()
    probes = places.select("*", ci.alias("_pi"), cj.alias("_pj"), F.explode(offsets).alias("_o")).select(
        "latitude", "longitude",
        (F.col("_pi") + F.col("_o.di")).alias("cell_i"), (F.col("_pj") + F.col("_o.dj")).alias("cell_j"),
    )
    near = probes.join(centres, ["cell_i", "cell_j"], "inner").withColumn(
        "_d2", F.pow(F.col("latitude") - F.col("c_lat"), 2) + F.pow(F.col("longitude") - F.col("c_lon"), 2)
    ).where(F.col("_d2") <= (2 * eps) ** 2)
    best = near.groupBy("latitude", "longitude").agg(F.min_by("cluster", F.struct("_d2", "cluster")).alias("cluster"))
    return recent.join(best, ["latitude", "longitude"], "left").select(
        "summons_number", "msg_time", "issue_ts", "latitude", "longitude",
        F.coalesce(F.col("cluster"), F.lit(NOISE)).cast("bigint").alias("cluster"),
    )


# ------------------------------------------------------------ kept up to date on the stream

CELL_SCHEMA = "cell_i bigint, cell_j bigint, weight double, center_lat double, center_lon double, n_points bigint, as_of timestamp_ntz"


def keep_cells(trigger, eps: float = EPS, fade: float = FADE_PER_DAY, least: float = LEAST_WEIGHT) -> None:
    """Ledger step: fades every cell to the stream's latest issue time, adds the
    batch's points and drops cells whose weight has fallen below `least`.

    The table stays as small as the set of live cells, however long the stream runs.
    """
    now = F.lit(trigger.progress.high and str(trigger.progress.high)).cast("timestamp_ntz")
    columns = ["cell_i", "cell_j", "weight", "center_lat", "center_lon", "n_points"]
    cells = micro_clusters(usable_points(trigger.accepted()), eps, fade=fade, at=now).select(columns)
    before = trigger.previous("cells")
    if before is not None:
        faded = F.col("weight") * F.pow(F.lit(2.0), -fade * (_days(now) - _days(F.col("as_of"))))
        cells = cells.union(before.withColumn("weight", faded).select(columns))
    merged = cells.groupBy("cell_i", "cell_j").agg(
        F.sum("weight").alias("weight"),
        (F.sum(F.col("weight") * F.col("center_lat")) / F.sum("weight")).alias("center_lat"),
        (F.sum(F.col("weight") * F.col("center_lon")) / F.sum("weight")).alias("center_lon"),
        F.sum("n_points").alias("n_points"),
    )
    trigger.write(merged.where(F.col("weight") >= least).withColumn("as_of", now), "cells")


def live_cells(spark, store: str, batch_id: int, mu: float = MU, beta: float = BETA) -> DataFrame:
    """The cells as a batch left them, each with its kind."""
    cells = spark.read.schema(CELL_SCHEMA).parquet(f"{store}/cells/batch_id={batch_id}").drop("as_of")
    return cells.withColumn("kind", _kind(mu, beta))
