from collections import Counter

import numpy as np

from curbside.llm.sharding import communication_matrix, hypergeometric, shuffle_into_shards


def test_matrix_sums_are_exact():
    sizes = [5, 0, 17, 3, 40]
    matrix = communication_matrix(sizes, 7, seed=3)
    assert [sum(row) for row in matrix] == sizes
    totals = [sum(column) for column in zip(*matrix)]
    assert max(totals) - min(totals) <= 1


def test_large_populations_follow_the_same_law():
    rng = np.random.default_rng(1)
    draws = [hypergeometric(rng, 10**9, 3 * 10**9, 10_000) for _ in range(2000)]
    assert abs(np.mean(draws) - 2500) < 5
    assert abs(np.std(draws) - 43.3) < 3


def test_shards_are_even_gapless_and_keep_every_row(spark):
    rows = [(i % 50 if i % 7 else None, "x" * (i % 3), i % 2) for i in range(400)]
    out = shuffle_into_shards(spark.createDataFrame(rows, "doc_id long, text string, slot int").drop("slot"), shards=24).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter(r[:2] for r in rows)
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {16, 17}


def test_clashing_columns_are_replaced_and_empty_tables_stay_empty(spark):
    out = shuffle_into_shards(spark.createDataFrame([(1, "a", 9, 9)], "doc_id long, key string, shard int, slot int"))
    assert out.columns == ["doc_id", "key", "shard", "slot"]
    assert out.first().slot == 0
    assert shuffle_into_shards(spark.createDataFrame([], "doc_id long")).count() == 0
