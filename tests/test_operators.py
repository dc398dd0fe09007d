"""Table operators on small tables built here: counts, rare values,
medians, centroids, the fuzzy street match against brute force, and joins."""

import random
import string

from pyspark.sql import functions as F

from curbside.functions.streets import token_sort_key
from curbside.operators import cleaning, linking


def test_collapse_rare_keeps_threshold(spark):
    rows = [(i, "ford") for i in range(100)] + [(1000 + i, "Kia") for i in range(99)] + [(5000, None)]
    df = spark.createDataFrame(rows, "summons_number long, vehicle_make string")
    out = dict(cleaning.collapse_rare(df, "vehicle_make", 100).groupBy("vehicle_make").count().collect())
    assert out == {"FORD": 100, "OTHER": 99, None: 1}


def _lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def _score(a, b):
    t = len(a) + len(b)
    d = t - 2 * _lcs(a, b)
    return 200 * (t - d) >= 195 * t  # round(100 * (1 - d / t)) > 97


def _key(s):
    cleaned = "".join(ch if ch.isalnum() or ch == "_" else " " for ch in s.lower())
    return " ".join(sorted(cleaned.split()))


def test_fuzzy_match_equals_brute_force(spark):
    rnd = random.Random(7)
    words = ["".join(rnd.choice(string.ascii_lowercase) for _ in range(rnd.randint(3, 9))) for _ in range(40)]
    names = [" ".join(rnd.sample(words, rnd.randint(2, 4))) for _ in range(60)]
    names += ["frederick douglass boulevard", "west 42 street", "main street"]
    dictionary = [(n[:32].strip(), rnd.randint(1, 2), i) for i, n in enumerate(names)]

    def perturb(s):
        r = rnd.random()
        if r < 0.3 or not s:
            return s
        i = rnd.randrange(len(s))
        if r < 0.6:
            return s[:i] + s[i + 1:]
        if r < 0.8:
            return s[:i] + rnd.choice(string.ascii_lowercase) + s[i:]
        return " ".join(reversed(s.split()))

    probes = [(perturb(n), b) for n, b, _ in dictionary for _ in range(2)]
    probes += [("frederick douglas boulevard", 1), ("frederick douglas boulevard", 2), ("street west 42", 1),
               ("street west 42", 2), ("main stret", 1), ("main stret", 2), ("", 1)]
    streets = spark.createDataFrame(dictionary, "street_name string, borough int, street_code long")
    left = spark.createDataFrame([(i, n, b) for i, (n, b) in enumerate(probes)], "id long, name string, borough int")
    got = {(r["id"], r["street_code"]) for r in linking.match_street_fuzzy(left, streets, "name", "borough").collect()}
    want = set()
    for i, (n, b) in enumerate(probes):
        for name, db, code in dictionary:
            ka, kb = _key(n), _key(name)
            if db == b and ka and kb and _score(ka, kb):
                want.add((i, code))
    assert got == want


def test_fuzzy_examples(spark):
    streets = spark.createDataFrame(
        [("west 42 street", 1, 1), ("main street", 1, 2), ("frederick douglass boulevard", 1, 3)],
        "street_name string, borough int, street_code long",
    )
    left = spark.createDataFrame(
        [("street west 42",), ("main stret",), ("frederick douglas boulevard",)], "name string"
    ).withColumn("borough", F.lit(1))
    got = {r["name"]: r["street_code"] for r in linking.match_street_fuzzy(left, streets, "name", "borough").collect()}
    assert got == {"street west 42": 1, "frederick douglas boulevard": 3}


def test_token_key(spark):
    df = spark.createDataFrame([("  Main-St., West ",)], "s string")
    assert df.select(token_sort_key(F.col("s"))).first()[0] == "main st west"


def test_smallest_n_is_exact(spark):
    df = spark.range(20000).withColumn("v", (F.col("id") * 7919) % 10007)
    got = [r["id"] for r in cleaning.smallest_n(df, F.col("v").cast("double"), 500, tiebreak=["id"]).collect()]
    want = [r["id"] for r in df.orderBy("v", "id").limit(500).collect()]
    assert sorted(got) == sorted(want) and len(got) == 500


def test_sample_exact_size_and_repeatability(spark):
    df = spark.range(5000).withColumn("k", F.col("id") % 1000)
    a = {r["id"] for r in cleaning.sample_exact(df, 321, 42, key=["id"]).collect()}
    b = {r["id"] for r in cleaning.sample_exact(df, 321, 42, key=["id"]).collect()}
    assert len(a) == 321 and a == b
    assert cleaning.sample_exact(df, 9000, 42, key=["id"]).count() == 5000


def test_recode_and_union_and_sentinels(spark):
    from curbside.functions.codes import recode_borough

    df = spark.createDataFrame([("4.0",), ("2",), ("9",)], "d string")
    assert [r[0] for r in df.select(recode_borough(F.col("d"), "digit", "code")).collect()] == ["Q", "BX", None]
    names = spark.createDataFrame([(" staten island",), ("QUEENS",)], "n string")
    assert [r[0] for r in names.select(recode_borough(F.col("n"), "name", "slug")).collect()] == ["staten_island", "queens"]
    a = spark.createDataFrame([(1, "0")], "x long, m string")
    b = spark.createDataFrame([(1, "-")], "x long, m string")
    u = cleaning.union_tagged({"2016": a, "2017": b}, "year")
    assert u.count() == 2 and {r["year"] for r in u.collect()} == {"2016", "2017"}
    assert cleaning.nullify_sentinels(u, {"m": ["0", "-"]}).where("m IS NULL").count() == 2


def test_long_names_match_like_brute_force(spark):
    rng = random.Random(5)
    words = ["boulevard", "of", "the", "allies", "saint", "memorial", "parkway", "east", "service", "road", "north", "extension"]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            old, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                old, row[j] = row[j], old if x == y else 1 + min(row[j], row[j - 1])
        return row[-1]

    def noisy(name, edits):
        for _ in range(edits):
            at = rng.randrange(len(name))
            name = name[:at] + name[at + 1 :] if rng.random() < 0.5 else name[:at] + rng.choice("abcxyz") + name[at:]
        return name

    right = ["".join(rng.choice(words) for _ in range(n)) for n in (1, 2, 3, 9, 14, 16, 20)]
    left = [noisy(name, edits) for name in right for edits in (1, 2, 5, 8)]
    apart = {(a, b): distance(a, b) for a in left for b in right}
    frame = lambda keys: spark.createDataFrame([(1, k) for k in keys], "borough int, key string")
    for threshold in (97, 90):
        found = {(r.key_l, r.key_r) for r in linking.fuzzy_key_pairs(frame(left), frame(right), threshold).collect()}
        assert found == {(a, b) for (a, b), d in apart.items() if 200 * (len(a + b) - d) >= (2 * threshold + 1) * len(a + b)}


def test_frequent_values_are_not_joined_by_value(spark):
    rows = [("ford",)] * 900 + [("Kia",)] * 60 + [(None,)] * 30 + [(f"rare{i}",) for i in range(10)]
    found = cleaning.collapse_rare(spark.createDataFrame(rows, "vehicle_make string"), "vehicle_make", 50)
    assert dict(map(tuple, found.groupBy("vehicle_make").count().collect())) == {"FORD": 900, "KIA": 60, None: 30, "OTHER": 10}
    spread = spark.createDataFrame([(f"v{i % 2500}", i) for i in range(5000)] + [("hot", i) for i in range(5000)], "v string, i int")
    found = cleaning.collapse_rare(spread, "v", 3, upper=False)
    assert dict(map(tuple, found.groupBy("v").count().collect())) == {"hot": 5000, "OTHER": 5000}


def test_smallest_rows_of_uneven_scores(spark):
    rows = [(i, 0.0 if i % 3 else 10.0 ** (i % 30 - 15)) for i in range(9000)]
    frame = spark.createDataFrame(rows, "id int, v double")
    for n in (100, 6100):
        got = {r.id for r in cleaning.smallest_n(frame, F.col("v"), n, tiebreak=["id"], buckets=100).collect()}
        assert got == {i for i, _ in sorted(rows, key=lambda r: (r[1], r[0]))[:n]}


def test_partition_folders_become_columns_only_if_asked(spark, scratch):
    from curbside.sources.tables import read_parquet

    spark.createDataFrame([(1, 2017), (2, 2018)], "id int, year int").write.partitionBy("year").parquet(f"{scratch}/t")
    assert read_parquet(spark, f"{scratch}/t").columns == ["id", "year"]
    plain = read_parquet(spark, f"{scratch}/t", hive_partitioning=False)
    assert plain.columns == ["id"] and plain.count() == 2
