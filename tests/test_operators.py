import random

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from quarry.functions import columns
from quarry.operators import relational as R
from quarry.operators import udfs
from quarry.operators.numbering import number_rows
from quarry.operators.quantiles import exact_quantiles
from quarry.operators.sampling import arrival, random_split, sample_exact, sample_weighted, sample_with_replacement
from quarry.operators.sketches import frequent_items
from quarry.operators.stats import describe_columns
from quarry.plans import calls
from quarry.sources.catalog import materialize, sql_over_views, table_schema


def test_range_sums_follow_closed_forms(spark):
    n = 2_501
    ids = spark.range(n)
    assert R.global_stats(ids, "id").first()["sum"] == n * (n - 1) // 2
    odd = R.filter_rows(ids, F.col("id") % 2 == 1)
    assert R.global_stats(odd, "id").first()["sum"] == (n // 2) ** 2
    assert R.row_count(odd).first().n == n // 2


def test_grouped_sums_counts_and_lists_agree(spark):
    # Key k occurs k times with the values 1..k; one row has no key.
    rows = [(k, v) for k in range(1, 6) for v in range(1, k + 1)] + [(None, 9)]
    table = spark.createDataFrame(rows, "k int, v int")
    assert {r.k: r.n for r in R.count_by(table, ["k"]).collect()} == {None: 1} | {k: k for k in range(1, 6)}
    totals = {r.k: r.total for r in R.sum_by(table, ["k"], "v").collect()}
    assert totals == {None: 9} | {k: k * (k + 1) // 2 for k in range(1, 6)}
    lists = {r.k: sorted(r["values"]) for r in R.collect_by(table, ["k"], "v").collect()}
    assert {k: sum(v) for k, v in lists.items()} == totals
    assert {r.k for r in R.frequent_keys(table, ["k"], 3).collect()} == {4, 5}
    assert R.distinct_count(table, "v").first().n == 6


def test_integer_division_and_modulo_fit_together(spark):
    big = 9_007_199_254_740_993
    rows = [(7, -3), (-7, 3), (-7, -3), (7, 3), (6, -3), (big, 1), (5, 0), (None, 2)]
    out = columns.arithmetic_columns(spark.createDataFrame(rows, "a long, b long"), "a", "b")
    for r in out.collect():
        want = (r.a // r.b, r.a % r.b) if r.a is not None and r.b else (None, None)
        assert (r.int_div, r["mod"]) == want


def test_expand_ranges(spark):
    df = spark.createDataFrame([(2,), (3,), (4,), (0,), (1,)], "x int")
    assert sorted(r.value for r in R.expand_ranges(df, "x").collect()) == [1, 1, 1, 2, 2, 3]


def test_join_keeps_one_key_and_prefixes_clashes(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z"), (2, "w")], "k int, name string")
    b = spark.createDataFrame([(2, "B"), (2, "C"), (3, "D"), (None, "E")], "k int, name string")
    j = R.inner_join(a, b, "k")
    assert j.columns == ["k", "name", "right_name"]
    assert j.count() == 4


def test_merge_count_maps(spark):
    df = spark.createDataFrame([("a", {"x": 1, "y": 2}), ("a", {"x": 3}), ("b", {"z": 1})], "k string, m map<string,bigint>")
    got = {r.k: dict(r.m) for r in R.merge_count_maps(df, ["k"], "m").collect()}
    assert got == {"a": {"x": 4, "y": 2}, "b": {"z": 1}}


def test_share_of_total(spark):
    df = spark.createDataFrame([("a", "g", 1), ("b", "g", 3), ("c", "h", 4)], "k string, g string, n int")
    assert {r.k: r.share for r in R.share_of_total(df, "n").collect()} == {"a": 0.125, "b": 0.375, "c": 0.5}
    assert {r.k: r.share for r in R.share_of_total(df, "n", ["g"]).collect()} == {"a": 0.25, "b": 0.75, "c": 1.0}
    with_null = spark.createDataFrame([("a", None, 1), ("b", None, 3)], "k string, g string, n int")
    assert {r.k: r.share for r in R.share_of_total(with_null, "n", ["g"]).collect()} == {"a": 0.25, "b": 0.75}


def test_ordering_operators(spark):
    df = spark.createDataFrame([(i, f"w{i % 4}") for i in range(20)], "n int, w string")
    assert [r.n for r in R.top_k(df, 3, [F.desc("n")]).collect()] == [19, 18, 17]
    assert [r.n for r in R.bottom_k(df, 2, ["n"]).collect()] == [0, 1]
    assert R.head_rows(df, 100).count() == 20
    parts = R.cluster_sorted(df, ["w"], ["w", "n"], 3).rdd.glom().collect()
    for part in parts:
        keys = [(r.w, r.n) for r in part]
        assert keys == sorted(keys)
    assert len({r.w for p in parts for r in p}) == 4


def test_union_and_tidy(spark):
    a = spark.createDataFrame([(1, "x")], "id int, `a b` string")
    b = spark.createDataFrame([("y", 2)], "`a b` string, id int")
    u = R.tidy_columns(R.union_inputs(a, b), strip_spaces=True)
    assert u.columns == ["id", "ab"] and u.count() == 2


def test_number_rows_is_gap_free_under_skew(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    out = number_rows(df, ["k"], partitions=7).collect()
    assert sorted((r.k, r.idx) for r in out) == [(i, i) for i in range(5000)]


def test_exact_quantiles_against_brute_force(spark):
    random.seed(3)
    rows = [("hot", float(random.choice([1, 1, 1, 2, 5]))) for _ in range(3000)] + [
        ("cold", float(random.randint(0, 100))) for _ in range(31)
    ] + [("one", 7.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q10, r.q50, r.q90) for r in exact_quantiles(df, ["g"], "v", {"q10": 0.1, "q50": 0.5, "q90": 0.9}).collect()}

    def q(values, p):
        values = sorted(values)
        pos = p * (len(values) - 1)
        lo, hi = int(pos // 1), -int(-pos // 1)
        return values[lo] + (pos - lo) * (values[hi] - values[lo])

    for g in ["hot", "cold", "one"]:
        vals = [v for k, v in rows if k == g and v is not None]
        for got_v, p in zip(got[g], [0.1, 0.5, 0.9]):
            assert abs(got_v - q(vals, p)) < 1e-9
    assert "none" not in got


def test_sampling(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    a = sorted(r.k for r in sample_exact(df.repartition(3), 100, ["k"], 7).collect())
    b = sorted(r.k for r in sample_exact(df.repartition(9), 100, ["k"], 7).collect())
    assert a == b and len(set(a)) == 100
    assert sample_exact(df, 5000, ["k"], 7).count() == 1000
    draws = sample_with_replacement(df, 300, ["k"], 11).collect()
    assert sorted(r.draw for r in draws) == list(range(300))
    again = sample_with_replacement(df.repartition(5), 300, ["k"], 11).collect()
    assert sorted((r.draw, r.k) for r in draws) == sorted((r.draw, r.k) for r in again)
    parts = random_split(df, [0.85, 0.15], 5, key=["k"])
    assert parts[0].count() + parts[1].count() == 1000
    assert parts[0].join(parts[1], "k").count() == 0


def test_frequent_items_bound(spark):
    words = ["the"] * 500 + ["of"] * 300 + [f"w{i}" for i in range(2000)] + ["and"] * 120
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    got = {r.word: r.n for r in frequent_items(df, "word", 0.01).collect()}
    total = len(words)
    for w, exact in [("the", 500), ("of", 300), ("and", 120)]:
        assert exact <= got[w] <= exact + 0.01 * total


def test_udf_hooks(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "c")], "x int, k string")
    assert [r.x for r in udfs.map_udf(df, "x", lambda v: v * 10, "long").orderBy("x").collect()] == [10, 20, 30, 40]
    assert [r.x for r in udfs.filter_udf(df, "x", lambda v: v % 2 == 0).orderBy("x").collect()] == [2, 4]
    from pyspark.sql.types import IntegerType, StructField, StructType

    schema = StructType([StructField("i", IntegerType())])
    out = udfs.flat_map_udtf(df, "x", lambda v: [(i,) for i in range(1, v)], schema)
    assert sorted(r.i for r in out.collect()) == [1, 1, 1, 2, 2, 3]
    red = udfs.reduce_udaf(df.repartition(3), ["k"], "x", lambda a, b: a + b, "int")
    assert {r.k: r.x for r in red.collect()} == {"a": 4, "b": 2, "c": 4}

    def top(pdf):
        return pdf.nlargest(1, "x")

    assert {r.k: r.x for r in udfs.map_groups(df, ["k"], top, "x int, k string").collect()} == {"a": 3, "b": 2, "c": 4}

    def doubled(batches):
        for pdf in batches:
            yield pdf.assign(x=pdf.x * 2)

    assert sorted(r.x for r in udfs.map_partitions(df, doubled, "x int, k string").collect()) == [2, 4, 6, 8]

    def tag(index, batches):
        for pdf in batches:
            yield pdf.assign(p=index)

    tagged = udfs.map_partitions_indexed(df.repartition(2), tag, "x int, k string, p int").collect()
    assert {r.p for r in tagged} <= {0, 1} and len(tagged) == 4


def test_user_functions_see_integers_beside_nulls(spark):
    big = 9_007_199_254_740_993  # a float would round it
    df = spark.createDataFrame([(1, big), (1, None), (None, 5), (None, 6)], "k int, x long").coalesce(1)
    shown = udfs.map_udf(df, "x", repr, "string").collect()
    assert sorted(r.x for r in shown) == ["5", "6", str(big), "None"]
    assert udfs.filter_udf(df, "x", lambda v: v is None).count() == 1
    total = udfs.reduce_udaf(df.repartition(3), ["k"], "x", lambda a, b: (a or 0) + (b or 0), "long")
    assert {r.k: r.x for r in total.collect()} == {1: big, None: 11}


def test_column_helpers(spark):
    df = spark.createDataFrame([("cat", 7, 2, [1, 2, 3]), ("elephant", -7, 0, [])], "w string, a int, b int, arr array<int>")
    r = columns.string_columns(df, "w").orderBy("w").first()
    assert r.w_upper == "CAT" and r.w_length == 3 and r.w_suffixed == "cats"
    rows = {x.w: x for x in columns.arithmetic_columns(df, "a", "b").collect()}
    assert rows["cat"].mod == 1 and rows["cat"].int_div == 3 and rows["cat"].div == 3.5
    assert rows["elephant"].mod is None and rows["elephant"].div is None and rows["elephant"].abs == 7
    rec = columns.recode(spark.createDataFrame([("-",), ("12",), ("x",)], "s string"), "s", {"-": "0"}, dtype="bigint")
    assert [x.s for x in rec.collect()] == [0, 12, None]
    arr = {x.w: x for x in columns.array_columns(df, "arr").collect()}
    assert arr["cat"].arr_sum == 6 and arr["cat"].arr_joined == "1,2,3" and arr["cat"].arr_range == [1, 2, 3]
    assert arr["elephant"].arr_size == 0 and arr["elephant"].arr_range == []


def test_views_schema_and_cache(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    out = sql_over_views(spark, "SELECT count(*) AS n FROM t WHERE id > 1", t=df)
    assert out.first().n == 1
    assert [r.data_type for r in table_schema(df).orderBy("position").collect()] == ["int", "string"]
    with materialize(df, 2) as cached:
        assert cached.count() == 2 and cached.is_cached


def test_text_sources_and_field_extraction(spark):
    import os
    import tempfile

    from quarry.sources.text import from_values, integer_range, read_lines

    folder = tempfile.mkdtemp(prefix="quarry-lines-")
    for name, body in [("a.txt", "one two\n\nthree\n"), ("b.txt", "four\n")]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    lines = read_lines(spark, folder, partitions=3)
    assert sorted(r.line for r in lines.collect()) == ["", "four", "one two", "three"]
    assert from_values(spark, [(1,), (2,)], "x int").count() == 2
    assert integer_range(spark, 0, 10, 3).count() == 10
    df = spark.createDataFrame([("k=v",), ("nothing",)], "s string")
    got = columns.extract_fields(df, "s", r"^(\w+)=(\w+)$", ["key", "value"]).orderBy("s").collect()
    assert (got[0].matched, got[0].key, got[0].value) == (True, "k", "v")
    assert (got[1].matched, got[1].key) == (False, None)


def test_derive_once_keeps_filters_above_the_expression(spark):
    df = spark.createDataFrame([("a1",), ("b2",), ("c",)], "s string")
    out = R.derive_once(df, d=F.regexp_extract("s", r"(\d)", 1)).where(F.col("d") != "")
    assert sorted(r.d for r in out.collect()) == ["1", "2"]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    filter_line = [line for line in plan.splitlines() if "Filter" in line][0]
    assert "regexp_extract" not in filter_line


def test_command_line_lists_and_runs_jobs(spark, tiny, capsys):
    from quarry.__main__ import main

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "word_count" in listed and "log_status_counts" in listed and "plant_tune_forest" in listed
    assert main(["run", "top_words", tiny, "--show", "3"]) == 0
    assert "rank" in capsys.readouterr().out


def test_quantiles_by_counting_match_sorted_values(spark):
    rng = random.Random(8)
    columns = {
        "whole": [rng.randrange(1000) for _ in range(999)],
        "tail": [10 ** rng.uniform(-6, 40) * rng.choice([-1, 1]) for _ in range(999)],
        "near": [1 + rng.randrange(4) * 2**-52 for _ in range(999)],
        "same": [5.0] * 999,
        "gaps": [None if i else 3.5 for i in range(999)],
        "none": [None] * 999,
        "odd": [float("nan") if i % 3 else float(i) for i in range(999)],
    }
    rows = list(zip(*([None if v is None else float(v) for v in c] for c in columns.values()), strict=True))
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns))
    quantiles = {"q0": 0.0, "q25": 0.25, "q50": 0.5, "q99": 0.99, "q100": 1.0}
    got = {r["column"]: r for r in describe_columns(df, list(columns), quantiles).collect()}
    for name, values in columns.items():
        ordered = sorted(v for v in values if v is not None and v == v)
        for q, share in quantiles.items():
            if not ordered:
                assert got[name][q] is None
                continue
            at = share * (len(ordered) - 1)
            low, high = ordered[int(at)], ordered[-int(-at // 1)]
            assert got[name][q] == low + (at - int(at)) * (high - low), (name, q)


def test_profile_neither_sorts_nor_stores(spark, sf001, monkeypatch):
    def stored(*_):
        raise AssertionError("rows were stored")

    monkeypatch.setattr(DataFrame, "checkpoint", stored)
    calls.calls_year_profile_job(spark, sf001).collect()


def test_weighted_draws_follow_their_weights(spark):
    # In each of many trials the first arrival, and the second among the rest, should follow the weights 1 to 4.
    trials = spark.range(20000).selectExpr("id", "explode(sequence(1, 4)) AS item")
    times = trials.withColumn("at", arrival(3, ["id", "item"], F.col("item")))
    order = times.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("at", "item"))).alias("o"))
    counts = {tuple(r)[:2]: r.n for r in order.groupBy(F.col("o")[0]["item"], F.col("o")[1]["item"]).agg(F.count("*").alias("n")).collect()}
    for (first, second), n in counts.items():
        assert abs(n / 20000 - first / 10 * second / (10 - first)) < 0.015
    assert len(counts) == 12


def test_weighted_samples_repeat(spark):
    rows = spark.range(3000).selectExpr("id % 1000 AS k", "cast(id % 1000 % 7 AS int) AS w")  # each key three times
    draw = sorted(map(tuple, sample_weighted(rows, 50, ["k"], "w", 1).collect()))
    assert len({k for k, _ in draw}) == 50 and all(w > 0 for _, w in draw)
    assert draw == sorted(map(tuple, sample_weighted(rows.repartition(13), 50, ["k"], "w", 1).collect()))
    assert draw != sorted(map(tuple, sample_weighted(rows, 50, ["k"], "w", 2).collect()))
    assert sample_weighted(rows, 5000, ["k"], "w", 1).count() == sum(1 for k in range(1000) if k % 7)


def test_draws_with_replacement_are_even(spark):
    rows = spark.range(40).withColumnRenamed("id", "k")
    draws = sample_with_replacement(rows, 40_000, ["k"], 5).collect()
    assert sorted(r.draw for r in draws) == list(range(40_000))
    counts = [sum(r.k == k for r in draws) for k in range(40)]
    assert sum((c - 1000) ** 2 / 1000 for c in counts) < 80  # chi-square with 39 degrees of freedom
    pairs = {r.draw: r.k for r in draws}
    repeats = sum(pairs[i] == pairs[i + 1] for i in range(39_999))
    assert abs(repeats - 1000) < 200  # one draw tells nothing about the next
    assert sample_with_replacement(rows.limit(0), 5, ["k"], 5).collect() == []
