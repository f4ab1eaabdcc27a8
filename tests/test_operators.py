"""Operator behaviour on small hand-built rows, including nulls and repeated keys."""

import math

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens.functions.dates import HIRE_DATE_FORMATS, parse_mixed_dates
from churnlens.functions.numeric import composite_score
from churnlens.functions.text import standardize_text
from churnlens.operators import clean, profile, scoring
from churnlens.operators.modeling import split_quotas
from churnlens.operators.quantiles import exact_quantiles
from churnlens.operators.ranking import global_row_number, running_totals
from churnlens.sources import tables


def test_title_case_keeps_letter_runs(spark):
    df = spark.createDataFrame([(" r&d\t",), ("research  and development",), ("H.R.",), (None,)], "s string")
    got = [r[0] for r in df.select(standardize_text("s")).collect()]
    assert got == ["R&D", "Research  And Development", "H.R.", None]


def test_mixed_dates_month_first(spark):
    rows = [("05/03/11",), ("25/03/11",), ("07/10/2011",), ("00/00/0000",), ("3-jan-2020",), ("2020-2-29",),
            ("2021-02-29",), ("01/01/69",), ("01/01/68",)]
    df = spark.createDataFrame(rows, "s string")
    got = [str(r[0]) if r[0] else None for r in df.select(parse_mixed_dates("s", HIRE_DATE_FORMATS)).collect()]
    assert got == ["2011-05-03", "2011-03-25", "2011-07-10", None, "2020-01-03", "2020-02-29", None,
                   "1969-01-01", "2068-01-01"]


def test_repair_range_median_fill(spark):
    df = spark.createDataFrame([(1, 5), (2, 20), (3, 30), (4, 130), (5, None)], "k int, Age int")
    got = dict(clean.repair_range(df, "Age", 16, 80, "a").select("k", "a").collect())
    assert got == {1: 25.0, 2: 20.0, 3: 30.0, 4: 25.0, 5: 25.0}


def test_repair_units_examples(spark):
    # Level 1 has median 5000 before repair (values invented for the test).
    rows = [(1, 1, 5000.0), (2, 1, 5000.0), (3, 1, 5000.0), (4, 1, 30000.0), (5, 1, 60000.0),
            (6, 1, 75000.0), (7, 1, 200000.0), (8, 1, None), (9, None, 60000.0)]
    df = spark.createDataFrame(rows * 1, "k int, JobLevel int, MonthlyIncome double")
    extra = spark.createDataFrame([(10 + i, 1, 5000.0) for i in range(4)], df.schema)
    got = dict(clean.repair_units(df.unionByName(extra), "MonthlyIncome", "JobLevel", "out").select("k", "out").collect())
    assert got[4] == 30000.0 and got[5] == 5000.0 and got[6] == 6250.0 and got[7] == 15000.0
    assert got[8] is None and got[9] == 5000.0


def test_mode_ties_take_smallest(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (3, 4), (4, 4), (5, None)], "k int, p int")
    out = clean.impute_mode(df, "p", "f", flag="m").orderBy("k").collect()
    assert [r["f"] for r in out] == [3, 3, 4, 4, 3] and [r["m"] for r in out] == [0, 0, 0, 0, 1]


def test_keep_first_picks_stored_order(spark):
    rows = [(7, 100.0, "a", 0), (7, 101.0, "a", 1), (8, None, "b", 2), (8, 5.0, "b", 3)]
    df = spark.createDataFrame(rows, "k long, v double, t string, _src_row long").withColumn("_src_file", F.lit("f"))
    got = {r["k"]: r["v"] for r in clean.dedup_keep_first(df, "k").collect()}
    assert got == {7: 100.0, 8: None}


def test_composite_skips_nulls(spark):
    df = spark.createDataFrame([(4, None, 4, 4), (1, 2, 3, 4), (None, None, None, None)], "a int, b int, c int, d int")
    got = [r[0] for r in df.select(composite_score(["a", "b", "c", "d"], 1, 4)).collect()]
    assert got == [1.0, 0.5, None]


def test_running_totals_match_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 37 % 1001).alias("s"), (F.col("id") % 7).alias("v"))
    per = df.groupBy("s").agg(F.sum("v").alias("v")).repartition(7)
    a = running_totals(per, [F.col("s")], {"c": F.col("v")})
    b = per.select("s", F.sum("v").over(Window.orderBy("s")).alias("c2"))
    assert a.join(b, "s").where(F.col("c") != F.col("c2")).count() == 0
    ranks = global_row_number(per, [F.col("s").desc()], "r").orderBy("r").select("s").collect()
    assert [r[0] for r in ranks] == sorted([r[0] for r in per.collect()], reverse=True)


def test_correlation_constant_and_pairwise(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in profile.correlation_matrix(df).collect()}
    assert math.isclose(r[("a", "b")], 1.0) and r[("a", "c")] is None and r[("c", "c")] is None
    assert r[("a", "a")] == 1.0


def test_correlation_null_where_a_column_is_constant_on_the_pair(spark):
    rows = [(0.3, float(i), 1.0) for i in range(10)] + [(0.7, None, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in profile.correlation_matrix(df).collect()}
    assert r[("a", "b")] is None and r[("b", "a")] is None and math.isclose(r[("a", "c")], 1.0)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), float(round(v, 1)), None if v < 0 else float(v)) for g, v in
            zip(rng.integers(0, 2, 60_000), rng.normal(size=60_000))]
    df = spark.createDataFrame(rows, "g int, a double, b double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    for whole in (20_000, 100_000):  # with brackets, and aggregated at once
        got = exact_quantiles(df, {"a": F.col("a"), "b": F.col("b")}, probs, whole=whole).first()
        assert np.allclose(got["a"], np.quantile([r[1] for r in rows], probs), rtol=1e-13)
        assert np.allclose(got["b"], np.quantile([r[2] for r in rows if r[2] is not None], probs), rtol=1e-13)
    for row in exact_quantiles(df, {"b": F.col("b")}, probs, ["g"], whole=10_000).collect():
        own = [r[2] for r in rows if r[0] == row["g"] and r[2] is not None]
        assert np.allclose(row["b"], np.quantile(own, probs), rtol=1e-13)


def test_exact_quantiles_without_values(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert exact_quantiles(df, {"a": F.col("a")}, [0.5]).collect() == [([None],)]
    assert exact_quantiles(df.limit(0), {"a": F.col("a")}, [0.5]).collect() == [([None],)]


def test_csv_types_ignore_null_tokens(spark, tmp_path):
    (tmp_path / "t.csv").write_text("n,x,t,flag\n1,1.5,a,true\nNA,N/A,NA,\n3,2,7,false\n")
    got = tables.read_csv(spark, str(tmp_path / "t.csv"))
    assert [t for _, t in got.dtypes] == ["int", "double", "string", "boolean"]
    assert [tuple(r) for r in got.collect()] == [(1, 1.5, "a", True), (None,) * 4, (3, 2.0, "7", False)]
    tables.write_csv(got, str(tmp_path / "copy"))
    assert got.exceptAll(tables.read_csv(spark, str(tmp_path / "copy"))).count() == 0


def test_stored_order_with_longer_file_names(spark, tmp_path):
    for number, name in enumerate(["part-99999", "part-100000"]):
        spark.createDataFrame([(1, number)], "k int, v int").coalesce(1).write.parquet(str(tmp_path / name))
        (folder := tmp_path / "t.parquet").mkdir(exist_ok=True)
        next((tmp_path / name).glob("part-*")).rename(folder / f"{name}.parquet")
    first = clean.dedup_keep_first(tables.read_table(spark, str(tmp_path), "t", ordered=True), "k")
    assert first.collect() == [(1, 0)]


def test_conform_reasons(spark):
    # Request bodies invented for the test: one good, one with a text age, one truncated.
    good = ('{"Age": 30, "DailyRate": 800, "Gender": "Male"}')
    fields = [("Age", "int"), ("DailyRate", "double"), ("Gender", "string")]
    df = spark.createDataFrame([(1, good), (2, '{"Age": "30", "DailyRate": 1.5, "Gender": null}'), (3, '{"Age": 3'),
                                (4, '{"Age": 30.0, "DailyRate": 2}')], "request_id long, body string")
    out = {r["request_id"]: r for r in scoring.conform_records(df, fields=fields).collect()}
    assert out[1]["accepted"] and out[1]["Age"] == 30 and out[1]["DailyRate"] == 800.0
    assert out[2]["reasons"] == ["missing:Gender", "type:Age"] and out[2]["Age"] is None
    assert out[3]["reasons"] == ["unparseable"]
    assert out[4]["reasons"] == ["missing:Gender", "type:Age"]


def test_test_quotas_largest_remainder():
    q = split_quotas({0: 1181, 1: 237})
    assert sum(q.values()) == math.ceil(0.2 * 1418) and abs(q[1] / 237 - 0.2) < 1 / 237


def test_parity_thresholds_equalise_selection(spark):
    from churnlens.operators import fairness
    rng = np.random.default_rng(7)
    rows = []
    # Made-up scores: group A scores high, group B low, so plain 0.5 cuts select very differently.
    for i in range(4000):
        g = "A" if i % 2 else "B"
        s = float(np.clip(rng.normal(0.65 if g == "A" else 0.35, 0.15), 0, 1))
        rows.append((i, g, int(rng.random() < s), s))
    scored = spark.createDataFrame(rows, "EmployeeNumber long, grp string, label int, score double")
    scored = scored.withColumn("predicted", (F.col("score") > 0.5).cast("int"))
    before = fairness.demographic_parity(scored, "grp").first()[0]
    policy = fairness.fit_parity_thresholds(scored, "grp")
    after = fairness.apply_thresholds(scored, policy, "grp")
    gap = fairness.demographic_parity(after, "grp", "mitigated").first()[0]
    assert before > 0.4 and gap < 0.05


def _brute_shapley(tree, x):
    """Shapley values of the path-dependent expectation, by enumerating every subset."""
    from itertools import combinations
    n_feat = len(x)

    def value(node, subset):
        if tree["left"][node] < 0:
            return tree["value"][node]
        d, a, b = tree["feature"][node], tree["left"][node], tree["right"][node]
        if d in subset:
            return value(a if x[d] <= tree["threshold"][node] else b, subset)
        c = tree["cover"]
        return (c[a] * value(a, subset) + c[b] * value(b, subset)) / c[node]

    phi = np.zeros(n_feat)
    for i in range(n_feat):
        others = [j for j in range(n_feat) if j != i]
        for size in range(len(others) + 1):
            for s in combinations(others, size):
                w = math.factorial(size) * math.factorial(n_feat - size - 1) / math.factorial(n_feat)
                phi[i] += w * (value(0, set(s) | {i}) - value(0, set(s)))
    return phi, value(0, set())


def test_random_search_ranks_draws_on_shared_folds(spark):
    from churnlens.operators import modeling
    rng = np.random.default_rng(11)
    rows = []
    # Made-up employees: the label follows x with noise, c is a weak category.
    for i in range(240):
        x = float(rng.normal())
        rows.append((i, x, "a" if i % 3 else "b", int(x + 0.5 * rng.normal() > 0)))
    train = spark.createDataFrame(rows, "EmployeeNumber long, x double, c string, label int")
    folds = modeling.encoded_folds(train, ["x"], ["c"], k=2)
    res = modeling.random_search(train, "tree", ["x"], ["c"], n_draws=2, k=2, folds=folds, parallelism=2)
    assert [r["draw"] for r in res] == [1, 2] and sum(r["best"] for r in res) == 1
    assert all(r["mean_cv_auc"] > 0.7 for r in res)
