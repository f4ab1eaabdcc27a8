"""Defect injection: exact picks, logged changes, and a clean-corrupt-clean round trip."""

import os

import pytest
from pyspark.sql import functions as F

from churnlens.functions.dates import HIRE_DATE_FORMATS, parse_mixed_dates
from churnlens.functions.hashing import uniform
from churnlens.operators import clean
from churnlens.operators import inject as inj
from churnlens.plans import injection
from churnlens.plans.common import hr_first, hr_raw, second_source


def test_smallest_k_matches_full_sort(spark):
    # Keys 1..5000 with a hole and two odd keys; the pick must equal a full sort.
    keys = [(k,) for k in range(1, 5001) if k != 77] + [(10**12,), (-3,)]
    df = spark.createDataFrame(keys, "EmployeeNumber bigint")
    ranked = df.select("EmployeeNumber", uniform("probe", "EmployeeNumber").alias("u")).toPandas()
    ranked = ranked.sort_values(["u", "EmployeeNumber"])
    for k in (0, 1, 37, 2500, len(keys), len(keys) + 5):
        got = {r[0] for r in inj.smallest_k(df, "probe", k).where("_pick").select("EmployeeNumber").collect()}
        assert got == set(ranked["EmployeeNumber"].head(k))


def test_smallest_k_among_filtered_rows(spark):
    df = spark.createDataFrame([(k, k % 3 == 0) for k in range(1, 301)], "EmployeeNumber bigint, keep boolean")
    flags = inj.smallest_k(df, "probe", lambda m: m // 2, where=F.col("keep"))
    got = flags.where("_pick").collect()
    assert len(got) == 50 and all(r["keep"] for r in got)


def test_spelling_variants_logged_only_when_changed(spark):
    rows = [(k, ["Sales", "Research & Development", "Human Resources", "Legal"][k % 4],
             ["Yes", "No", None][k % 3], ["Male", "Female"][k % 2]) for k in range(1, 401)]
    df = spark.createDataFrame(rows, "EmployeeNumber bigint, Department string, OverTime string, Gender string")
    changed, log = injection.spelling_variants(df, 400)
    joined = changed.alias("c").join(df.alias("o"), "EmployeeNumber")
    dept_changed = {r[0] for r in joined.where(F.col("c.Department") != F.col("o.Department"))
                    .select("EmployeeNumber").collect()}
    dept_logged = {r[0] for r in log.where(F.col("column") == "Department").select("EmployeeNumber").collect()}
    assert dept_changed == dept_logged and dept_changed
    assert joined.where((F.col("o.Department") == "Legal") & (F.col("c.Department") != "Legal")).count() == 0
    assert log.where(F.col("column") == "OverTime").count() == 40
    assert log.where(F.col("column") == "Gender").count() == 32
    assert changed.where(F.col("OverTime").isin("Y", "N")).count() > 0


def test_date_text_formats(spark):
    df = spark.createDataFrame([(1, "2019-03-07")], "k int, d string").withColumn("d", F.to_date("d"))
    got = [df.select(inj.date_as_mixed_text("d", F.lit(i / 4 + 0.01))).first()[0] for i in range(4)]
    assert got == ["03/07/2019", "07-Mar-2019", "2019-03-07", "07/03/19"]


@pytest.fixture(scope="module")
def corrupted(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    base = clean.clean_employees(hr_raw(spark, tables, ordered=True), "EmployeeNumber")
    raw, log = injection.corrupt_employees(base, second_source(spark, tables))
    return base, raw.cache(), log.cache()


def test_corrupt_counts(corrupted):
    base, raw, log = corrupted
    n = base.count()
    k = round(0.01 * n)
    assert raw.count() == n + 2 * k
    counts = {(r[0], r[1]): r[2] for r in log.groupBy("column", "issue_type").count().collect()}
    assert counts[("DistanceFromHome", "missing_MCAR")] == round(0.04 * n)
    assert counts[("OverTime", "categorical_inconsistency")] == round(0.10 * n)
    assert counts[("Gender", "whitespace")] == round(0.08 * n)
    assert counts[("<row>", "exact_duplicate")] == k
    assert counts[("<row>", "near_duplicate")] == k


def test_corrupt_round_trip(spark, corrupted):
    base, raw, log = corrupted
    # Copies differ from their original in income only, so any row per employee will do here.
    first = raw.dropDuplicates(["EmployeeNumber"])
    dept = log.where(F.col("column") == "Department").join(first, "EmployeeNumber")
    assert dept.where(F.col("Department") == F.col("original_value")).count() == 0
    assert dept.where(clean.standardize_department("Department") != F.col("original_value")).count() == 0
    mcar = log.where(F.col("issue_type") == "missing_MCAR").join(first, "EmployeeNumber")
    assert mcar.where(F.col("DistanceFromHome").isNotNull()).count() == 0
    bad_dates = log.where(F.col("issue_type") == "invalid_date").join(first, "EmployeeNumber")
    assert bad_dates.where(F.col("HireDate") != inj.INVALID_DATE_TEXT).count() == 0
    # Every written date reads back with the month-first parser except day-first two-digit years.
    parsed = first.where(F.col("HireDate").isNotNull() & (F.col("HireDate") != inj.INVALID_DATE_TEXT))
    parsed = parsed.withColumn("d", parse_mixed_dates("HireDate", HIRE_DATE_FORMATS))
    assert parsed.where(F.col("d").isNull()).count() == 0


@pytest.mark.parametrize("job,logged", [
    (injection.inject_missing_values, {"DistanceFromHome", "MonthlyIncome", "PerformanceRating"}),
    (injection.inject_spelling_variants, {"Department", "OverTime", "Gender"}),
    (injection.inject_date_formats, {"HireDate"}),
    (injection.inject_scaled_values, {"MonthlyIncome"}),
    (injection.inject_impossible_values, {"Age", "YearsAtCompany"}),
    (injection.inject_duplicate_rows, {"<row>"}),
])
def test_injectors_write_the_changed_table_and_its_log(spark, data_root, tmp_path, job, logged):
    tables, folder = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    job(spark, tables, folder)
    table, log = spark.read.parquet(f"{folder}/table"), spark.read.parquet(f"{folder}/defect_log")
    assert {r[0] for r in log.select("column").distinct().collect()} == logged
    before = hr_first(spark, tables)
    if logged == {"<row>"}:
        assert table.count() == before.count() + log.count()
        order = [r[0] is not None for r in table.select("copy_kind").collect()]
        assert order == sorted(order) and any(order)
    else:
        assert table.count() == before.count() and set(before.columns) <= set(table.columns)
        changed = log.where("column = 'MonthlyIncome'").join(table, "EmployeeNumber").where("original_value is not null")
        assert changed.where(F.col("original_value").cast("double").eqNullSafe(F.col("MonthlyIncome"))).count() == 0
