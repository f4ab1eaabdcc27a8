"""Jobs for HR teams against plain calculations over the same tables."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.operators import modeling as mdl
from churnlens.operators import scoring as sc
from churnlens.plans import workforce
from churnlens.sources.tables import read_csv, read_table, write_csv


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def inputs(spark, tables):
    return workforce.model_inputs(spark, tables).cache()


@pytest.fixture(scope="module")
def ranking(spark, tables):
    return workforce.workforce_risk_ranking(spark, tables).toPandas()


def test_inputs_do_not_depend_on_exit_notes(spark, tables, inputs, tmp_path):
    raw = read_table(spark, tables, "hr_snapshot")
    changed = raw.withColumns({"TerminationNotes": F.lit("post made redundant"), "Gender": F.concat(F.lit(" "), F.upper("Gender"))})
    changed.coalesce(1).write.parquet(str(tmp_path / "hr_snapshot.parquet"))
    again = workforce.model_inputs(spark, str(tmp_path))
    columns = inputs.columns[:-2]
    assert len(columns) == 38 and inputs.columns[-2:] == ["label", "split"]
    assert inputs.select(columns).exceptAll(again.select(columns)).count() == 0
    assert inputs.count() == again.count() == raw.select("EmployeeNumber").distinct().count()
    assert again.where("label = 1").count() == 0
    assert inputs.where("label is null").count() == inputs.where("split is null").count() > 0


def test_ranking_equals_a_single_fit(inputs, ranking):
    train, staff = inputs.where("split = 'train'"), inputs.where("label = 0")
    model, _ = mdl.fit_family(train, "logistic", {"C": mdl.CHOSEN_C}, workforce.NUMBER_INPUTS, workforce.TEXT_INPUTS)
    single = mdl.score(model, staff, ["EmployeeNumber"]).toPandas().set_index("EmployeeNumber")["score"]
    found = ranking.sort_values("rank")
    assert found["rank"].tolist() == list(range(1, staff.count() + 1))
    assert found["probability"].is_monotonic_decreasing
    assert np.allclose(found["probability"], single[found["EmployeeNumber"]], atol=1e-5)
    assert set(found["main_driver"]) <= set(workforce.INPUTS) and (found["driver_contribution"] > 0).all()


def test_levers_start_from_the_ranked_risk(spark, tables, ranking):
    levers = workforce.retention_levers(spark, tables).toPandas()
    known = ranking.set_index("EmployeeNumber")["probability"]
    assert np.allclose(levers["probability_before"], known[levers["EmployeeNumber"]], atol=1e-9)
    best = levers[levers["best"]].set_index("EmployeeNumber")["probability_after"]
    assert best.index.is_unique and best.sort_index().equals(levers.groupby("EmployeeNumber")["probability_after"].min())
    fitting = ranking.explode("actions")
    fitting = fitting[fitting["actions"].isin(sc.ADVICE_TITLES) & (fitting["actions"] != "Onboarding Fragility")]
    assert set(zip(levers["EmployeeNumber"], levers["lever"])) == set(zip(fitting["EmployeeNumber"], fitting["actions"]))


def pooled(labels):
    """Isotonic regression by pooling neighbours that fall."""
    blocks = []
    for label in labels:
        blocks.append([label, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            total, n = blocks.pop()
            blocks[-1][0] += total
            blocks[-1][1] += n
    return [total / n for total, n in blocks for _ in range(n)]


def test_calibration_equals_pooling(spark, tables, inputs):
    model = workforce.RiskModel(inputs)
    test = model.score(inputs.where("split = 'test'")).select("probability", "label").toPandas().sort_values("probability")
    found = workforce.calibrated_risk(spark, tables).toPandas().sort_values("probability")
    want = np.interp(found["probability"], test["probability"], pooled(test["label"]))
    assert np.allclose(found["calibrated_probability"], want, atol=1e-6)


def test_curves_pay_and_turnover_equal_plain_calculations(spark, tables, inputs):
    rows = inputs.toPandas()
    rows["years"] = rows["YearsAtCompany"].astype(int)
    curves = workforce.retention_curves(spark, tables).toPandas()
    for (attribute, group), curve in curves.groupby(["attribute", "group"]):
        own = rows if attribute == "all" else rows[rows[attribute] == group]
        stay = 1.0
        for _, point in curve.sort_values("years").iterrows():
            at_risk, exits = (own["years"] >= point["years"]).sum(), ((own["years"] == point["years"]) & (own["label"] == 1)).sum()
            stay *= 1 - exits / at_risk
            assert (point["at_risk"], point["exits"]) == (at_risk, exits) and point["retention"] == pytest.approx(stay)
    staff = rows[(rows["label"] == 0) & rows["income_per_experience_year"].notna()]
    pay = workforce.pay_benchmark(spark, tables).toPandas().set_index("EmployeeNumber")
    assert len(pay) == len(staff)
    for _, group in staff.groupby(["JobRole", "JobLevel"]):
        value = group["income_per_experience_year"]
        for employee, own in zip(group["EmployeeNumber"], value):
            found = pay.loc[employee]
            assert found["peer_median"] == pytest.approx(value.median()) and found["n_peers"] == len(group)
            assert pd.isna(found["share_below"]) if len(group) == 1 else found["share_below"] == pytest.approx((value < own).sum() / (len(group) - 1))


def test_upskilling_plan_counts_senior_passes(spark, tables):
    plan = workforce.upskilling_plan(spark, tables).toPandas()
    raw = read_table(spark, tables, "hr_snapshot").toPandas().drop_duplicates("EmployeeNumber")
    staff = raw[raw["Attrition"] == "No"].set_index("EmployeeNumber")
    records = read_table(spark, tables, "training_records").toPandas()
    records["CourseName"] = records["CourseName"].str.strip()
    passed = records[records["Status"] == "Pass"].groupby("CourseName")["EmployeeNumber"].agg(set)
    done = set(zip(records["EmployeeNumber"], records["CourseName"], records["Status"]))
    assert len(plan)
    for _, row in plan.iterrows():
        own = staff.loc[row["EmployeeNumber"]]
        senior = staff[(staff["JobRole"] == own["JobRole"]) & (staff["JobLevel"] > own["JobLevel"])]
        assert row["n_seniors"] == len(set(senior.index) & passed.get(row["course_name"], set()))
        assert not {(row["EmployeeNumber"], row["course_name"], s) for s in ("Pass", "In Progress")} & done
    for _, own in plan.groupby("EmployeeNumber"):
        want = own.sort_values(["n_seniors", "course_name"], ascending=[False, True])
        assert want["rank"].tolist() == list(range(1, len(own) + 1))


def test_csv_keeps_every_text(spark, tmp_path):
    """The texts are made up to be hard to write as CSV."""
    texts = ["a,b", "say \"hi\"", "\"", "back\\slash\\", "two\nlines", "cr\r\nlf", " NA ", "  padded\t", "na\u00efve \u6f22 \U0001f600",
             "#start", "x NaN y", "Null", "\\\"", ",", "'"]
    rows = [(i, text, i / 3) for i, text in enumerate(texts)] + [(90, "NA", float("nan")), (91, "", None), (None, None, 1e300)]
    df = spark.createDataFrame(rows, "n int, t string, x double")
    write_csv(df, str(tmp_path / "out"))
    found = sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), df.schema).collect()), key=str)
    assert found == sorted([*rows[:-3], (90, None, None), (91, None, None), (None, None, 1e300)], key=str)
