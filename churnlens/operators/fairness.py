"""Group fairness: per-group metrics, parity and equalized-odds gaps, and
randomised group thresholds that equalise selection rates.

Every audit is a grouped aggregate over (attribute, group); the gaps are a
second aggregate over the small per-group table, so the cost is one pass over
the scored rows however many attributes are audited.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.hashing import uniform
from churnlens.operators.ranking import running_totals

LOW_CONFIDENCE_SIZE = 20
HULL_PART = 200_000  # distinct scores reduced to their hull in one task


def group_metrics(scored: DataFrame, attrs: Sequence[str], label: str = "label",
                  pred: str = "predicted") -> DataFrame:
    """Per (attribute, group): size, accuracy, selection rate and class-conditional rates."""
    melted = scored.select(label, pred, F.inline(F.array(*[
        F.struct(F.lit(a).alias("sensitive_attribute"), F.col(a).cast("string").alias("group")) for a in attrs])))
    y, p = F.col(label), F.col(pred)
    g = melted.groupBy("sensitive_attribute", "group").agg(
        F.count(F.lit(1)).alias("n_in_group"),
        F.avg((p == y).cast("double")).alias("accuracy"),
        F.avg((p == 1).cast("double")).alias("selection_rate"),
        F.count_if(y == 1).alias("_pos"), F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if(y != 1).alias("_neg"), F.count_if((y != 1) & (p == 1)).alias("_fp"))
    g = g.withColumn("low_confidence", F.col("n_in_group") < LOW_CONFIDENCE_SIZE)
    g = g.withColumn("_tpr", F.when(F.col("_pos") > 0, F.col("_tp") / F.col("_pos")).otherwise(0.0))
    return g.withColumn("_fpr", F.when(F.col("_neg") > 0, F.col("_fp") / F.col("_neg")).otherwise(0.0))


def fairness_report(scored: DataFrame, attrs: Sequence[str], label: str = "label",
                    pred: str = "predicted") -> DataFrame:
    """Group metrics with the attribute's demographic parity and equalized odds gaps."""
    g = group_metrics(scored, attrs, label, pred)
    gaps = g.groupBy("sensitive_attribute").agg(
        (F.max("selection_rate") - F.min("selection_rate")).alias("demographic_parity_difference"),
        F.greatest(F.max("_tpr") - F.min("_tpr"), F.max("_fpr") - F.min("_fpr")).alias("equalized_odds_difference"))
    out = g.join(gaps, "sensitive_attribute")
    return out.select("sensitive_attribute", "group", "n_in_group", "low_confidence", "accuracy",
                      "selection_rate", "demographic_parity_difference", "equalized_odds_difference")


def demographic_parity(scored: DataFrame, attr: str, pred: str = "predicted") -> DataFrame:
    """Highest minus lowest selection rate over the attribute's groups."""
    g = scored.groupBy(attr).agg(F.avg((F.col(pred) == 1).cast("double")).alias("sr"))
    return g.agg((F.max("sr") - F.min("sr")).alias("demographic_parity_difference"))


def upper_hull(points: pd.DataFrame) -> pd.DataFrame:
    """The points on the upper concave hull of ``gain`` over ``selected`` (whole numbers), from left to right."""
    points = points.sort_values("selected")
    hull: list[tuple[int, int, int]] = []
    for place, (x, y) in enumerate(zip(points["selected"].tolist(), points["gain"].tolist())):
        while len(hull) > 1:
            (x0, y0, _), (x1, y1, _) = hull[-2:]
            if (y1 - y0) * (x - x0) > (y - y0) * (x1 - x0):
                break
            hull.pop()
        hull.append((x, y, place))
    return points.iloc[[place for *_, place in hull]]


def fit_parity_thresholds(scored: DataFrame, attr: str, label: str = "label", score: str = "score",
                          part: int = HULL_PART) -> DataFrame:
    """Per-group randomised thresholds that give every group the same selection rate.

    Lowering a group's threshold selects more rows and gains the positives minus
    the negatives among them; mixing two thresholds reaches any point between
    theirs.  So only the upper hull of each group's curve matters.  Distributed
    prefix sums give the curve at every distinct score; ranges of it are reduced
    to their hulls, which are then merged.  Total accuracy is concave in the
    common rate and bends only at hull points, so the best rate is one of these.

    Returns one row per group: ``(group, t_low, t_high, p_high, target_rate)``
    meaning: select when score >= t_high, and when t_low <= score < t_high
    select with probability ``p_high``.
    """
    counts = scored.groupBy(F.col(attr).cast("string").alias("group"), F.col(score).cast("double").alias("threshold")).agg(
        F.count("*").alias("n"), F.sum(F.when(F.col(label) == 1, 1).otherwise(-1)).alias("won"))
    sums = {"selected": F.col("n"), "gain": F.col("won"), "at": F.lit(1)}
    points = running_totals(counts, [F.col("group"), F.desc("threshold")], sums)
    schema = "group string, threshold double, n long, won long, selected long, gain long, at long"
    points = points.select(*[c.split()[0] for c in schema.split(", ")])
    before = F.struct((F.col("selected") - F.col("n")).alias("selected"), (F.col("gain") - F.col("won")).alias("gain"))
    ends = points.groupBy("group").agg(
        F.min_by(before, "at").alias("start"),
        F.max("selected").alias("end")).collect()  # one row per group
    for size in (part, 1000 * part):
        points = points.groupBy("group", F.floor(F.col("at") / size)).applyInPandas(upper_hull, schema)
    hulls = points.toPandas()

    curves = {}
    for row in ends:
        own = hulls[hulls["group"].isna() if row["group"] is None else hulls["group"] == row["group"]]
        first = pd.DataFrame({"threshold": [np.inf], "selected": [row["start"]["selected"]], "gain": [row["start"]["gain"]]})
        hull = upper_hull(pd.concat([first, own[list(first)]], ignore_index=True))
        size = row["end"] - row["start"]["selected"]
        curves[row["group"]] = ((hull["selected"].to_numpy() - row["start"]["selected"]) / size,
                                (hull["gain"] - row["start"]["gain"]).to_numpy(float), hull["threshold"].to_numpy())
    rates = np.unique(np.concatenate([[0.0], *(rate for rate, _, _ in curves.values())]))
    total = sum((np.interp(rates, rate, gain) for rate, gain, _ in curves.values()), np.zeros(len(rates)))
    best = float(rates[np.argmax(total)])
    policy = []
    for group, (rate, _, threshold) in curves.items():
        high = int(np.searchsorted(rate, best))
        low = high if rate[high] == best else high - 1
        share = 0.0 if low == high else (best - rate[low]) / (rate[high] - rate[low])
        policy.append((group, float(threshold[high]), float(threshold[low]), float(share), best))
    return scored.sparkSession.createDataFrame(
        policy, "group string, t_low double, t_high double, p_high double, target_rate double")


def apply_thresholds(scored: DataFrame, policy: DataFrame, attr: str, key: str = "EmployeeNumber",
                     score: str = "score", salt: str = "mitigation") -> DataFrame:
    """Randomised group decisions from a threshold policy, drawn by key hash."""
    j = scored.join(F.broadcast(policy.withColumnRenamed("group", "_g")),
                    F.col(attr).cast("string").eqNullSafe(F.col("_g")), "left")
    s = F.col(score)
    decision = (F.when(s >= F.col("t_high"), 1)
                 .when((s >= F.col("t_low")) & (uniform(salt, key) < F.col("p_high")), 1)
                 .otherwise(0))
    return j.withColumn("mitigated", decision).drop("_g", "t_low", "t_high", "p_high", "target_rate")
