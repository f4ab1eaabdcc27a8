"""Group thresholds against a search over all common rates; all scores are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import fairness

RANDOM = np.random.default_rng(2)


def best_gain(groups, rate):
    """The most that a group can gain at a selection rate, from every pair of thresholds."""
    total = 0
    for labels in groups:
        gain = np.concatenate([[0], np.cumsum(2 * labels - 1)])
        at = rate * len(labels)
        options = [gain[int(at)]] if at == int(at) else []
        for i in range(int(np.floor(at)) + 1):
            for j in range(int(np.ceil(at)), len(gain)):
                if j > i:
                    options.append(gain[i] + (at - i) / (j - i) * (gain[j] - gain[i]))
        total += max(options)
    return total


@pytest.mark.parametrize("part", [200_000, 4])
def test_close_scores_get_their_own_decision(spark, part):
    sizes, rows, groups = {"a": 24, "b": 40, None: 12}, [], []
    for group, size in sizes.items():
        labels = (RANDOM.random(size) < np.linspace(0.9, 0.1, size)).astype(int)
        groups.append(labels)
        # All scores lie within 0.0001 of each other.
        rows += [(len(rows) + i, group, int(y), 0.5 - i * 1e-6) for i, y in enumerate(labels)]
    scored = spark.createDataFrame(rows, "EmployeeNumber long, grp string, label int, score double")
    policy = fairness.fit_parity_thresholds(scored, "grp", part=part)
    found = {r["group"]: r for r in policy.collect()}
    assert set(found) == set(sizes)
    rate = found["a"]["target_rate"]
    want = max(best_gain(groups, r) for r in {i / n for n in sizes.values() for i in range(n + 1)})
    assert best_gain(groups, rate) == pytest.approx(want)
    for group, size in sizes.items():
        own = [score for _, g, _, score in rows if g == group]
        high, low = (sum(s >= found[group][t] for s in own) for t in ("t_high", "t_low"))
        assert high + found[group]["p_high"] * (low - high) == pytest.approx(rate * size)
    decided = fairness.apply_thresholds(scored, policy, "grp").where("grp = 'b'").agg(F.sum("mitigated"), F.count("*")).first()
    assert 0 < decided[0] < decided[1]
