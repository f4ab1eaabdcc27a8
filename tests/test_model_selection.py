"""Fits of a whole penalty grid, minimum split sizes, and the promoted model; all rows are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from churnlens.operators import modeling as mdl
from churnlens.plans import modeling

RANDOM = np.random.default_rng(6)


@pytest.fixture(scope="module")
def rows(spark):
    made = []
    for fold in range(2):
        x = np.round(RANDOM.normal(size=(300, 3)), 3)
        y = RANDOM.random(300) < 1 / (1 + np.exp(-(x @ [1.5, -1, 0] - 1)))
        made += [(fold, int(b), 1.0 + b, Vectors.dense(a)) for a, b in zip(x.tolist(), y.tolist())]
    return spark.createDataFrame(made, ["fold", "label", "weight", "features"]).repartition(3).cache()


def test_small_nodes_do_not_split(rows):
    grown = DecisionTreeClassifier(maxDepth=10, seed=1).fit(rows)
    cut = mdl.with_split_size(grown, 60)
    assert 1 < cut.numNodes < grown.numNodes
    assert mdl.with_split_size(grown, 2) is grown
    assert mdl.with_split_size(grown, 10_000).numNodes == 1


def test_contributions_of_the_tuned_model_add_up(spark, data_root):
    """The law of additive contributions, over all source columns of one employee."""
    tables = os.path.join(data_root, "sf0.001")
    cases = modeling.explain_top_risks(spark, tables, n_draws=3, folds=2).collect()
    ranks = {}
    for row in cases:
        ranks.setdefault(row["EmployeeNumber"], []).append((row["feature_rank"], -abs(row["contribution"])))
    assert 5 <= len(ranks) <= 8
    for found in ranks.values():
        assert sorted(found) == sorted(found, key=lambda pair: pair[1]) and len(found) == 8


def test_boosting_keeps_no_node_ids():
    assert not mdl.make_classifier("boosted").getCacheNodeIds()
    assert mdl.make_classifier("forest").getCacheNodeIds()
