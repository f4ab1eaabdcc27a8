"""Model explanation laws on the smallest tables."""

import os

from pyspark.sql import functions as F

from churnlens.plans import modeling


def test_forest_contributions_add_up_to_probability(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    contribs, lineage, scored = modeling.forest_explanations(spark, tables)
    total = contribs.groupBy("EmployeeNumber").agg(F.sum("contribution").alias("s"))
    joined = total.join(scored, "EmployeeNumber")
    assert joined.count() == scored.count()
    assert joined.where(F.abs(F.col("s") - F.col("score")) > 1e-6).count() == 0
    rolled = modeling.tree_contributions(spark, tables)
    n_sources = lineage.select("source_column").distinct().count()
    assert rolled.count() == scored.count() * n_sources
