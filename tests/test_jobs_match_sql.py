"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from churnlens.plans import  profiling
from oracle import compare, duck

SLOW_SQL = {profiling.correlation_matrix, profiling.top_correlations}


@pytest.mark.parametrize("job,sql", [(profiling.correlation_matrix, profiling.CORRELATIONS_SQL),
                                     (profiling.top_correlations, profiling.TOP_CORRELATIONS_SQL)])
def test_correlations_match_reference_sql(spark, data_root, job, sql):
    tables = os.path.join(data_root, "sf0.001")
    problems = compare(job(spark, tables), duck(tables), sql)
    assert not problems, "\n".join(problems)
