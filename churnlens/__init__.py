"""churnlens: attrition-risk data jobs on Spark DataFrames.

The library takes raw HR extracts to a ranked, explained and audited risk
list.  It aligns sources to one schema, profiles, cleans and validates them,
injects logged defects to test those steps, derives features, trains and
compares classifiers, explains each score, measures gaps between groups, and
scores new records and watches for drift in batch or streaming jobs.

Every operator maps DataFrames to DataFrames (or Columns to Columns) and is
expressed with Spark SQL functions, ``pyspark.ml`` or Structured Streaming.
"""

from churnlens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
