"""Feature and label operators shared by training and scoring.

One definition of every derived feature serves the cleaned training table,
batch scoring and the stream, so a model never sees features computed two
different ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import weekday_name, weekend_flag
from churnlens.functions.numeric import (AGE_EDGES, AGE_LABELS, TENURE_EDGES, TENURE_LABELS,
                                         composite_score, cut, smoothed_ratio, threshold_flag)
from churnlens.functions.text import matches_any

# Survey scales (1-4) averaged into the satisfaction composite.
SATISFACTION_COLS = ["EnvironmentSatisfaction", "JobSatisfaction",
                     "RelationshipSatisfaction", "WorkLifeBalance"]
# Words in exit notes that mark an involuntary exit.
INVOLUNTARY_WORDS = ["eliminated", "downsizing", "redundant"]


def feature_columns(tenure="YearsAtCompany", age="Age", income="MonthlyIncome",
                    experience="TotalWorkingYears", hire_date: str | None = "HireDate",
                    satisfaction=SATISFACTION_COLS) -> dict[str, Column]:
    """The derived model features as named column expressions."""
    cols = {
        "tenure_bucket": cut(tenure, TENURE_EDGES, TENURE_LABELS),
        "age_group": cut(age, AGE_EDGES, AGE_LABELS),
        "is_new_hire": threshold_flag(tenure, 1),
        "income_per_experience_year": smoothed_ratio(income, experience, 1.0),
        "satisfaction_composite": composite_score(satisfaction, 1, 4),
    }
    if hire_date is not None:
        cols["hire_day_of_week"] = weekday_name(hire_date)
        cols["hired_on_weekend"] = weekend_flag(hire_date)
    return cols


def derive_features(df: DataFrame, hire_date: str | None = "HireDate", **names) -> DataFrame:
    """Add tenure and age buckets, new-hire flag, income ratio, satisfaction and weekday."""
    return df.withColumns(feature_columns(hire_date=hire_date, **names))


def exit_type(left: str = "Attrition", notes: str = "TerminationNotes",
              words=INVOLUNTARY_WORDS) -> Column:
    """Active for non-leavers; for leavers Involuntary when the notes match, else Voluntary."""
    return (F.when(F.col(left) == "Yes",
                   F.when(matches_any(notes, words), "Involuntary").otherwise("Voluntary"))
             .otherwise("Active"))


def voluntary_label(left: str = "Attrition", kind: Column | str = "termination_type") -> Column:
    """1 for voluntary exits, 0 for stayers, null for involuntary exits and unknown codes."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    return (F.when(kind == "Voluntary", 1)
             .when(kind == "Involuntary", None)
             .when(F.col(left) == "No", 0)
             .cast("int"))


def add_exit_labels(df: DataFrame, left: str = "Attrition", notes: str = "TerminationNotes") -> DataFrame:
    df = df.withColumn("termination_type", exit_type(left, notes))
    return df.withColumn("attrition_label_voluntary_only", voluntary_label(left))
