"""Source alignment: project each HR system onto one unified schema and stack them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_date, years_between
from churnlens.functions.numeric import composite_score
from churnlens.functions.text import keyword_bucket, matches_any, prefixed_id, recode

# The unified employee schema shared by every source (19 columns).
UNIFIED_SCHEMA = [
    ("employee_id", "string"), ("source_dataset", "string"), ("gender", "string"),
    ("marital_status", "string"), ("department_category", "string"), ("performance_rating", "string"),
    ("race_ethnicity", "string"), ("manager_id", "string"), ("recruitment_source", "string"),
    ("age", "int"), ("tenure_years", "int"), ("num_companies_worked", "int"),
    ("training_times_last_year", "int"), ("distance_from_home", "int"), ("attrition_label", "int"),
    ("overtime_flag", "int"), ("special_projects_count", "int"), ("monthly_income", "double"),
    ("satisfaction_score", "double"),
]

# Department keyword rules: the first rule with a keyword in the lower-cased name wins.
DEPARTMENT_RULES = [
    ("Technical", ["research", "engineering", "it/is", "software", "production"]),
    ("Sales_Admin", ["sales", "admin", "hr", "human resources"]),
]
DEPARTMENT_DEFAULT = "Support"

YES_NO = {"Yes": 1, "No": 0}
SEX_CODES = {"M": "Male", "F": "Female"}
# Numeric performance ratings of the primary extract.
PERFORMANCE_PRIMARY = {1: "Low", 2: "Good", 3: "Excellent", 4: "Outstanding"}
# Performance codes of the second system.
PERFORMANCE_SECOND = {"PIP": "Low", "Needs Improvement": "Low", "Fully Meets": "Good", "Exceeds": "Excellent"}
# Termination reasons that mark an involuntary exit in the second system.
LAYOFF_WORDS = ["layoff", "downsizing"]
SECOND_SOURCE_AS_OF = "2019-01-01"


def department_category(c) -> Column:
    return keyword_bucket(c, DEPARTMENT_RULES, DEPARTMENT_DEFAULT)


def project_schema(df: DataFrame, mapping: Mapping[str, Column],
                   schema: Sequence[tuple[str, str]] = UNIFIED_SCHEMA) -> DataFrame:
    """Select the target schema; targets without a mapping become typed nulls."""
    return df.select(*[(mapping[n] if n in mapping else F.lit(None)).cast(t).alias(n) for n, t in schema])


def union_checked(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name, failing unless every input has the same column set."""
    first = set(dfs[0].columns)
    for d in dfs[1:]:
        if set(d.columns) != first:
            raise ValueError(f"column sets differ: {sorted(first ^ set(d.columns))}")
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def primary_mapping() -> dict[str, Column]:
    """Unified columns computed from the primary extract."""
    return {
        "employee_id": prefixed_id("ibm", "EmployeeNumber"),
        "source_dataset": F.lit("ibm"),
        "gender": F.col("Gender"),
        "marital_status": F.col("MaritalStatus"),
        "department_category": department_category("Department"),
        "performance_rating": recode("PerformanceRating", PERFORMANCE_PRIMARY),
        "race_ethnicity": F.col("race_ethnicity"),
        "manager_id": F.col("manager_id"),
        "recruitment_source": F.col("recruitment_source"),
        "age": F.col("Age"),
        "tenure_years": F.col("YearsAtCompany"),
        "num_companies_worked": F.col("NumCompaniesWorked"),
        "training_times_last_year": F.col("TrainingTimesLastYear"),
        "distance_from_home": F.col("DistanceFromHome"),
        "attrition_label": recode("Attrition", YES_NO),
        "overtime_flag": recode("OverTime", YES_NO),
        "monthly_income": F.col("MonthlyIncome"),
        "satisfaction_score": composite_score(["EnvironmentSatisfaction", "JobSatisfaction",
                                               "RelationshipSatisfaction", "WorkLifeBalance"], 1, 4),
    }


def second_gender(c="Sex") -> Column:
    return recode(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), SEX_CODES)


def second_dates(df: DataFrame, as_of: str = SECOND_SOURCE_AS_OF, pivot: int = 69) -> DataFrame:
    """Birth and hire dates (month/day/two-digit year) with age and tenure at ``as_of``."""
    df = df.withColumn("birth_date", parse_date("DOB", "M/d/yy", pivot))
    df = df.withColumn("hire_date", parse_date("DateofHire", "M/d/yy", pivot))
    return df.withColumn("age", years_between("birth_date", as_of)) \
             .withColumn("tenure_years", years_between("hire_date", as_of))


def involuntary_reason(c="TermReason") -> Column:
    return matches_any(c, LAYOFF_WORDS)


def second_mapping(income_scale: float = 1.0) -> dict[str, Column]:
    """Unified columns from the second system; expects ``second_dates`` applied first.

    ``Salary`` is annual in that system; ``income_scale`` converts it if a
    monthly figure is wanted (1.0 keeps it as delivered).
    """
    return {
        "employee_id": prefixed_id("hrd", "EmpID"),
        "source_dataset": F.lit("hrd"),
        "gender": second_gender("Sex"),
        "marital_status": F.col("MaritalDesc"),
        "department_category": department_category("Department"),
        "performance_rating": recode("PerformanceScore", PERFORMANCE_SECOND),
        "race_ethnicity": F.col("RaceDesc"),
        "manager_id": F.col("ManagerID").cast("string"),
        "recruitment_source": F.col("RecruitmentSource"),
        "age": F.col("age"),
        "tenure_years": F.col("tenure_years"),
        "attrition_label": F.when(~involuntary_reason("TermReason"), F.col("Termd")),
        "special_projects_count": F.col("SpecialProjectsCount"),
        "monthly_income": F.col("Salary") * F.lit(income_scale),
        "satisfaction_score": composite_score(["EngagementSurvey", "EmpSatisfaction"], 1, 5),
    }


def harmonize_primary(df: DataFrame) -> DataFrame:
    return project_schema(df, primary_mapping())


def harmonize_second(df: DataFrame, as_of: str = SECOND_SOURCE_AS_OF, income_scale: float = 1.0) -> DataFrame:
    return project_schema(second_dates(df, as_of), second_mapping(income_scale))
