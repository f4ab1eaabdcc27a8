"""Loaders shared by the named jobs, and SQL fragments shared by their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.clean import dedup_keep_first
from churnlens.sources.tables import ORDER_COLS, read_table

KEY = "EmployeeNumber"


def hr_raw(spark: SparkSession, tables: str, ordered: bool = False) -> DataFrame:
    """The primary HR extract as stored, optionally with its stored-order columns."""
    return read_table(spark, tables, "hr_snapshot", ordered=ordered)


def hr_first(spark: SparkSession, tables: str, columns: list[str] | None = None) -> DataFrame:
    """One row per employee: the first copy in stored order.

    ``columns`` limits the result to the key and those columns; they are
    chosen before the de-duplication, so the scan and the shuffle carry only them.
    """
    raw = hr_raw(spark, tables, ordered=True)
    if columns is not None:
        raw = raw.select(KEY, *[c for c in columns if c != KEY], *ORDER_COLS)
    return dedup_keep_first(raw, KEY, ORDER_COLS)


def second_source(spark: SparkSession, tables: str) -> DataFrame:
    """The second HR system, one row per EmpID (its repeats are identical copies)."""
    return read_table(spark, tables, "hr_second_source").dropDuplicates(["EmpID"])


# Reference SQL fragments (DuckDB).  Row order of a single Parquet file is
# its stored order, so row_number() over an unordered window numbers it.
SQL_FIRST_ROWS = """
hr_ordered AS (SELECT *, row_number() OVER () AS _rn FROM hr_snapshot),
hr_first AS (
  SELECT * EXCLUDE (_rn) FROM hr_ordered
  QUALIFY row_number() OVER (PARTITION BY EmployeeNumber ORDER BY _rn) = 1
)"""


def sql_u(salt: str, key: str = "EmployeeNumber") -> str:
    """The hash draw u(salt) in DuckDB SQL."""
    return f"(('0x' || substr(md5('42|{salt}|' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def sql_title(expr: str) -> str:
    """Strip white space, then title-case every letter run, in DuckDB SQL."""
    stripped = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (f"array_to_string(list_transform(regexp_extract_all({stripped}, '(\\pL+|\\PL)'), "
            f"lambda t: upper(t[1]) || lower(t[2:])), '')")


def sql_parse_hire_date(expr: str) -> str:
    """Month-first multi-format date parsing in DuckDB SQL, failures null."""
    s = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"

    def mk(y, m, d):
        return f"try_cast(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE)"

    def g(pat, i):
        return f"CAST(regexp_extract({s}, '{pat}', {i}) AS INTEGER)"

    p1 = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    p2 = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$"
    p3 = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
    p4 = r"^(\d{1,2})/(\d{1,2})/(\d{2})$"
    mon = (f"list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], "
           f"lower(regexp_extract({s}, '{p2}', 2)))")
    yy = g(p4, 3)
    y2 = f"(CASE WHEN {yy} >= 69 THEN 1900 + {yy} ELSE 2000 + {yy} END)"
    parts = [
        f"CASE WHEN regexp_full_match({s}, '{p1}') THEN {mk(g(p1, 3), g(p1, 1), g(p1, 2))} END",
        f"CASE WHEN regexp_full_match({s}, '{p2}') THEN {mk(g(p2, 3), mon, g(p2, 1))} END",
        f"CASE WHEN regexp_full_match({s}, '{p3}') THEN {mk(g(p3, 1), g(p3, 2), g(p3, 3))} END",
        f"CASE WHEN regexp_full_match({s}, '{p4}') THEN {mk(y2, g(p4, 1), g(p4, 2))} END",
        f"CASE WHEN regexp_full_match({s}, '{p4}') THEN {mk(y2, g(p4, 2), g(p4, 1))} END",
    ]
    return "coalesce(" + ", ".join(parts) + ")"


# Column names and types of the primary HR extract as delivered (40 columns).
HR_SNAPSHOT_SCHEMA = [
    ("EmployeeNumber", "bigint"), ("Age", "int"), ("Attrition", "string"), ("BusinessTravel", "string"),
    ("DailyRate", "double"), ("Department", "string"), ("DistanceFromHome", "double"),
    ("Education", "int"), ("EducationField", "string"), ("EmployeeCount", "int"),
    ("EnvironmentSatisfaction", "int"), ("Gender", "string"), ("HourlyRate", "double"),
    ("JobInvolvement", "int"), ("JobLevel", "int"), ("JobRole", "string"), ("JobSatisfaction", "int"),
    ("MaritalStatus", "string"), ("MonthlyIncome", "double"), ("MonthlyRate", "double"),
    ("NumCompaniesWorked", "int"), ("Over18", "string"), ("OverTime", "string"),
    ("PercentSalaryHike", "double"), ("PerformanceRating", "int"), ("RelationshipSatisfaction", "int"),
    ("StandardHours", "int"), ("StockOptionLevel", "int"), ("TotalWorkingYears", "double"),
    ("TrainingTimesLastYear", "int"), ("WorkLifeBalance", "int"), ("YearsAtCompany", "double"),
    ("YearsInCurrentRole", "double"), ("YearsSinceLastPromotion", "double"),
    ("YearsWithCurrManager", "double"), ("race_ethnicity", "string"), ("recruitment_source", "string"),
    ("manager_id", "string"), ("HireDate", "string"), ("TerminationNotes", "string"),
]
HR_NUMERIC = [c for c, t in HR_SNAPSHOT_SCHEMA if t in ("bigint", "int", "double")]
HR_STRING = [c for c, t in HR_SNAPSHOT_SCHEMA if t == "string"]
# Text columns of the course history.
TRAINING_STRING = ["JobRole", "CourseName", "CourseCategory", "Difficulty", "Status"]
