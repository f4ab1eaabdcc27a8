"""Course history generation: course draws per employee and per-record attributes.

Every random choice is a hash draw of the employee and course (see
``churnlens.functions.hashing``), so a history is repeatable whatever the
partitioning.  The courses open to an employee are few, so they are ordered
as an array in the employee's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.hashing import uniform
from churnlens.operators.joins import join_small

SHARED_POOL = "shared"
# Pool used for job roles the catalog does not list.
DEFAULT_ROLE = "Manager"
# Difficulty and training-hour range of a role course by job level.
LEVEL_PROFILE = {1: ("Beginner", 2, 4), 2: ("Intermediate", 3, 5), 3: ("Intermediate", 4, 6),
                 4: ("Advanced", 5, 7), 5: ("Expert", 6, 8)}
DEFAULT_PROFILE = ("Intermediate", 3, 6)
# Shared compliance courses keep the catalog's difficulty and take 1-3 hours.
SHARED_HOURS = (1, 3)
# Assessment score ranges: passes by job level (levels 1-2, higher), fails.
PASS_SCORES_JUNIOR = (65, 95)
PASS_SCORES_SENIOR = (75, 100)
FAIL_SCORES = (30, 64)
FAIL_SHARE = 0.05
IN_PROGRESS_SHARE = 0.03


def _int_between(lo: int, hi: int, draw: Column) -> Column:
    return (F.lit(lo) + F.floor(F.lit(hi - lo + 1) * draw)).cast("int")


def course_pools(employees: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``_pool``: the courses of an employee's role, or of the default role, and the shared ones."""
    course = F.struct("course_name", "course_category", "pool", F.col("difficulty").alias("course_difficulty"))
    shared = F.col("pool") == SHARED_POOL
    # One array per role; the catalogue is small beside the employees.
    by_role = catalog.where(~shared).groupBy(F.col("job_role").alias("JobRole")).agg(F.collect_list(course).alias("_own"))
    every = catalog.agg(F.collect_list(F.when(shared, course)).alias("_shared"),
                        F.collect_list(F.when(~shared & (F.col("job_role") == DEFAULT_ROLE), course)).alias("_default"))
    staged = join_small(employees, by_role, ["JobRole"], how="left").crossJoin(F.broadcast(every))
    return staged.withColumn("_pool", F.concat(F.coalesce("_own", "_default"), "_shared")).drop("_own", "_default", "_shared")


def expand_courses(employees: DataFrame, catalog: DataFrame, count: str = "TrainingTimesLastYear",
                   key: str = "EmployeeNumber") -> DataFrame:
    """One row per course record: ``count`` courses per employee from its pools.

    Without replacement while the pools are large enough (the first ``count``
    by hash rank); otherwise each record draws a course from the pool with
    replacement.  Adds ``record_no`` (1..count) per employee.  Each employee's
    pool is ordered within its own row, so that no candidate is shuffled.
    """
    def drawn(course: Column) -> Column:
        pick = uniform("course_pick", F.concat_ws("|", F.col(key).cast("string"), course["course_name"]))
        return F.struct(pick.alias("draw"), course["course_name"].alias("course_name"), course.alias("course"))

    emp = course_pools(employees.where(F.col(count) > 0), catalog).where(F.size("_pool") > 0)
    ordered = emp.withColumn("_pool", F.sort_array(F.transform("_pool", drawn)))
    slots = ordered.withColumn("record_no", F.explode(F.sequence(F.lit(1), F.col(count))))
    repeat = uniform("course_repeat", F.concat_ws("|", F.col(key).cast("string"), F.col("record_no").cast("string")))
    rank = F.when(F.col(count) <= F.size("_pool"), F.col("record_no")).otherwise(
        (F.lit(1) + F.floor(F.size("_pool") * repeat)).cast("int"))
    picked = slots.withColumn("_pool", F.element_at("_pool", rank)["course"])
    return picked.select(*employees.columns, "record_no", "_pool.*")


def course_attributes(records: DataFrame, as_of: str = "2025-01-01", key: str = "EmployeeNumber",
                      level: str = "JobLevel") -> DataFrame:
    """Difficulty, hours, completion date, score and status for each course record.

    Role courses take the difficulty and hour range of the job level; shared
    courses keep the catalog difficulty and take 1-3 hours.  A small share is
    still in progress (no date or score); of the rest about one in twenty
    fails with a score of 30-64, passes score by level.  Completion dates fall
    in the year before ``as_of``.
    """
    rid = F.concat_ws("|", F.col(key).cast("string"), F.col("course_name"), F.col("record_no").cast("string"))

    def u(salt):
        return uniform(salt, rid)

    shared = F.col("pool") == SHARED_POOL
    lvl = F.col(level)
    prof = {}
    for i in range(3):
        expr = F.lit(DEFAULT_PROFILE[i])
        for lv in sorted(LEVEL_PROFILE, reverse=True):
            expr = F.when(lvl == lv, F.lit(LEVEL_PROFILE[lv][i])).otherwise(expr)
        prof[i] = expr
    difficulty = F.when(shared, F.col("course_difficulty")).otherwise(prof[0])
    role_hours = (prof[1] + F.floor((prof[2] - prof[1] + 1) * u("hours"))).cast("int")
    hours = F.when(shared, _int_between(*SHARED_HOURS, u("hours"))).otherwise(role_hours)
    state = u("status")
    status = (F.when(state < IN_PROGRESS_SHARE, "In Progress")
               .when(state < IN_PROGRESS_SHARE + FAIL_SHARE, "Fail").otherwise("Pass"))
    pass_score = F.when(lvl <= 2, _int_between(*PASS_SCORES_JUNIOR, u("score"))) \
        .otherwise(_int_between(*PASS_SCORES_SENIOR, u("score")))
    score = F.when(status == "In Progress", None).when(status == "Fail", _int_between(*FAIL_SCORES, u("score"))) \
        .otherwise(pass_score)
    day = F.date_sub(F.lit(as_of).cast("date"), (F.lit(1) + F.floor(F.lit(365) * u("completed"))).cast("int"))
    completed = F.when(status != "In Progress", day)
    return records.withColumns({"Difficulty": difficulty, "TrainingHours": hours, "Status": status,
                                "AssessmentScore": score.cast("int"), "CompletionDate": completed})
