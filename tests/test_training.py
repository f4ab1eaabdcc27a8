"""Course history generation on small hand-built rows."""

from pyspark.sql import functions as F

from churnlens.operators import training as tr
from churnlens.operators.joins import join_small


def _catalog(spark):
    # A made-up catalog: two courses for Analyst, three shared ones.
    rows = [("Excel", "Analyst", "Data", "role", "Beginner"), ("SQL", "Analyst", "Data", "role", "Intermediate"),
            ("Leading", "Manager", "Mgmt", "role", "Advanced"),
            ("Ethics", None, "Compliance", "shared", "Beginner"), ("Security", None, "Compliance", "shared", "Beginner"),
            ("Conduct", None, "Compliance", "shared", "Beginner")]
    return spark.createDataFrame(rows, "course_name string, job_role string, course_category string, pool string, "
                                       "difficulty string")


def test_expand_courses_draws_from_pools(spark):
    employees = spark.createDataFrame(
        [(1, "Analyst", 1, 3), (2, "Analyst", 4, 5), (3, "Pilot", 2, 2), (4, "Analyst", 2, 0), (5, "Analyst", 3, 9)],
        "EmployeeNumber long, JobRole string, JobLevel int, TrainingTimesLastYear int")
    recs = tr.expand_courses(employees, _catalog(spark)).cache()
    counts = dict(recs.groupBy("EmployeeNumber").count().collect())
    assert counts == {1: 3, 2: 5, 3: 2, 5: 9}
    # Without replacement while the pool (2 role + 3 shared) is large enough.
    assert recs.where("EmployeeNumber in (1, 2)").groupBy("EmployeeNumber", "course_name").count() \
        .where("count > 1").count() == 0
    # A role the catalog does not list uses the default role's pool.
    unlisted = {r[0] for r in recs.where("EmployeeNumber = 3").select("course_name").collect()}
    assert unlisted <= {"Leading", "Ethics", "Security", "Conduct"}
    analyst_pool = {"Excel", "SQL", "Ethics", "Security", "Conduct"}
    assert {r[0] for r in recs.where("EmployeeNumber = 5").select("course_name").collect()} <= analyst_pool


def test_course_attributes_follow_level_and_pool(spark):
    employees = spark.createDataFrame([(i, "Analyst", 1 + i % 5, 5) for i in range(1, 301)],
                                      "EmployeeNumber long, JobRole string, JobLevel int, TrainingTimesLastYear int")
    recs = tr.course_attributes(tr.expand_courses(employees, _catalog(spark))).cache()
    shared = recs.where(F.col("pool") == "shared")
    assert shared.where((F.col("TrainingHours") < 1) | (F.col("TrainingHours") > 3)).count() == 0
    role = recs.where(F.col("pool") == "role")
    for level, (difficulty, lo, hi) in tr.LEVEL_PROFILE.items():
        part = role.where(F.col("JobLevel") == level)
        assert part.where(F.col("Difficulty") != difficulty).count() == 0
        assert part.where((F.col("TrainingHours") < lo) | (F.col("TrainingHours") > hi)).count() == 0
    open_rows = recs.where(F.col("Status") == "In Progress")
    assert open_rows.where(F.col("AssessmentScore").isNotNull() | F.col("CompletionDate").isNotNull()).count() == 0
    fails = recs.where(F.col("Status") == "Fail")
    assert fails.where((F.col("AssessmentScore") < 30) | (F.col("AssessmentScore") > 64)).count() == 0
    passes = recs.where(F.col("Status") == "Pass")
    assert passes.where(F.col("AssessmentScore") < 65).count() == 0
    assert recs.where((F.col("CompletionDate") >= "2025-01-01") | (F.col("CompletionDate") < "2024-01-01")).count() == 0


def test_join_small_salted_path_matches_broadcast(spark):
    # A hot key holding most rows, joined both ways.
    large = spark.createDataFrame([(i, "hot" if i % 10 else f"k{i % 7}") for i in range(2000)], "id long, k string")
    small = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "k string, v int")
    a = join_small(large, small, ["k"])
    b = join_small(large, small, ["k"], max_rows=1)
    assert a.count() == b.count() and a.exceptAll(b.select(*a.columns)).count() == 0
