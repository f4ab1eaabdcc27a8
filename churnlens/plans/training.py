"""Course history jobs: course records per employee and their drawn attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import training as tr
from churnlens.operators.ranking import global_row_number
from churnlens.plans.common import KEY, hr_first
from churnlens.sources.tables import read_table

RECORD_COLUMNS = ["EmployeeNumber", "JobLevel", "JobRole", "CourseName", "CourseCategory", "course_pool",
                  "record_no"]


def _records(spark: SparkSession, tables: str) -> DataFrame:
    employees = hr_first(spark, tables, ["JobRole", "JobLevel", "TrainingTimesLastYear"])
    catalog = read_table(spark, tables, "course_catalog")
    return tr.expand_courses(employees, catalog)


def expand_training_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each employee's course records: as many as its trainings last year, from its role and shared pools."""
    recs = _records(spark, tables)
    return recs.select(KEY, "JobLevel", "JobRole", F.col("course_name").alias("CourseName"),
                       F.col("course_category").alias("CourseCategory"), F.col("pool").alias("course_pool"),
                       "record_no")


def draw_training_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """The course history table: records with difficulty, hours, completion date, score and status.

    Records are numbered by employee and record in one distributed ranking.
    """
    recs = tr.course_attributes(_records(spark, tables))
    numbered = global_row_number(recs, [F.col(KEY), F.col("record_no")], "TrainingID")
    return numbered.select(F.col("TrainingID").cast("long"), KEY, "JobLevel", "JobRole",
                           F.col("course_name").alias("CourseName"), F.col("course_category").alias("CourseCategory"),
                           "Difficulty", "TrainingHours", "AssessmentScore", "Status", "CompletionDate")
