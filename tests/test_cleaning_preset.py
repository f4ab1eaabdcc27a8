"""The whole cleaning preset on a few rows made up for the test."""

from datetime import date

from churnlens.operators.clean import clean_employees


def test_each_step_works_on_the_result_of_the_one_before(spark):
    rows = [(1, 40, 10.0, 5000.0, 1, 4.0, 3, " hr ", "male ", "Y", "01/02/2015"),
            (2, 130, 30.0, 60000.0, 1, None, None, "R&D", "Female", "No", "2014-03-04"),
            (3, 20, 25.0, None, 1, 8.0, 3, "SALES", None, "N", "00/00/0000"),
            (4, 50, 1.0, 5200.0, 1, 6.0, 4, "Sales", "Male", "Yes", None)]
    raw = spark.createDataFrame(rows, "EmployeeNumber long, Age int, YearsAtCompany double, MonthlyIncome double, JobLevel int, "
                                      "DistanceFromHome double, PerformanceRating int, Department string, Gender string, "
                                      "OverTime string, HireDate string")
    clean = clean_employees(raw).select("EmployeeNumber", "Age", "YearsAtCompany", "MonthlyIncome", "DistanceFromHome",
                                        "PerformanceRating", "performance_rating_was_missing", "Department", "Gender",
                                        "OverTime", "HireDate")
    # Age 130 becomes the median; tenure is capped by it; the annual income counts as monthly before gaps are filled.
    assert sorted(map(tuple, clean.collect())) == [
        (1, 40.0, 10.0, 5000.0, 4.0, 3, 0, "Human Resources", "Male", "Yes", date(2015, 1, 2)),
        (2, 40.0, 24.0, 5000.0, 6.0, 3, 1, "Research & Development", "Female", "No", date(2014, 3, 4)),
        (3, 20.0, 4.0, 5000.0, 8.0, 3, 0, "Sales", None, "No", None),
        (4, 50.0, 1.0, 5200.0, 6.0, 4, 0, "Sales", "Male", "Yes", None)]


def test_empty_table(spark):
    schema = ("EmployeeNumber long, Age int, YearsAtCompany double, MonthlyIncome double, JobLevel int, DistanceFromHome double, "
              "PerformanceRating int, Department string, Gender string, OverTime string, HireDate string")
    assert clean_employees(spark.createDataFrame([], schema)).count() == 0
