"""Value lists, encodings and run tables; all rows are made up for the tests."""

import pytest

from churnlens.operators import modeling, validate


def test_set_checks_list_the_values_found(spark):
    rows = spark.createDataFrame([("Yes", 1), ("no", 2), (None, 3), ("Yes", 4)], "flag string, id long")
    checks = [validate.in_set("flag", ["Yes", "No"]), validate.unique("id"), validate.between("id", 1, 3)]
    found = {r["column"] + "/" + r["check"]: (r["passed"], r["details"]) for r in validate.validate(rows, checks).collect()}
    assert found == {"flag/values_in_set": (False, "Yes, no"), "id/unique": (True, None),
                     "id/value_range_1_to_3": (False, "min=1, max=4")}


def test_long_value_lists_say_how_many_follow(spark):
    rows = spark.range(25).selectExpr("format_string('%02d', id) AS a", "cast(null AS string) AS b")
    assert [tuple(r) for r in validate.found_values(rows, ["a", "b"], listed=3).collect()] == [("a", "00, 01, 02 and 22 more")]
    empty = validate.validate(rows, [validate.in_set("b", ["x"])]).first()
    assert (empty["passed"], empty["details"]) == (False, "")


def test_encoding_refuses_too_many_categories(spark):
    rows = spark.range(12).selectExpr("concat('v', id % 6) AS a", "'x' AS b")
    assert modeling.fit_encoding(rows, [], ["a", "b"], most=7).categorical == [("a", [f"v{i}" for i in range(6)]), ("b", ["x"])]
    with pytest.raises(ValueError, match="over 6 categories"):
        modeling.fit_encoding(rows, [], ["a", "b"], most=6)
