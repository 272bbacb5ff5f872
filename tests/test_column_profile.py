"""The column profile counts each column on its own."""

import pytest

from shopflow.operators.cleaning import profile_columns


def test_profile_carries_one_column_through_each_shuffle(spark):
    rows = spark.createDataFrame([(1, "b"), (1, None), (3, "B"), (None, "b")], "id bigint, code string")
    profile = profile_columns(rows)
    found = {row.column_name: tuple(row)[1:] for row in profile.collect()}
    assert found == {"id": (4, 1, 2, "1", "3"), "code": (4, 1, 2, "B", "b")}
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_profile_of_an_empty_table(spark, kind):
    assert [tuple(row) for row in profile_columns(spark.createDataFrame([], f"value {kind}")).collect()] == [("value", 0, 0, 0, None, None)]
