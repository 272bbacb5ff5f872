"""Plans that keep what one task holds in proportion to the rows it reads."""
from shopflow.operators.forecasts import predicted_and_actual_buyers

EVENTS = "user_id bigint, item_id bigint, category_id bigint, behavior string, ts string, amount decimal(18,2)"


def events(spark, rows):
    return spark.createDataFrame(rows, EVENTS).selectExpr("* except (ts)", "cast(ts as timestamp_ntz) ts")


def test_prediction_cleans_the_log_once(spark, scratch_dir):
    rows = [(n, 1, 7, "buy" if n % 2 else "pv", f"2025-03-{10 + n} 10:00:00", None) for n in range(12)]
    events(spark, rows).write.parquet(f"{scratch_dir}/log")
    scores = predicted_and_actual_buyers(spark.read.parquet(f"{scratch_dir}/log"), "2025-03-20")
    assert scores.inputFiles() == []
    assert scores.count() == 10
