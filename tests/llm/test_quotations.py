"""Replies found through deeper, re-wrapped and repeated quotes. All chat turns are made up for the tests."""

from shopflow.llm import quotations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, `to` int, parent_turn string"


def parents(spark, texts):
    rows = [(1, turn, "user", text, 7, 7, "x") for turn, text in enumerate(texts)]
    return {r["turn"]: r["parent_turn"] for r in quotations.link_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_outermost_level_that_is_found_counts(spark):
    texts = ["Where is the parcel?", "It left on Monday.", "Unrelated words", ">> Where is the parcel?\nI ask again", "> lost words\n>> It left on Monday.\nOh",
             "> It left on Monday.\n>> Where is the parcel?\nThanks"]
    assert parents(spark, texts) == {0: None, 1: None, 2: None, 3: 0, 4: 1, 5: 1}


def test_passages_with_new_line_breaks_are_found(spark):
    long = "The parcel left our house on Monday and should be there soon. Please write again if it is not."
    texts = [long, "Something else.", "> The parcel left our house on\n> Monday and should be there\n> soon. Please write\n> again if it is not.\nIt is not", None, ""]
    assert parents(spark, texts) == {0: None, 1: None, 2: 0, 3: None, 4: None}


def test_long_threads_repeated_rows_and_no_rows(spark):
    texts = ["Turn 0."] + [f"> Turn {i - 1}.\nTurn {i}." for i in range(1, 60)]
    assert parents(spark, texts) == {i: i - 1 if i else None for i in range(60)}
    rows = [(1, 0, "user", "Same words", 0, 0, "")] * 2 + [(1, 1, "user", "> Same words\nYes", 0, 0, "")] * 2
    assert sorted((r["turn"], r["parent_turn"]) for r in quotations.link_conversations(spark.createDataFrame(rows, SCHEMA)).collect() if r["turn"]) == [(1, 0), (1, 0)]
    assert quotations.link_conversations(spark.createDataFrame([], SCHEMA)).isEmpty()
