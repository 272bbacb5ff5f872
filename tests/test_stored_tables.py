"""Jobs that keep stored tables up to date: only what is new is read and written, and the end is always that of a rebuild."""

import datetime as dt
import os

import pytest
from shopflow.plans import loading
from shopflow.schema import BATCH_MANIFEST_SCHEMA, BEHAVIOR_LINES_SCHEMA
from shopflow.sources import tables

MARCH_10 = 1741536000  # midnight in the shop's zone


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def files_below(folder):
    return {os.path.join(root, name) for root, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def line(user, day, second=0):
    return f"{user},10,100,pv,{MARCH_10 + day * 86400 + second}"


@pytest.fixture()
def landings(spark):
    """Manifest and lines from ``{landing: (batch, lines)}``; later landings have later times."""

    def make(given):
        manifest = [(n, batch, f"{batch}.csv", dt.datetime(2025, 3, 20, n), len(lines)) for n, (batch, lines) in given.items()]
        lines = [(n, i + 1, text) for n, (_, lines) in given.items() for i, text in enumerate(lines)]
        return spark.createDataFrame(manifest, BATCH_MANIFEST_SCHEMA), spark.createDataFrame(lines, BEHAVIOR_LINES_SCHEMA)

    return make


FIRST = {1: (1, [line(1, 0), line(2, 0), line(1, 1)]), 2: (2, [line(2, 0), line(3, 2), "oops"])}


@pytest.mark.parametrize("change", [{3: (1, [line(1, 0, 7)])}, {3: (1, [])}, {3: (3, [line(9, 0)]), 4: (2, ["bad,", line(4, 5)])}])
def test_a_new_landing_rebuilds_its_dates_only(spark, scratch_dir, landings, change):
    loading.load_batches(*landings(FIRST), f"{scratch_dir}/a")
    before = files_below(scratch_dir)
    loading.load_batches(*landings(FIRST), f"{scratch_dir}/a")
    assert files_below(scratch_dir) == before

    after = loading.load_batches(*landings(FIRST | change), f"{scratch_dir}/a")
    rebuilt = loading.load_batches(*landings(FIRST | change), f"{scratch_dir}/b")
    assert rows_of(after) == rows_of(rebuilt)
    aside = lambda name: rows_of(loading.quarantined_lines(spark, f"{scratch_dir}/{name}"))
    assert aside("a") == aside("b")
    if 1 in {batch for batch, _ in change.values()}:  # batch 2 alone has rows of March 12
        kept = {name for name in before if "/table/event_date=2025-03-12" in name or "source=2" in name}
        assert kept and kept <= files_below(scratch_dir)


def test_a_load_that_stopped_is_finished_by_the_next(spark, scratch_dir, landings, monkeypatch):
    loading.load_batches(*landings(FIRST), f"{scratch_dir}/a")
    new = FIRST | {3: (1, [line(5, 3)])}
    replace, calls = loading.replace_partitions, []

    def stop_at_table(rows, replaced, path):
        calls.append(path)
        if path.endswith("/table"):
            raise RuntimeError("stopped")
        replace(rows, replaced, path)

    monkeypatch.setattr(loading, "replace_partitions", stop_at_table)
    with pytest.raises(RuntimeError):
        loading.load_batches(*landings(new), f"{scratch_dir}/a")
    monkeypatch.setattr(loading, "replace_partitions", replace)
    assert rows_of(loading.load_batches(*landings(new), f"{scratch_dir}/a")) == rows_of(loading.load_batches(*landings(new), f"{scratch_dir}/b"))


def test_csv_files_and_single_files(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in/more files")
    write = lambda name, text: open(f"{scratch_dir}/in/{name}", "w", newline="").write(text)
    write("a [1], b+c%20.csv", "﻿user_id,item_id,category_id,behavior,ts\n" + line(1, 0) + "\r\n" + '"2",10,100, buy ,' + str(MARCH_10))
    write("more files/ü.csv", line(1, 0) + "\n1,2,3,b\ruy,5\n\n" + line(-4, 1) + "\n")
    load = lambda path: loading.import_csv_files(spark, f"{scratch_dir}/{path}", f"{scratch_dir}/out")
    assert [(r[0], r[3]) for r in rows_of(load("in"))] == [(1, "pv"), (2, "buy")]
    aside = rows_of(loading.quarantined_lines(spark, f"{scratch_dir}/out"))
    assert [(os.path.basename(name), number, reason) for name, number, _, reason in aside] == [("ü.csv", 2, "bad_value"), ("ü.csv", 4, "bad_value")]
    before = files_below(scratch_dir)
    load("in")
    assert files_below(scratch_dir) == before
    write("c.csv", line(8, 2))
    assert [r[0] for r in rows_of(load("in/c.csv"))] == [1, 2, 8]
