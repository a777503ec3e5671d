"""Text export with schema, positional log readers and day replacement (made-up rows)."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from adpulse.jobs import loading
from adpulse.sinks.partitions import partition_counts, replace_partition
from adpulse.sinks.text import read_delimited, to_lines, write_delimited
from adpulse.sources.logs import (
    CTRL_A,
    DECISION_RAW_FIELDS,
    read_decision_log,
    read_offer_snapshot,
    read_request_log,
    split_decisions,
)


def test_line_keeps_blanks_and_quotes(spark):
    df = spark.createDataFrame([(" a ", None, 'x"y')], "a string, b string, c string")
    assert to_lines(df, ",").first()[0] == ' a ,,x"y'


def test_round_trip_with_stored_schema(spark, scratch):
    df = spark.createDataFrame(
        [("a", 1, None), ("", 2, 0.5), (None, None, 1.25)], "s string, n bigint, x double"
    )
    path = os.path.join(scratch, "out")
    write_delimited(df, path)
    back = read_delimited(spark, path)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [("a", 1, None), (None, 2, 0.5), (None, None, 1.25)], key=str
    )


def test_delimiter_in_a_value_fails_the_write(spark, scratch):
    df = spark.createDataFrame([("a\tb",)], "s string")
    with pytest.raises(Exception):
        write_delimited(df, os.path.join(scratch, "bad"))
    df2 = spark.createDataFrame([("a\nb",)], "s string")
    with pytest.raises(Exception):
        write_delimited(df2, os.path.join(scratch, "bad2"))


def test_offer_snapshot_line(spark, scratch):
    p = os.path.join(scratch, "offers.txt")
    with open(p, "w") as f:
        f.write('o1$$$$"[""34""]"\n')
        f.write("o2$f$[]$$[]\n")
    rows = {r.offer_id: r for r in read_offer_snapshot(spark, p).collect()}
    assert (rows["o1"].gender, rows["o1"].age, rows["o1"].income) == (None, None, None)
    assert rows["o1"].personas == '"[""34""]"'
    assert rows["o1"].persona_ids == ["34"] and rows["o1"].persona_only
    assert rows["o2"].persona_ids == [] and not rows["o2"].persona_only


def _write_gz(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as f:
        f.write("".join(line + "\n" for line in lines))


def test_request_log_reads_only_chosen_days(spark, scratch):
    root = os.path.join(scratch, "requests")
    row = ["t1", "", "7", "u1"] + [""] * 16
    _write_gz(os.path.join(root, "d=2026-03-10", "b=7", "part.gz"), [CTRL_A.join(row)])
    _write_gz(os.path.join(root, "d=2026-03-11", "b=7", "part.gz"), [CTRL_A.join(["t2"] + row[1:])])
    got = read_request_log(spark, root, ["2026-03-10", "2026-03-12"]).collect()
    assert [(r.tracking_id, r.algoid, r.control_test, r.day) for r in got] == [("t1", None, "7", "2026-03-10")]
    assert read_request_log(spark, root).count() == 2


def test_loader_returns_the_stored_table(spark, scratch):
    root, out = os.path.join(scratch, "requests"), os.path.join(scratch, "columnar")
    row = ["t1", "", "7", "u1"] + [""] * 16
    _write_gz(os.path.join(root, "d=2026-03-10", "b=7", "part.gz"), [CTRL_A.join(row), CTRL_A.join(row)])
    _write_gz(os.path.join(root, "d=2026-03-11", "b=7", "part.gz"), [CTRL_A.join(["t2"] + row[1:])])
    parsed = read_request_log(spark, root)
    got = loading.load_request_log(spark, root, columnar_out=out)
    assert got.dtypes == parsed.dtypes
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, parsed.collect()))
    assert sorted(n for n in os.listdir(out) if n.startswith("day=")) == ["day=2026-03-10", "day=2026-03-11"]


def test_both_decision_layouts_and_cut_lines(spark, scratch):
    values = [f"v{i}" for i in range(len(DECISION_RAW_FIELDS))]
    raw_root, wh_root = os.path.join(scratch, "raw"), os.path.join(scratch, "wh")
    _write_gz(os.path.join(raw_root, "etl_date=2026-03-10", "p.gz"), [CTRL_A.join(values), CTRL_A.join(values[:5])])
    _write_gz(os.path.join(wh_root, "etl_date=2026-03-10", "p.gz"), [CTRL_A.join(["2026-03-10"] + values)])
    raw = read_decision_log(spark, raw_root, "raw")
    wh = read_decision_log(spark, wh_root, "warehouse")
    valid_raw, bad_raw = split_decisions(raw)
    assert [tuple(r) for r in valid_raw.collect()] == [tuple(r) for r in wh.collect()]
    assert bad_raw.count() == 1 and bad_raw.first().offer_id == "v4"


def test_replace_one_day(spark, scratch):
    root = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1, "2026-03-10"), (2, "2026-03-10"), (3, "2026-03-11")], "x int, day string")
    df = df.withColumn("day", F.to_date("day"))
    df.write.partitionBy("day").parquet(root)
    import datetime as dt

    d = dt.date(2026, 3, 10)
    for _ in range(2):
        replace_partition(df.where("x = 1"), root, "day", d)
    counts = {r.day: r.rows for r in partition_counts(spark, root, "day", df.schema).collect()}
    assert counts == {d: 1, dt.date(2026, 3, 11): 1}
    replace_partition(df.where("x = 0"), root, "day", d)
    counts = {r.day: r.rows for r in partition_counts(spark, root, "day", df.schema).collect()}
    assert counts == {dt.date(2026, 3, 11): 1}
