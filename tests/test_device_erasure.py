"""Erasing devices from stored logs (all rows and device ids are made up)."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest

from adpulse.jobs import device_erasure
from adpulse.jobs.device_erasure import DEVICE_LOGS, erase_devices
from adpulse.sinks.partitions import day_folders, store_by_day
from tests.builders import DAY, table

NEXT = DAY + dt.timedelta(days=1)
ROWS = {
    "ad_views": [dict(udid="d1"), dict(udid="d2"), dict(udid="d2"), dict(udid=None), dict(udid="d2", day=NEXT), dict(udid="D1", day=NEXT), dict(udid="d1", day=None)],
    # Days that are no dates share a folder; the first day loses all its rows.
    "ad_requests": [dict(udid="d1", day="2026-03-10"), dict(udid="d1", day=""), dict(udid="d3", day=None), dict(udid="d2", day="soon"), dict(udid="d1 ", day="2026-03-11")],
    "device_ratings": [dict(udid="d2", date="2026-03-10")],
}
REPORT = {"ad_views": (7, 2, 1, 2), "ad_requests": (5, 3, 2, 3), "device_ratings": (1, 0, 0, 0)}


@pytest.fixture
def logs(spark, scratch):
    for log, day in DEVICE_LOGS.items():
        store_by_day(table(spark, log, ROWS.get(log, [])), day, f"{scratch}/logs/{log}")
    return f"{scratch}/logs"


def devices(spark, *udids):
    return spark.createDataFrame([(u,) for u in udids], "udid string")


def report(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def left(spark, logs):
    return {log: Counter(row["udid"] for row in day_folders(spark, f"{logs}/{log}").collect()) for log in ROWS}


def files(logs, log, folder):
    return {(f.name, f.stat().st_mtime_ns) for f in Path(logs, log, f"folder_day={folder}").glob("*.parquet")}


KEPT = {"ad_views": Counter({"d2": 3, "D1": 1, None: 1}), "ad_requests": Counter({"d2": 1, "d1 ": 1}), "device_ratings": Counter({"d2": 1})}


def test_only_days_with_listed_devices_change(spark, logs, scratch):
    before = {day: files(logs, "ad_views", day) for day in ("2026-03-10", "2026-03-11")}
    listed = devices(spark, "d3", "d1", None, "d1", "unseen")
    first = report(erase_devices(spark, logs, listed, f"{scratch}/request"))
    assert first == {log: REPORT.get(log, (0, 0, 0, 0)) for log in DEVICE_LOGS}
    assert left(spark, logs) == KEPT
    assert files(logs, "ad_views", "2026-03-11") == before["2026-03-11"] != set()
    assert files(logs, "ad_views", "2026-03-10") != before["2026-03-10"]
    # Rows that arrive after the request was finished stay when it is called again.
    table(spark, "ad_views", [dict(udid="d4")]).drop("day").write.mode("append").parquet(f"{logs}/ad_views/folder_day=2026-03-10")
    assert report(erase_devices(spark, logs, listed, f"{scratch}/request")) == first
    assert left(spark, logs)["ad_views"]["d4"] == 1


@pytest.mark.parametrize("step", ["plan", "replace", "day lost"])
def test_a_stopped_run_is_completed(spark, logs, scratch, monkeypatch, step):
    class Stopped(Exception):
        pass

    def stop(*args):
        raise Stopped

    listed = devices(spark, "d1", "d3")
    with monkeypatch.context() as patched:
        patched.setattr(device_erasure, {"plan": "changed_days"}.get(step, "replace_partition"), stop)
        with pytest.raises(Stopped):
            erase_devices(spark, logs, listed, f"{scratch}/request")
    if step == "day lost":
        # As if the run had stopped after removing a day's old files and before moving the new ones there.
        for file in Path(logs, "ad_views", "folder_day=2026-03-10").glob("*.parquet"):
            file.unlink()
    assert report(erase_devices(spark, logs, listed, f"{scratch}/request"))["ad_requests"] == REPORT["ad_requests"]
    assert left(spark, logs) == KEPT


def test_no_listed_device_changes_nothing(spark, logs, scratch):
    got = report(erase_devices(spark, logs, devices(spark), f"{scratch}/request"))
    assert got["ad_views"] == (7, 0, 0, 0) and len(got) == len(DEVICE_LOGS)
    assert sum(left(spark, logs)["ad_views"].values()) == 7
