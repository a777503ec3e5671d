"""Lines without values, absent days, replayed batches and repeated daily runs (all rows are made up)."""

import datetime as dt

from adpulse.jobs.daily import daily_v2_accept_job
from adpulse.sinks.text import read_delimited, write_delimited
from adpulse.sources.logs import REQUEST_FIELDS, read_request_log
from adpulse.streaming.streams import new_views_writer
from tests.builders import persona_offer, table


def test_lines_without_values_are_rows(spark, scratch):
    rows = spark.createDataFrame([(None, None), ("", None), (" ", 1), ("a", 2)], "name string, n int")
    write_delimited(rows, f"{scratch}/tab")
    found = sorted(map(tuple, read_delimited(spark, f"{scratch}/tab").collect()), key=str)
    assert found == sorted([(None, None), (None, None), (" ", 1), ("a", 2)], key=str)


def test_request_lines_of_empty_fields_and_absent_days(spark, scratch):
    lines = spark.createDataFrame([("\x01" * 19,), ("r1\x01algo",)], "value string")
    lines.write.option("compression", "gzip").text(f"{scratch}/d=2026-03-10/b=0")
    assert sorted(r["tracking_id"] or "" for r in read_request_log(spark, scratch, ["2026-03-10", "2026-03-11"]).collect()) == ["", "r1"]
    absent = read_request_log(spark, scratch, ["2026-03-11"])
    assert absent.columns == list(REQUEST_FIELDS) and absent.count() == 0


def test_a_replayed_batch_in_another_order_stores_one_copy(spark, scratch):
    copies = [{"ad_view_id": "v", "udid": "d", "offer_id": "o", "day": dt.date(2026, 3, day)} for day in (11, 10)]
    for order in (copies, copies[::-1]):
        batch = table(spark, "ad_views", order).coalesce(1)
        new_views_writer(f"{scratch}/views", batch.schema)(batch, 0)
    assert [r["day"] for r in spark.read.parquet(f"{scratch}/views").collect()] == [dt.date(2026, 3, 10)]


def test_daily_runs_replace_their_day_only(spark, scratch):
    def run(offers, day):
        table(spark, "offers", [persona_offer(o) for o in offers]).write.mode("overwrite").parquet(f"{scratch}/offers.parquet")
        daily_v2_accept_job(spark, scratch, day=day, out=f"{scratch}/out")
        stored = spark.read.parquet(f"{scratch}/out/v2_accept_by_offer")
        return sorted((str(r["day"]), r["offer_id"]) for r in stored.select("day", "offer_id").collect())

    decisions = [{"etl_date": f"2026-03-{day}", "avi": f"r{day}", "udid": "d", "offer_id": o, "accepted": "true", "publisher_app_id": "a",
                  "offer_persona": "[34]"} for day in (10, 11) for o in ("o1", "o2")]
    table(spark, "targeting_decisions", decisions).write.parquet(f"{scratch}/targeting_decisions.parquet")
    assert run(["o1"], "2026-03-10") == [("2026-03-10", "o1")]
    assert run(["o1"], "2026-03-11") == [("2026-03-10", "o1"), ("2026-03-11", "o1")]
    assert run(["o2"], "2026-03-10") == [("2026-03-10", "o2"), ("2026-03-11", "o1")]
    assert run(["none"], "2026-03-10") == [("2026-03-11", "o1")]
