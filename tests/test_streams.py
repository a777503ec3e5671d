"""Streams restart from their checkpoint without losing or repeating rows (made-up rows)."""

import datetime as dt
import os

from adpulse.streaming import streams
from tests.builders import table

T0 = dt.datetime(2026, 3, 10, 12, 0, 0)


def land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def views(spark, rows):
    return table(spark, "ad_views", rows)


def test_views_dedup_across_batches_and_restarts(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    a = {"ad_view_id": "r1", "udid": "u1", "offer_id": "o1", "time": T0, "day": T0.date()}
    b = {"ad_view_id": "r2", "udid": None, "offer_id": "o1", "time": T0, "day": T0.date()}
    c = {"ad_view_id": "r3", "udid": "u3", "offer_id": "o2", "time": T0 + dt.timedelta(days=2),
         "day": (T0 + dt.timedelta(days=2)).date()}
    schema = views(spark, [a]).schema
    land(views(spark, [a, a, b]), src, "batch1")
    streams.run_views_dedup(spark, os.path.join(src, "*"), schema, out)
    land(views(spark, [dict(a, source="featured"), b, c]), src, "batch2")
    streams.run_views_dedup(spark, os.path.join(src, "*"), schema, out)
    streams.run_views_dedup(spark, os.path.join(src, "*"), schema, out)
    got = sorted((r.ad_view_id, r.udid) for r in streams.stored_views(spark, out, schema).collect())
    assert got == [("r1", "u1"), ("r2", None), ("r3", "u3")]


def test_views_dedup_in_any_order(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    late = T0 + dt.timedelta(days=20)
    new = {"ad_view_id": "n1", "udid": "u1", "offer_id": "o1", "time": late, "day": late.date()}
    old = {"ad_view_id": "o1", "udid": None, "offer_id": "o1", "time": None, "day": T0.date()}
    early = {"ad_view_id": "e1", "udid": "u1", "offer_id": "o1", "time": T0, "day": T0.date()}
    schema = views(spark, [new]).schema
    land(views(spark, [new, old]), src, "b1")
    streams.run_views_dedup(spark, os.path.join(src, "*"), schema, out)
    # older rows after newer ones, with repeats of both (one arriving a day later)
    land(views(spark, [early, old, dict(new, day=(late + dt.timedelta(days=1)).date())]), src, "b2")
    streams.run_views_dedup(spark, os.path.join(src, "*"), schema, out)
    got = sorted(r.ad_view_id for r in streams.stored_views(spark, out, schema).collect())
    assert got == ["e1", "n1", "o1"]


def test_offer_yield_counts_late_rows_once(spark, scratch):
    vsrc, asrc, out = (os.path.join(scratch, n) for n in ("v", "a", "out"))
    v1 = {"ad_view_id": "r1", "udid": "u1", "offer_id": "o1", "source": "offerwall", "time": T0}
    late = dict(v1, ad_view_id="r9", time=T0 - dt.timedelta(days=3, hours=6))
    act = {"ad_view_id": "r1", "udid": "u1", "offer_id": "o1", "advertiser_amount": -250, "time": T0}
    vschema = views(spark, [v1]).schema
    aschema = table(spark, "ad_actions", [act]).schema
    land(views(spark, [v1, dict(v1, source="featured")]), vsrc, "b1")
    land(table(spark, "ad_actions", [act]), asrc, "b1")
    args = (spark, os.path.join(vsrc, "*"), vschema, os.path.join(asrc, "*"), aschema, out)
    streams.run_offer_yield(*args)
    land(views(spark, [late, v1]), vsrc, "b2")
    streams.run_offer_yield(*args)
    streams.run_offer_yield(*args)
    got = sorted(tuple(r) for r in streams.offer_yield_result(spark, out).collect())
    assert got == [
        (late["time"].date(), "o1", 1, 0, 0.0),
        (T0.date(), "o1", 2, 1, 2.5),
    ]


def test_acceptance_stream_restart(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    rows = [{"etl_date": "2026-03-10", "avi": "r1", "offer_id": "o1", "accepted": "true"},
            {"etl_date": "2026-03-10", "avi": None, "offer_id": "o1", "accepted": "false"}]
    td = table(spark, "targeting_decisions", rows)
    land(td, src, "b1")
    streams.run_acceptance(spark, os.path.join(src, "*"), td.schema, out)
    land(table(spark, "targeting_decisions", [dict(rows[0], accepted="false", avi="r2")]), src, "b2")
    streams.run_acceptance(spark, os.path.join(src, "*"), td.schema, out)
    got = [tuple(r) for r in streams.acceptance_result(spark, out).collect()]
    assert got == [("2026-03-10", "o1", 1, 1, 0.5)]


def test_compacted_changelog_matches_full_log(spark, scratch):
    src = os.path.join(scratch, "src")
    # made-up decisions: one file per batch, groups changing in several batches
    batches = [
        [("2026-03-10", "r1", "o1", "true"), ("2026-03-10", "r2", "o2", "false")],
        [("2026-03-10", "r3", "o1", "false"), ("2026-03-11", None, "o1", "true")],
        [("2026-03-11", "r4", "o1", "true"), ("2026-03-10", "r5", "o2", "junk")],
        [("2026-03-10", "r6", None, "true")],
        [("2026-03-10", "r7", "o1", "true"), ("2026-03-12", "r8", "o3", "false")],
    ]
    frames = [table(spark, "targeting_decisions",
                    [dict(zip(("etl_date", "avi", "offer_id", "accepted"), r)) for r in b]) for b in batches]
    schema = frames[0].schema
    compacted, full = os.path.join(scratch, "compacted"), os.path.join(scratch, "full")
    for i, f in enumerate(frames[:3]):
        land(f, src, f"b{i}")
    run = dict(files_per_batch=1)
    streams.run_acceptance(spark, os.path.join(src, "*"), schema, compacted, compact_every=2, **run)
    for i, f in enumerate(frames[3:], start=3):
        land(f, src, f"b{i}")
    streams.run_acceptance(spark, os.path.join(src, "*"), schema, compacted, compact_every=2, **run)
    streams.run_acceptance(spark, os.path.join(src, "*"), schema, full, compact_every=None, **run)

    assert sorted(os.listdir(os.path.join(compacted, "marks"))) == ["through=1", "through=3"]
    def rows(out):
        return sorted((tuple(r) for r in streams.acceptance_result(spark, out).collect()),
                      key=lambda r: (r[0], r[1] or ""))

    got = rows(compacted)
    assert got == rows(full)
    assert got == [
        ("2026-03-10", None, 1, 0, 1.0),
        ("2026-03-10", "o1", 2, 1, 2 / 3),
        ("2026-03-10", "o2", 0, 1, 0.0),
        ("2026-03-11", "o1", 1, 0, 1.0),
        ("2026-03-12", "o3", 0, 1, 0.0),
    ]


def test_offer_yield_keeps_very_late_rows(spark, scratch):
    vsrc, asrc, out = (os.path.join(scratch, n) for n in ("v", "a", "out"))
    # made-up events: the second batch brings a view and an action 20 days older than the first
    v1 = {"ad_view_id": "r1", "udid": "u1", "offer_id": "o1", "source": "tj_games", "time": T0}
    old_time = T0 - dt.timedelta(days=20)
    act = {"ad_view_id": "r1", "udid": "u1", "offer_id": "o1", "advertiser_amount": None, "time": T0}
    old_act = dict(act, advertiser_amount=-100, time=old_time)
    vschema = views(spark, [v1]).schema
    aschema = table(spark, "ad_actions", [act]).schema
    land(views(spark, [v1]), vsrc, "b1")
    land(table(spark, "ad_actions", [act]), asrc, "b1")
    args = (spark, os.path.join(vsrc, "*"), vschema, os.path.join(asrc, "*"), aschema, out)
    streams.run_offer_yield(*args)
    land(views(spark, [dict(v1, time=old_time)]), vsrc, "b2")
    land(table(spark, "ad_actions", [old_act]), asrc, "b2")
    streams.run_offer_yield(*args)
    got = sorted(tuple(r) for r in streams.offer_yield_result(spark, out).collect())
    assert got == [
        (old_time.date(), "o1", 1, 1, 1.0),
        (T0.date(), "o1", 1, 1, 0.0),
    ]


def test_replayed_batches_count_once(spark, scratch):
    out = os.path.join(scratch, "out")
    rows = [{"etl_date": "2026-03-10", "avi": "r1", "offer_id": "o1", "accepted": "true"},
            {"etl_date": "2026-03-10", "avi": "r2", "offer_id": "o1", "accepted": "false"}]
    b0 = table(spark, "targeting_decisions", rows)
    b1 = table(spark, "targeting_decisions", rows[:1])
    write = streams.changelog_writer(out, streams.ACCEPT_KEYS, streams.acceptance_totals, compact_every=2)
    # a batch is rerun with the same id after a failure, before and after the snapshot it triggers
    for batch_id, batch in ((0, b0), (0, b0), (1, b1), (1, b1), (2, b1), (1, b1), (2, b1)):
        write(batch, batch_id)
    got = [tuple(r) for r in streams.acceptance_result(spark, out).collect()]
    assert got == [("2026-03-10", "o1", 3, 1, 0.75)]


def test_stream_without_batches_gives_no_rows(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    os.makedirs(src)
    schema = table(spark, "targeting_decisions", [{"etl_date": "2026-03-10", "accepted": "true"}]).schema
    streams.run_acceptance(spark, os.path.join(src, "*"), schema, out)
    got = streams.acceptance_result(spark, out)
    assert got.columns == ["etl_date", "offer_id", "accepted_requests", "rejected_requests", "accepted_ratio"]
    assert got.count() == 0
