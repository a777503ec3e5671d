"""Jobs that replace what they stored before (all rows are made up)."""

import datetime as dt
import statistics
import uuid

import pytest

from adpulse.jobs import stored_reports as jobs
from adpulse.plans.device_readout import crossovers, device_arms, device_readout
from adpulse.sources.tables import table_path
from tests.builders import DAY, SCHEMAS, table


def store(spark, root, **tables):
    for name in SCHEMAS:
        table(spark, name, tables.get(name, [])).write.mode("overwrite").parquet(table_path(root, name))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_request_history_replaces_rows_without_a_day(spark, scratch):
    line = dict(tracking_id="r1", udid="d", call_time="2", day="2026-03-10")
    store(spark, scratch, ad_requests=[line, line, {**line, "call_time": "1", "day": None}, dict(tracking_id="r2", day="")],
          ad_actions=[dict(ad_view_id="r3", advertiser_amount=-250), dict(ad_view_id=None)], targeting_decisions=[dict(avi="r1", accepted="true"), dict(avi="r1", accepted="TRUE")])
    out = f"{scratch}/out"
    first = rows(jobs.request_history_job(spark, scratch, out))
    assert first == [
        ("r1", "d", None, None, None, 2, 0, 2, 1, 0, 0, 0.0), ("r2", None, None, None, "", 1, 0, 0, 0, 0, 0, 0.0), ("r3", None, None, None, None, 0, 0, 0, 0, 0, 1, 2.5)]
    assert rows(jobs.request_history_job(spark, scratch, out)) == first
    store(spark, scratch, ad_requests=[line])
    assert [r[0] for r in rows(jobs.request_history_job(spark, scratch, out))] == ["r1"]


def test_statement_replaces_one_month_and_quarantines_unknown_apps(spark, scratch):
    april = dt.date(2026, 4, 1)
    action = lambda app, amount, day=DAY, **more: dict(publisher_app_id=app, advertiser_amount=amount, day=day, **more)
    store(spark, scratch, app_partners=[dict(app_id="a", partner_id="p"), dict(app_id="b", partner_id="p"), dict(app_id="c")],
          ad_actions=[action("a", -100), action("a", -100), action("a", 30), action("b", -5), action("c", None), action("x", -9), action(None, -9), action("a", -7, april)])
    out = f"{scratch}/out"
    march = rows(jobs.partner_statement_job(spark, scratch, "2026-03", out))
    assert march == sorted([
        ("app", "p", "a", None, 2, 1.0, 0.3, 0.7), ("app", "p", "b", None, 1, 0.05, 0.0, 0.05), ("app", None, "c", None, 1, 0.0, 0.0, 0.0),
        ("partner", "p", None, None, 3, 1.05, 0.3, 0.75), ("partner", None, None, None, 1, 0.0, 0.0, 0.0), ("all", None, None, None, 4, 1.05, 0.3, 0.75)], key=repr)
    assert rows(jobs.partner_statement_job(spark, scratch, "2026-04", out))[0][4:6] == (1, 0.07)
    assert jobs.partner_statement_job(spark, scratch, "2026-05", out).count() == 0
    assert rows(jobs.partner_statement_job(spark, scratch, "2026-03", out)) == march
    stored = spark.read.parquet(f"{out}/statement")
    assert stored.where("month = '2026-04'").count() == 3
    assert spark.read.parquet(f"{out}/quarantine/month=2026-03").count() == 2


def test_readout_equals_the_direct_formula(spark):
    lookup = table(spark, "arm_lookup", [dict(opt_soa_type="l", control_test=str(b), user_type="new_user", control_type="test" if b < 2 else "control") for b in range(4)])
    lines = [dict(udid=f"d{i}", exp_label="l", control_test=str(i % 4)) for i in range(20)]
    # d0 changes its arm, d1 only its bucket; a null device and an unknown label count nowhere.
    lines += [dict(udid="d0", exp_label="l", control_test="3"), dict(udid="d1", exp_label="l", control_test="0"), dict(exp_label="l", control_test="1"), dict(udid="z", exp_label="?", control_test="1")]
    amounts = {f"d{i}": [-10 * i, None, 5][:i % 4] for i in range(20)}
    arms = device_arms(table(spark, "ad_requests", lines * 2), lookup)
    assert [(r["udid"], len(r["arms"])) for r in crossovers(arms).collect()] == [("d0", 2)]
    got = {r["metric"]: r for r in device_readout(arms, table(spark, "ad_actions", [dict(udid=d, advertiser_amount=a) for d, x in amounts.items() for a in x])).collect()}
    for metric, value in (("conversions", len), ("spend", lambda x: -sum(a or 0 for a in x) / 100)):
        test, control = ([value(amounts[f"d{i}"]) for i in range(1, 20) if (i % 4 < 2) == arm] for arm in (True, False))
        error = (statistics.variance(test) / len(test) + statistics.variance(control) / len(control)) ** 0.5
        difference = statistics.mean(test) - statistics.mean(control)
        want = (len(control), len(test), statistics.mean(control), statistics.mean(test), difference, error, difference - 1.96 * error, difference + 1.96 * error)
        assert tuple(got[metric])[2:] == pytest.approx(want)


def test_incident_reads_any_schema_release_and_period(spark, scratch):
    view = dict(app_id="a", library_version="9.1")
    store(spark, scratch, app_partners=[dict(app_id="a", app_platform="ios"), dict(app_id="b", app_platform="iOS")],
          ad_views=[{**view, "udid": "d1"}, {**view, "udid": "d1", "library_version": "8"}, {**view, "udid": "d2", "library_version": None}, {**view, "app_id": "b", "udid": "d1"}],
          ad_actions=[dict(publisher_app_id="a", udid="d1", publisher_user_id=u) for u in ("x", "x", None, "y")])
    schema = f"logs_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{scratch}/schema'")
    for name in ("ad_views", "ad_actions", "app_partners"):
        spark.catalog.createTable(f"{schema}.{name}", table_path(scratch, name), source="parquet")
    assert rows(jobs.sdk_incident_job(spark, schema, "9.1", "ios", "2026-03-10", "2026-03-10")) == [("a", None, None, None, 1, 1, 4, 0, 0.5, None)]
    assert jobs.sdk_incident_job(spark, schema, "9.1", "ios", "2026-03-11", "2026-03-12").count() == 0
