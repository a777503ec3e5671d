"""Reports read day after day, on simulated experiments and id bugs (all rows are made up)."""

import datetime as dt
import random

import pytest

from adpulse.jobs.offer_yield_refresh import refresh_offer_yield
from adpulse.plans.monitoring_reports import id_length_shift, sequential_evidence
from tests.builders import DAY, table


def least_p_values(spark, lift, experiments=300, days=25):
    """The least p-value that a daily reader of each simulated experiment sees; 40 % of the buckets are in the test arm."""
    rng = random.Random(9)
    chance = 0.4 * lift / (0.4 * lift + 0.6)
    rows = []
    for e in range(experiments):
        for d in range(days):
            test = sum(rng.random() < chance for _ in range(20))
            rows.append((f"e{e}", DAY + dt.timedelta(days=d), test, 20 - test, 0.4))
    daily = spark.createDataFrame(rows, "user_type string, day date, test long, control long, share double")
    return [r[0] for r in sequential_evidence(daily).groupBy("user_type").agg({"p_value": "min"}).select("min(p_value)").collect()]


def test_equal_arms_seldom_alarm_and_a_lift_is_found(spark):
    equal = least_p_values(spark, lift=1)
    assert sum(p <= 0.05 for p in equal) <= 0.05 * len(equal)
    lifted = least_p_values(spark, lift=1.8)
    assert sum(p <= 0.05 for p in lifted) >= 0.95 * len(lifted)


def test_planted_length_change_is_found_and_steady_apps_are_quiet(spark):
    rng = random.Random(3)
    shift = DAY + dt.timedelta(days=9)
    rows = []
    for app in ("broken", "steady", "other"):
        for i in range(600):
            day = DAY + dt.timedelta(days=rng.randrange(20))
            length = 8 if app == "broken" and day >= shift else rng.choice([20, 21, 36])
            rows.append(dict(publisher_app_id=app, udid=f"d{i}", day=day, publisher_user_id="é" * length))
    rows += [dict(publisher_app_id="one-day", udid="d", day=DAY), dict(publisher_app_id=None, udid="d"), dict(publisher_app_id="steady", udid=None)]
    got = {r["app_id"]: r for r in id_length_shift(table(spark, "ad_actions", rows * 2)).collect()}
    assert set(got) == {"broken", "steady", "other"}
    assert got["broken"]["shift_day"] == shift and got["broken"]["alarm"]
    assert not got["steady"]["alarm"] and not got["other"]["alarm"]


def test_only_changed_days_are_computed_again(spark, scratch):
    late = DAY + dt.timedelta(days=2)
    at = lambda day, hour=9: dt.datetime.combine(day, dt.time(hour))
    views = [dict(offer_id=o, time=at(DAY + dt.timedelta(days=d))) for o in ("a", None) for d in range(2)] + [dict(offer_id="a", time=None)]
    actions = [dict(offer_id="a", time=at(DAY), advertiser_amount=-100)]
    run = lambda v, a, out: {
        (r["event_day"], r["offer_id"]): tuple(r)[2:] for r in refresh_offer_yield(spark, table(spark, "ad_views", v), table(spark, "ad_actions", a), f"{scratch}/{out}").collect()}
    first = run(views, actions, "report")
    assert len(first) == 5 and all(r[3] for r in first.values())
    assert not any(r[3] for r in run(views, actions, "report").values())
    actions.append(dict(offer_id="b", time=at(DAY, 23), advertiser_amount=None, day=late))
    second = run(views, actions, "report")
    assert {day for (day, _), r in second.items() if r[3]} == {DAY}
    whole = run(views, actions, "fresh")
    assert {k: r[:3] for k, r in second.items()} == {k: r[:3] for k, r in whole.items()}
    # A day whose rows were all withdrawn leaves the report.
    third = run([v for v in views if v["time"] != at(DAY + dt.timedelta(days=1))], actions, "report")
    assert set(third) == {k for k in second if k[0] != DAY + dt.timedelta(days=1)} and not any(r[3] for r in third.values())
