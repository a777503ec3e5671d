"""Graph, sketch, bootstrap and model jobs checked against brute force or held-out data."""

import math
import os

import duckdb
import pytest

from adpulse.models import propensity
from adpulse.operators.identity import identity_clusters
from adpulse.plans import bootstrap, currency_reports as cur
from adpulse.sources.tables import read_table, table_path
from tests.builders import table


def brute_clusters(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for u, p in pairs:
        if u is None:
            continue
        parent.setdefault(u, u)
        p = None if p is None else p.strip(" ")
        if not p:
            continue
        if p in first:
            a, b = find(u), find(first[p])
            if a != b:
                parent[max(a, b, key=str.encode)] = min(a, b, key=str.encode)
        else:
            first[p] = u
    comps = {}
    for u in parent:
        comps.setdefault(find(u), []).append(u)
    return {u: (min(m, key=str.encode), len(m)) for m in comps.values() for u in m}


def test_chain_and_hub_clusters(spark):
    # made-up devices: a chain d1-d2-d3-d4 through ids, a hub id shared by h*, a device z with
    # many ids, a loner, blank ids
    pairs = [("d1", "a"), ("d2", "a"), ("d2", "b"), ("d3", "b"), ("d3", " c"), ("d4", "c "),
             ("h1", "0"), ("h2", "0"), ("h3", "0"), ("x", None), ("y", "  "), (None, "a"), ("y", ""),
             ("z", "p"), ("z", "q"), ("z", "r"), ("w", "r"), ("z", "p")]
    actions = table(spark, "ad_actions", [{"udid": u, "publisher_user_id": p} for u, p in pairs])
    want = brute_clusters(pairs)
    for hot in (100, 2):
        got = {r.udid: (r.cluster_id, r.cluster_size) for r in identity_clusters(actions, hot_degree=hot).collect()}
        assert got == want


@pytest.mark.parametrize("data_set", ["sf0.01"])
def test_clusters_on_tables(spark, data_dir, data_set):
    root = os.path.join(data_dir, data_set)
    pairs = duckdb.sql(f"select udid, publisher_user_id from read_parquet('{table_path(root, 'ad_actions')}')").fetchall()
    got = {r.udid: (r.cluster_id, r.cluster_size) for r in identity_clusters(read_table(spark, root, "ad_actions")).collect()}
    assert got == brute_clusters(pairs)


def test_approx_distinct_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = dict(
        ((d, a), n) for d, a, n in duckdb.sql(
            f"select day, app_id, count(distinct udid) from read_parquet('{table_path(root, 'ad_views')}') group by 1, 2"
        ).fetchall()
    )
    got = cur.approx_users_by_app_day(read_table(spark, root, "ad_views")).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r.day, r.app_id)]
        assert abs(r.users_estimate - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    lengths = {}
    for app, uid in duckdb.sql(
        f"select publisher_app_id, publisher_user_id from read_parquet('{table_path(root, 'ad_actions')}') "
        "where publisher_user_id is not null"
    ).fetchall():
        lengths.setdefault(app, []).append(len(uid))
    for r in cur.approx_id_length_quantiles(read_table(spark, root, "ad_actions")).collect():
        xs = sorted(lengths[r.publisher_app_id])
        n = len(xs)
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_bootstrap_interval_brackets_the_rate(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = bootstrap.offer_cvr_bootstrap(spark, root).collect()
    assert rows
    inside = [r for r in rows if r.impressions and r.cvr_low is not None and r.cvr_low <= r.cvr <= r.cvr_high]
    assert len(inside) >= 0.9 * len([r for r in rows if r.impressions])
    again = {r.offer_id: (r.cvr_low, r.cvr_high) for r in bootstrap.offer_cvr_bootstrap(spark, root).collect()}
    assert again == {r.offer_id: (r.cvr_low, r.cvr_high) for r in rows}


def test_acceptance_model_beats_chance_on_held_out_rows(spark, data_dir):
    m = {r.split: r for r in propensity.acceptance_model(spark, os.path.join(data_dir, "sf0.01")).collect()}
    assert m["held_out"].rows > 0 and m["train"].rows > m["held_out"].rows
    assert m["held_out"].auc > 0.8


def test_stored_conversion_model_predicts(spark, data_dir):
    from pyspark.ml import PipelineModel

    root = os.path.join(data_dir, "sf0.01")
    m = {r.split: r for r in propensity.conversion_propensity_model(spark, root).collect()}
    rows = propensity.conversion_features(read_table(spark, root, "ad_views"), read_table(spark, root, "ad_actions")).where("held_out")
    predicted = PipelineModel.load(m["held_out"].model_path).transform(rows)
    assert predicted.where("(prediction = 1) = (label = 1)").count() == round(m["held_out"].accuracy * m["held_out"].rows)
    assert m["held_out"].auc > 0.5


def test_lift_without_variance_is_null(spark):
    from adpulse.plans.experiment_reports import arm_lift_test

    arms = spark.createDataFrame([("new", "test", 10, 15), ("new", "control", 10, 12), ("old", "test", 10, 0), ("old", "control", 10, 0)],
                                 "user_type string, control_type string, impressions long, conversions long")
    assert {(r.z, r.p_value) for r in arm_lift_test(arms).collect()} == {(None, None)}


def test_lift_test_matches_direct_formula(spark, data_dir):
    from adpulse.jobs import reports

    root = os.path.join(data_dir, "sf0.01")
    arms = reports.arm_yield(spark, root).collect()
    by_type = {}
    for r in arms:
        d = by_type.setdefault(r.user_type, {"test": [0, 0], "control": [0, 0]})
        if r.control_type in d:
            d[r.control_type][0] += r.impressions
            d[r.control_type][1] += r.conversions
    got = {r.user_type: r for r in reports.arm_lift_test(spark, root).collect()}
    assert got
    for ut, d in by_type.items():
        (n1, x1), (n0, x0) = d["test"], d["control"]
        if not (n1 and n0):
            continue
        p1, p0, p = x1 / n1, x0 / n0, (x0 + x1) / (n0 + n1)
        z = (p1 - p0) / math.sqrt(p * (1 - p) * (1 / n0 + 1 / n1))
        r = got[ut]
        assert math.isclose(r.z, z, rel_tol=1e-9)
        assert math.isclose(r.p_value, math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-9)
        assert math.isclose(r.lift, p1 / p0 - 1, rel_tol=1e-9)


def test_long_chain_converges(spark):
    # made-up devices linked in one long chain d000 - d001 - ... - d199 through shared ids
    n = 200
    pairs = [(f"d{i:03d}", f"p{i}") for i in range(n)] + [(f"d{i + 1:03d}", f"p{i}") for i in range(n - 1)]
    actions = table(spark, "ad_actions", [{"udid": u, "publisher_user_id": p} for u, p in reversed(pairs)])
    got = {r.udid: (r.cluster_id, r.cluster_size) for r in identity_clusters(actions).collect()}
    assert got == {f"d{i:03d}": ("d000", n) for i in range(n)}
