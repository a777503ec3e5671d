"""Devices and offers: hot keys, ties and nulls against plain Python (all rows are made up)."""

import datetime as dt
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from adpulse.plans import audience_reports as aud
from tests.builders import TIME, table


def test_last_view_with_ties_nulls_and_one_hot_pair(spark):
    rng = random.Random(4)
    moment = lambda: rng.choice([None, *(TIME + dt.timedelta(minutes=rng.randrange(9000), microseconds=rng.choice([0, 1])) for _ in range(9))])
    pair = lambda: ("hot", "o1") if rng.random() < 0.5 else (rng.choice(["a", "b", None]), rng.choice(["o1", "o2", None]))
    views = [(*pair(), moment(), rng.choice(["r1", "r2", None]), rng.choice(["offerwall", None])) for _ in range(600)]
    views += views[:50]
    actions = [(*pair(), moment(), i) for i in range(300)] + [("hot", "o1", t, 1000) for _, _, t, *_ in views[:40]]
    got = aud.last_view_attribution(
        table(spark, "ad_actions", [dict(udid=u, offer_id=o, time=t, advertiser_amount=n) for u, o, t, n in actions]),
        table(spark, "ad_views", [dict(udid=u, offer_id=o, time=t, ad_view_id=r, source=s) for u, o, t, r, s in views]))
    want = []
    for udid, offer, time, n in actions:
        seen = [v for v in views if None not in (udid, offer, time, v[2]) and v[:2] == (udid, offer) and v[2] <= time]
        best = min(seen, key=lambda v: (time - v[2], v[3] is None, v[3] or "", v[4] is None, v[4] or ""), default=None)
        want.append((None, udid, offer, n, time, *((best[3], best[4], best[2], (time - best[2]).total_seconds()) if best else (None,) * 4)))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


@pytest.mark.parametrize("block", [100, 3])
def test_affinity_with_a_device_that_has_every_offer(spark, monkeypatch, block):
    monkeypatch.setattr(aud, "OFFERS_A_BLOCK", block)
    offers = [f"o{i:02}" for i in range(40)]
    rng = random.Random(1)
    rows = [("all", o) for o in offers] + [(f"d{i}", o) for i in range(30) for o in rng.sample(offers, i % 5)] + [(None, "o01"), ("d1", None)]
    got = aud.offer_affinity(table(spark, "ad_actions", [dict(udid=u, offer_id=o) for u, o in rows * 2])).collect()
    sets = defaultdict(set)
    for udid, offer in rows:
        if udid and offer:
            sets[offer].add(udid)
    devices = len(set().union(*sets.values()))
    want = {(a, b): (len(sets[a]), len(sets[b]), n, n * devices / (len(sets[a]) * len(sets[b]))) for a, b in combinations(offers, 2) if (n := len(sets[a] & sets[b]))}
    assert len(got) == len(want) == 780
    for r in got:
        assert tuple(r)[2:] == pytest.approx(want[r["offer_a"], r["offer_b"]])


def test_reach_counts_each_device_once_without_grouping_pairs(spark, capsys):
    rng = random.Random(5)
    some = lambda: rng.choice([None, "[]", *(str(rng.sample(range(12), k)) for k in (1, 2, 3, 5))])
    offers = [(f"o{i % 25}", some()) for i in range(30)]
    decisions = [(rng.choice([None, *(f"d{i}" for i in range(40))]), some()) for _ in range(90)]
    views = [(rng.choice([None, *(f"d{i}" for i in range(45))]), f"o{rng.randrange(27)}") for _ in range(500)]
    got = aud.offer_audience_reach(
        table(spark, "offers", [dict(offer_id=o, personas=p) for o, p in offers]),
        table(spark, "targeting_decisions", [dict(udid=u, device_persona=p) for u, p in decisions]),
        table(spark, "ad_views", [dict(udid=u, offer_id=o) for u, o in views]))
    of_offer, of_device = defaultdict(set), defaultdict(set)
    for sets, rows in ((of_offer, offers), (of_device, decisions)):
        for key, text in rows:
            sets[key].update(re.findall("[0-9]+", text or ""))
    of_device.pop(None, None)
    want = {}
    for offer, personas in of_offer.items():
        audience = {u for u, own in of_device.items() if own & personas}
        shown = {u for u in audience if (u, offer) in views}
        if personas:
            want[offer] = (len(audience), len(audience) / len(of_device), len(shown), len(shown) / len(audience) if audience else None)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    got.explain(True)
    groupings = re.findall(r"Aggregate \[([^]]*)\]", capsys.readouterr().out)
    assert groupings and not any("offer_id" in keys and re.search(r"\bpersonas", keys) for keys in groupings)


def test_empty_tables(spark):
    empty = lambda name: table(spark, name, [])
    assert aud.offer_affinity(empty("ad_actions")).count() == 0
    assert aud.last_view_attribution(empty("ad_actions"), empty("ad_views")).count() == 0
    offers = table(spark, "offers", [dict(offer_id="a", personas='"[""3""]"'), dict(offer_id="b", personas="[]")])
    assert list(map(tuple, aud.offer_audience_reach(offers, empty("targeting_decisions"), empty("ad_views")).collect())) == [("a", 0, None, 0, None)]
