"""Merchants listed twice and the gap between risk classes, against plain versions of their rules."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from riskloom import jobs
from riskloom.plans.merchant_groups import duplicate_merchants
from riskloom.plans.risk_gap import MEASURES, risk_class_gap_intervals

_RAW = "merchant_id long, merchant_name string, category string, state string, risk_category string"


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_groups(rows) -> dict:
    """Smallest id, size and number of risk classes of each merchant's group."""
    clean = lambda x: "".join(c for c in (x or "").lower() if c.isalpha() or c.isdecimal())
    named = {(r[0], clean(r[1]), clean(r[3])) for r in rows}
    named = sorted(x for x in named if x[1] and x[2])
    group = {r[0]: {r[0]} for r in rows}
    for k, (a, name, state) in enumerate(named):
        for b, other, place in named[:k]:
            most = max(len(name), len(other)) // 10
            if state == place and group[a] is not group[b] and abs(len(name) - len(other)) <= most and distance(name, other) <= most:
                group[a] |= group[b]
                for c in group[a]:
                    group[c] = group[a]
    risks = defaultdict(set)
    for r in rows:
        risk = (r[4] or "").strip(" ").upper()
        risks[r[0]].add(risk if risk in ("HIGH", "LOW") else "MEDIUM")
    return {a: (min(g), len(g), len(set().union(*(risks[b] for b in g)))) for a, g in group.items() if len(g) > 1}


def found_groups(df) -> dict:
    rows = df.collect()
    assert len({r.merchant_id for r in rows}) == len(rows)
    return {r.merchant_id: tuple(r[1:]) for r in rows}


def test_misspelt_names_meet(spark):
    # Made-up names of all lengths, each with copies that are changed in about as many places as still count.
    rng, rows = random.Random(5), []
    for k in range(120):
        name = "".join(rng.choices("abcd é1", k=rng.choice([1, 9, 10, 19, 20, 21, 35, 60, 130])))
        for c in range(3):
            new = list(name)
            for _ in range(rng.randint(0, len(name) // 10 + 1)):
                at = rng.randrange(len(new) + 1)
                new[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "Y"])
            rows.append((1000 - 3 * k - c, "".join(new), None, rng.choice(["Lagos", " LAGOS", "lagos-"]), rng.choice(["High", "low ", None])))
    rows += [(2000, None, None, "Lagos", "High"), (2001, "", None, "Lagos", "High"), (2002, "abcd", None, None, "High"), (2003, "--", None, "Lagos", None)]
    rows += [rows[0], (rows[0][0], rows[50][1], None, "Lagos", "High")]
    found = found_groups(duplicate_merchants(spark.createDataFrame(rows, _RAW)))
    assert found == plain_groups(rows) and len(found) > 50
    assert duplicate_merchants(spark.createDataFrame([], _RAW)).count() == 0


def test_merchants_of_the_sample(spark, odd):
    raw = spark.read.parquet(f"{odd}/raw_merchants.parquet").select(*(c.split()[0] for c in _RAW.split(", ")))
    assert found_groups(jobs.duplicate_merchants(spark, odd)) == plain_groups([tuple(r) for r in raw.collect()])


def test_gap_interval_is_that_of_redrawn_merchants(spark, monkeypatch):
    monkeypatch.setattr("riskloom.plans.risk_gap.CHUNK_MERCHANTS", 40)  # several chunks in a small test
    rng = np.random.default_rng(6)
    high, low = rng.random((70, 3)) ** 2, rng.random((110, 3)) ** 3
    rows = [(k, "High" if k < 70 else "Low", *map(float, x)) for k, x in enumerate(np.vstack([high, low]))]
    schema = "merchant_id long, risk_bucket string, " + ", ".join(f"{m} double" for m in MEASURES)
    df = spark.createDataFrame(rows, schema)
    found = {r.measure: r for r in risk_class_gap_intervals(df, seed=3).collect()}
    assert found.keys() == set(MEASURES)
    for k, m in enumerate(MEASURES):
        gaps = np.sort([rng.choice(high[:, k], 70).mean() - rng.choice(low[:, k], 110).mean() for _ in range(20_000)])
        r = found[m]
        assert (r.high_merchants, r.low_merchants) == (70, 110)
        assert r.high_mean == pytest.approx(high[:, k].mean()) and r.gap == pytest.approx(high[:, k].mean() - low[:, k].mean())
        assert 0.015 < np.searchsorted(gaps, r.gap_low) / 20_000 < 0.035
        assert 0.965 < np.searchsorted(gaps, r.gap_high) / 20_000 < 0.985
    assert {r.measure: r for r in risk_class_gap_intervals(df.repartition(5), seed=3).collect()} == found
    only = risk_class_gap_intervals(df.where("risk_bucket = 'Low'")).collect()
    assert len(only) == 3 and all(r.high_mean is r.gap is r.gap_low is r.gap_high is None and r.low_merchants == 110 for r in only)
    assert [r.low_merchants for r in risk_class_gap_intervals(df.limit(0)).collect()] == [0] * 3


def test_classes_of_the_sample(spark, odd):
    found = jobs.risk_class_gap_intervals(spark, odd).collect()
    merchants = jobs.layers(spark, odd).fe_merchants.collect()
    risks = defaultdict(set)
    for r in jobs.layers(spark, odd).raw.table("raw_merchants").collect():
        risk = (r.risk_category or "").strip(" ").upper()
        risks[r.merchant_id].add(risk if risk in ("HIGH", "LOW") else "MEDIUM")
    high = [r for r in merchants if risks[r.merchant_id] == {"HIGH"}]
    mean = sum(r.failed_txn_ratio for r in high) / len(high)
    assert next(r for r in found if r.measure == "failed_txn_ratio").high_mean == pytest.approx(mean)
    assert all(r.high_merchants == len(high) and r.gap_low <= r.gap <= r.gap_high for r in found)
