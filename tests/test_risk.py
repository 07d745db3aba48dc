"""Rates over chains of currencies, falls from a peak, and the calmest mix of coins."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import numpy as np
import pytest

from quoteflow.plans import risk
from quoteflow.plans.markets import chain_conversions, return_correlation

AT = dt.datetime(2024, 1, 1, 10)


def test_long_chains_take_the_shortest_way_at_the_best_rate(spark):
    names = [f"c{i:02d}" for i in range(12)]
    links = [(a, b, 2.0) for a, b in zip(names, names[1:])] + [("c03", "x", 5.0), ("x", "c05", 3.0), ("lone", "pair", 1.0)]
    both = links + [(b, a, 1 / r) for a, b, r in links]
    direct = spark.createDataFrame([(AT, *row) for row in both], "hour_start timestamp, a string, b string, rate double")
    found = {(r.a, r.b): (r.conversions, r.rate) for r in chain_conversions(direct).collect()}
    assert len(found) == 13 * 12 + 2
    assert found["c00", "c11"] == (11, pytest.approx(2.0 ** 9 * 15))
    assert found["c11", "c00"] == (11, pytest.approx(2.0 ** -11))
    assert found["c03", "c05"] == (2, 15.0) and found["x", "c04"] == (2, pytest.approx(1.5))
    assert chain_conversions(direct.where("false")).count() == 0


def test_falls_with_ties_and_recovery(spark):
    bids = {"a": [100, 50, 80, 120, 60, 119], "b": [3, 3, 4], "c": [9, 10, 10, 5, 10], "d": [7]}
    rows = [(t, AT + dt.timedelta(minutes=40 * i), i, Decimal(b)) for t, all_ in bids.items() for i, b in enumerate(all_)]
    ticks = spark.createDataFrame(rows, "ticker string, ts timestamp, seq long, bid_price decimal(38,18)")
    found = {r.ticker: tuple(r)[1:] for r in risk.deepest_falls(ticks).collect()}
    at = [AT + dt.timedelta(minutes=40 * i) for i in range(6)]
    assert found == {"a": (0.5, at[0], at[1], at[3]), "b": (0.0, None, None, None), "c": (0.5, at[1], at[3], at[4]),
                     "d": (0.0, None, None, None)}


@pytest.mark.parametrize("seed", range(6))
def test_no_other_mix_is_calmer(seed):
    draw = np.random.default_rng(seed)
    n = int(draw.integers(1, 9))
    returns = draw.normal(size=(40, n)) * 10.0 ** draw.integers(-4, 0, n) + draw.normal(size=(40, 1)) * 0.01
    covariance = np.cov(returns.T).reshape(n, n)
    found = risk.calmest_weights(covariance)
    assert found.min() >= 0 and abs(found.sum() - 1) < 1e-9
    others = np.r_[draw.dirichlet(np.full(n, 0.3), 20000), np.eye(n), 0.999 * found + 0.001 * np.eye(n)]
    least = np.einsum("ij,jk,ik->i", others, covariance, others).min()
    assert found @ covariance @ found <= least * 1.00001


def test_opposite_coins_cancel_out():
    assert risk.calmest_weights(np.array([[1.0, -1.0], [-1.0, 1.0]])) == pytest.approx([0.5, 0.5])
    assert risk.calmest_weights(np.zeros((3, 3))).sum() == 1


def test_prices_are_carried_over_hours_without_ticks(spark):
    hour = dt.timedelta(hours=1)
    rows = [("a", AT, 1, Decimal(5)), ("a", AT + 3 * hour, 2, Decimal(6)), ("b", AT + hour, 3, Decimal(1)), ("b", AT + hour, 4, Decimal(2))]
    ticks = spark.createDataFrame(rows, "coin string, ts timestamp, seq long, bid_price decimal(38,18)")
    found = sorted(map(tuple, risk.hourly_prices(ticks).collect()))
    assert found == [(c, AT + k * hour, p) for c, prices in (("a", (5, 5, 6)), ("b", (2, 2, 2))) for k, p in zip((1, 2, 3), prices)]


def test_mix_of_the_watched_coins(spark, small):
    rows = risk.minimum_risk_mix(spark, small).collect()
    assert len({r.from_currency for r in rows}) == len(rows) > 1
    assert sum(r.weight for r in rows) == pytest.approx(1) and len({r.total_volatility for r in rows}) == 1


def test_ticker_that_never_moves_has_no_correlation(spark, workdir):
    # Made-up quotes, one an hour: A and B move together, C stays where it is.
    bids = {"A": [1, 2, 3, 3], "B": [2, 4, 6, 6], "C": [5, 5, 5, 5]}
    quotes = [(f"{AT + dt.timedelta(hours=i)}", coin, bid) for coin, all_ in bids.items() for i, bid in enumerate(all_)]
    log = [(seq, "", json.dumps({"from_currency_code": coin, "to_currency_code": "USD", "last_refreshed": time,
                                 "bid_price": bid}).encode(), AT) for seq, (time, coin, bid) in enumerate(quotes)]
    spark.createDataFrame(log, "seq long, key string, value binary, arrival_ts timestamp").write.parquet(
        f"{workdir}/quote_log.parquet")
    found = {(r.ticker_a, r.ticker_b): (r.hours, r.correlation) for r in return_correlation(spark, workdir).collect()}
    assert found == {("AUSD", "BUSD"): (3, pytest.approx(1)), ("AUSD", "CUSD"): (3, None), ("BUSD", "CUSD"): (3, None)}
