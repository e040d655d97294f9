"""Forecasts and scores on made-up sales: known answers, and nothing learned from the future."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from test_rules import frame, line
from tillroll.plans.forecast import store_revenue_forecast
from tillroll.plans.returning import customer_return_score

D = dt.date


def test_forecast_is_level_times_season(spark):
    rows = []
    for year, growth in ((2017, 1), (2018, 2)):  # December sells twice as much as other months
        for month in range(1, 13):
            revenue = 130 * growth * (2 if month == 12 else 1)
            rows.append(line(f"a{year}{month}", "0", D(year, month, 5), store="steady", price=f"{revenue}.000"))
    rows += [
        line("b", "0", D(2018, 12, 9), store="new", price="260.000"),
        line("c", "0", D(2017, 3, 1), store="closed", price="0.000"),
        line("d", "0", D(2018, 12, 1), store="unpriced", price=None),
        line("e", "0", D(2019, 2, 3), store="steady", price="7.000"),
        line("f", "0", D(2019, 2, 3), store="later", price="7.000"),
    ]
    found = {(row.store_key, row.month): row for row in store_revenue_forecast(frame(spark, rows), D(2019, 1, 1)).collect()}
    assert len(found) == 4 * 12 and {store for store, _ in found} == {"steady", "new", "closed", "unpriced"}
    january, december = (found["steady", D(2019, month, 1)].forecast for month in (1, 12))
    # December's share of the chain's year is 2/13, then 780 of 3,640; January's 1/13 and 260 of 3,640.
    assert january == pytest.approx(3380 / 2 * (1 / 13 + 260 / 3640))
    assert december == pytest.approx(3380 / 2 * (2 / 13 + 780 / 3640))
    # The new store has only had a December, so its ordinary months are worth half of that.
    assert found["new", D(2019, 12, 1)].forecast == pytest.approx(260)
    assert found["new", D(2019, 1, 1)].forecast == pytest.approx(260 * january / december)
    assert found["closed", D(2019, 1, 1)].forecast == found["unpriced", D(2019, 1, 1)].forecast == 0
    actual = [found["steady", D(2019, month, 1)].actual for month in (1, 2, 3)]
    assert actual == [Decimal(0), Decimal(7), None]
    assert store_revenue_forecast(frame(spark, []), D(2019, 1, 1)).count() == 0


def test_forecast_without_a_whole_year_is_flat(spark):
    rows = [line("a", "0", D(2018, 11, 1), price="10.000"), line("b", "0", D(2018, 12, 1), price="30.000")]
    found = store_revenue_forecast(frame(spark, rows), D(2019, 1, 1)).collect()
    assert [row.forecast for row in found] == [20.0] * 12


def shoppers(pick: random.Random) -> list[tuple]:
    """Half of the customers buy every few months, the others once."""
    rows = []
    for customer in range(300):
        for order in range(pick.randint(4, 9) if customer % 2 else 1):
            rows.append(line(f"{customer}-{order}", "0", D(2018, 1, 1) + dt.timedelta(pick.randrange(1000)), f"c{customer}"))
    return rows


def test_scores_rank_returning_customers_and_ignore_the_future(spark):
    rows = shoppers(random.Random(1)) + [line("x", "0", D(2018, 1, 1), None)]
    found = {row.customer_key: row for row in customer_return_score(frame(spark, rows)).collect()}
    known = {row[4] for row in rows if row[4] and row[2] < D(2020, 1, 1)}
    assert set(found) == known
    assert {key for key, row in found.items() if row.returned} == \
        {row[4] for row in rows if row[4] in known and row[2] >= D(2020, 1, 1)}
    back, gone = ([row.score for row in found.values() if row.returned == value] for value in (True, False))
    assert sum(a > b for a in back for b in gone) > 0.75 * len(back) * len(gone)
    earlier = customer_return_score(frame(spark, [row for row in rows if row[2] < D(2020, 1, 1)])).collect()
    assert {row.customer_key: row.score for row in earlier} == pytest.approx({key: row.score for key, row in found.items()})
    assert not any(row.returned for row in earlier)


def test_scores_without_anything_to_learn_from(spark):
    rows = [line("1", "0", D(2019, 5, 1), "once"), line("2", "0", D(2019, 5, 1), "twice"), line("3", "0", D(2019, 6, 1), "twice")]
    found = {row.customer_key: row.score for row in customer_return_score(frame(spark, rows)).collect()}
    assert found == pytest.approx({"once": 1 / 2, "twice": 2 / 3})
    assert customer_return_score(frame(spark, [])).count() == 0
