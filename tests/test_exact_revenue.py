"""Exact revenue sums do not depend on the order of the rows."""

from __future__ import annotations

import itertools
import math
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.operators.rollups import user_order_rollup

ORDERS = "user_key string, timestamp timestamp, order_value double, order_id string"


def _totals(spark, amounts_by_key: dict[str, list]) -> dict[str, float | None]:
    rows = [(key, None, v, None) for key, amounts in amounts_by_key.items() for v in amounts]
    orders = spark.createDataFrame(rows, ORDERS)
    return {r.user_key: r.total_revenue for r in user_order_rollup(orders, revenue_scale=2).collect()}


def _exact(amounts: list[float]) -> float:
    wide = Context(prec=80, rounding=ROUND_HALF_UP)
    total = Decimal(0)
    for v in amounts:
        total = wide.add(total, Decimal(repr(v)))
    return float(total.quantize(Decimal("0.01"), context=wide))


@pytest.mark.parametrize("amounts", [[1e22, 1.5, -1e22], [0.1, 0.2, -1e17], [9e27, 9e27, -9e27, 0.005], [2.675, 1e19]])
def test_every_order_of_large_and_small_amounts(spark, amounts):
    orders = {str(i): list(p) for i, p in enumerate(itertools.permutations(amounts))}
    assert set(_totals(spark, orders).values()) == {_exact(amounts)}


def test_amounts_that_are_no_numbers(spark):
    inf, nan = math.inf, math.nan
    got = _totals(spark, {"a": [None], "b": [None, 2.0], "c": [inf, -1e30], "d": [-inf, 5.0], "e": [nan, 1.0], "f": [inf, -inf]})
    assert (got["a"], got["b"], got["c"], got["d"]) == (None, 2.0, inf, -inf)
    assert math.isnan(got["e"]) and math.isnan(got["f"])


def test_very_large_amounts(spark):
    assert _totals(spark, {"a": [1e30], "b": [1e29, -1e29, 5.0], "c": [1e28, 1.0], "d": [-1e300, 2.5]}) == {"a": 1e30, "b": 5.0, "c": 1e28, "d": -1e300}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.floats(-1e12, 1e12).map(lambda v: round(v, 3)), min_size=1, max_size=8), min_size=20, max_size=40))
def test_sums_equal_decimal_sums(spark, groups):
    got = _totals(spark, {str(i): g for i, g in enumerate(groups)})
    assert got == {str(i): _exact(g) for i, g in enumerate(groups)}
