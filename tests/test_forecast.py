"""Forecast percentiles and large quantities on small made-up histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np

from replenish.operators import forecast

SCHEMA = "week date, region_code string, item_name string, size_code string, weekly_demand long, unique_employees long"


def weeks(size: str, values) -> list[tuple]:
    return [(dt.date(1990, 1, 7) + dt.timedelta(7 * i), "R", "item", size, int(v), 1) for i, v in enumerate(values)]


def test_sketched_percentiles_lie_within_a_point_of_exact_ones(spark):
    r = np.random.default_rng(4)
    known = {"three": [2, 4, 6], "one": [7], "same": [5] * 40, "many": r.integers(1, 10**6, 5000),
             **{f"s{n}": r.integers(1, 900, n) for n in range(2, 60, 7)}}
    history = spark.createDataFrame([row for size, v in known.items() for row in weeks(size, v)], SCHEMA)
    got = {x.size_code: x for x in forecast.approx_percentile_scenarios(history, Decimal("1.2")).collect()}
    for size, values in known.items():
        for q, factor, value in [(0.25, 1, got[size].demand_conservative), (0.9, 1.2, got[size].demand_stress)]:
            low, high = np.quantile(values, [q - 0.01, q + 0.01]) * factor
            assert low - 0.051 <= value <= high + 0.051, (size, q)
    assert got["three"].demand_conservative == 3.0


def test_squares_of_large_weeks_do_not_overflow(spark):
    history = spark.createDataFrame(weeks("M", [4_000_000_000, 4_000_000_002]), SCHEMA)
    row = forecast.mean_scenarios(forecast.demand_moments(history), Decimal("1.2")).first()
    assert (row.demand_base, row.demand_stress, row.stddev_demand) == (4000000001.0, 4800000001.2, 1.41)
