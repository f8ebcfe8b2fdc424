"""Calibrated confidences on rows made up for the tests."""

import random

import pytest

from starcast.operators.calibration import calibrate, fit_calibration, pool_neighbours


def closest_shares(points):
    """The closest non-decreasing function at each point: the greatest least mean over spans that hold it."""
    share = lambda a, b: sum(p[1] for p in points[a : b + 1]) / sum(p[2] for p in points[a : b + 1])
    return [max(min(share(a, b) for b in range(i, len(points))) for a in range(i + 1)) for i in range(len(points))]


def test_pooling_in_parts_gives_the_closest_steps():
    rng = random.Random(5)
    for _ in range(30):
        points = [(i / 40, rng.randint(0, n), n) for i in range(40) for n in [rng.randint(1, 5)]]
        steps = pool_neighbours(points)
        assert steps == pool_neighbours(pool_neighbours(points[:17]) + pool_neighbours(points[17:]))
        got = [[s[1] / s[2] for s in steps if s[0] <= p[0]][-1] for p in points]
        assert got == pytest.approx(closest_shares(points))


def test_calibration_of_odd_rows(spark):
    fitting = [(1, 0.5, 1), (1, 0.6, 0), (1, 0.7, 1), (1, 0.7, 1), (None, 0.4, 1)]
    steps = fit_calibration(spark.createDataFrame(fitting, "run int, confidence double, hit int"), ["run"])
    rows = [(1, 0.1), (1, 0.5), (1, 0.65), (1, 0.7), (1, 1.0), (1, None), (2, 0.9), (None, 0.9)]
    predictions = spark.createDataFrame(rows, "run int, confidence double")
    got = {(r.run, r.confidence): r.calibrated for r in calibrate(predictions, steps, ["run"]).collect()}
    assert got == dict(zip(rows, [0.5, 0.5, 0.5, 1.0, 1.0, None, None, None]))
    nothing = fit_calibration(spark.createDataFrame([], "run int, confidence double, hit int"), ["run"])
    assert {r.calibrated for r in calibrate(predictions, nothing, ["run"]).collect()} == {None}
