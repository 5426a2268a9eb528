"""Tests for dead zone detection using synthetic buses on 40 grid cells with skewed traffic."""

import random

import pytest

from fleetwake.plans.places.discovery import find_dead_zones
from tests.support.rows import at, column, history


def make_shuttle_history(spark, fixes_per_bus, dropout_probability):
    rng, rows = random.Random(fixes_per_bus), []
    for bus in range(20):
        minute = 0
        for step in range(fixes_per_bus):
            cell = step % 30 if bus > 1 else 30 + step % 10
            cell = cell % 3 if bus > 1 and step % 2 else cell
            position = {"latitude": (cell + 0.5) / 500, "longitude": 1.0}
            rows.append({"vehicle_id": str(bus), "event_time": at(minute), **position})
            minute += 5 if rng.random() < dropout_probability(bus, cell) else 1
    return history(spark, rows)


@pytest.mark.parametrize("fixes_per_bus", [300, 5000])
def test_uniform_dropouts_produce_no_dead_zones(spark, fixes_per_bus):
    assert (
        find_dead_zones(
            make_shuttle_history(spark, fixes_per_bus, lambda bus, cell: 0.02)
        ).count()
        == 0
    )


@pytest.mark.parametrize("fixes_per_bus", [300, 5000])
def test_detects_dead_zone_and_ignores_faulty_devices(spark, fixes_per_bus):
    fixes_df = make_shuttle_history(
        spark, fixes_per_bus, lambda bus, cell: 0.3 if bus < 2 or cell == 16 else 0.02
    )
    assert column(find_dead_zones(fixes_df), "cell_y") == [16]
