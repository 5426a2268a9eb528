import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetwake.operators.percentiles import exact_percentiles
from tests.support.rows import create_df, records

PERCENTS = {f"p{percent}": percent for percent in (0, 15, 50, 95, 100)}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(4)
    return {
        None: [rng.uniform(1, 100) for _ in range(2000)],
        "signed": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 30) for _ in range(60)]
        + [0.0],
        "narrow": [20 + rng.random() / 1000 for _ in range(200)],
        "ties": [5.0] * 19 + [6.0],
        "single": [3.0],
    }


@pytest.mark.parametrize("interpolate", [False, True])
def test_exact_percentiles_match_reference(spark, groups, interpolate):
    rows = [{"key": key, "x": x} for key, values in groups.items() for x in values]
    result_df = exact_percentiles(
        create_df(spark, rows, "key string, x double"),
        ["key"],
        "x",
        PERCENTS,
        interpolate=interpolate,
        tallies={"large": col("x") > 5},
    )
    actual_by_key = {row.pop("key"): row for row in records(result_df)}
    assert actual_by_key.keys() == groups.keys()
    for key, values in groups.items():
        expected = {"count": len(values), "large": sum(x > 5 for x in values)}
        for name, percent in PERCENTS.items():
            nearest_rank_value = sorted(values)[
                max(-(-percent * len(values) // 100), 1) - 1
            ]
            expected[name] = (
                np.percentile(values, percent) if interpolate else nearest_rank_value
            )
        assert actual_by_key[key] == pytest.approx(expected, rel=1e-12)
