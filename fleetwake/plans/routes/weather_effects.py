"""Effects of weather and downtown traffic on moving speeds."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, var_pop

from fleetwake.config import SLOW_SPEED_KMH, FALLBACK_CONDITION
from fleetwake.schemas import BIGINT, DOUBLE, STRING, record
from fleetwake.workspace import materialize

_EFFECT_COLUMNS = ("downtown_effect", "rain_effect", "snow_effect")
_REGRESSION_SCHEMA = record(
    route_id=STRING,
    pings=BIGINT,
    base_speed=DOUBLE,
    **dict.fromkeys(_EFFECT_COLUMNS, DOUBLE),
    rmse=DOUBLE
)


def speed_impact(
    moving_pings: DataFrame, baseline_condition: str = "Clear"
) -> DataFrame:
    """Compare speeds in each weather condition with the baseline, inside and outside downtown."""
    speed_stats = materialize(
        moving_pings.fillna(
            {"weather_condition": FALLBACK_CONDITION, "is_delayed": False}
        )
        .groupBy("weather_condition", "is_delayed")
        .agg(
            count("*").alias("pings"),
            avg("speed").alias("avg_speed"),
            avg((F.col("speed") < SLOW_SPEED_KMH).cast("int")).alias("slow_share"),
        )
    )
    baseline = speed_stats.where(
        F.col("weather_condition") == baseline_condition
    ).select("is_delayed", F.col("avg_speed").alias("fair_speed"))
    return speed_stats.join(baseline, "is_delayed", "left").select(
        *speed_stats.columns,
        (F.col("avg_speed") / F.col("fair_speed")).alias("ratio_to_clear")
    )


def fit_route_regressions(moving_pings: DataFrame, min_pings: int = 30) -> DataFrame:
    """Fit the least-squares effects of downtown, rain and snow on speed per route, in km/h.

    The indicators split a route into at most six groups. Their counts, means and variances are
    sufficient statistics for the fit, so only those rows are passed to the solver.
    """
    condition = F.col("weather_condition")
    predictors = (F.col("is_delayed"), condition == "Rain", condition == "Snow")
    indicators = [
        col.eqNullSafe(True).alias(name)
        for name, col in zip(_EFFECT_COLUMNS, predictors)
    ]
    group_stats = (
        moving_pings.where(F.col("route_id").isNotNull())
        .groupBy("route_id", *indicators)
        .agg(
            count("*").alias("pings"),
            avg("speed").alias("mean"),
            var_pop("speed").alias("variance"),
        )
    )
    fits = group_stats.groupBy("route_id").applyInPandas(_fit_route, _REGRESSION_SCHEMA)
    return fits.where(F.col("pings") >= min_pings)


def _fit_route(situations: pd.DataFrame) -> pd.DataFrame:
    """Fit a weighted least-squares model to one route's grouped speed statistics.

    Constant indicators get a null effect. If the rest are collinear, all estimates are null.
    """
    pings = situations["pings"].to_numpy()
    mean = situations["mean"].to_numpy()
    fit = {"route_id": situations["route_id"].iloc[0], "pings": pings.sum()}
    feature_columns = [
        name for name in _EFFECT_COLUMNS if situations[name].nunique() > 1
    ]
    design = np.column_stack(
        [np.ones(len(situations)), situations[feature_columns].to_numpy(float)]
    )
    if np.linalg.matrix_rank(design) == design.shape[1]:
        scale = np.sqrt(pings)
        coefficients = np.linalg.lstsq(
            design * scale[:, None], mean * scale, rcond=None
        )[0]
        squared_errors = situations["variance"] + (mean - design @ coefficients) ** 2
        fit.update(zip(["base_speed", *feature_columns], coefficients))
        fit["rmse"] = np.sqrt(np.average(squared_errors, weights=pings))
    return pd.DataFrame([fit], columns=_REGRESSION_SCHEMA.names)
