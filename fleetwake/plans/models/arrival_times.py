"""Prediction of a bus's remaining trip time."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from fleetwake.functions.clock import instant, seconds_between
from fleetwake.functions.geo import WORLD_BOUNDS, encode_cell_id, is_in_box, grid_cell
from fleetwake.operators.fixes import LINE, service_trip_fixes
from fleetwake.operators.percentiles import exact_percentiles
from fleetwake.plans.models.features import hour_slot, normalized_weather_condition
from fleetwake.plans.models.quality import EvaluationMetric, mean_absolute_error
from fleetwake.schemas import BIGINT, DOUBLE, INT, STRING, record
from fleetwake.workspace import materialize

# A null cell marks a line-level median, and a null route marks the fleet-level median.
_MEDIANS_SCHEMA = record(
    route_id=STRING, direction_id=STRING, cell=BIGINT, median_s=DOUBLE
)
_PACES_SCHEMA = record(slot=INT, weather=STRING, pace=DOUBLE)

_MIN_FIXES_PER_CELL = 3
# Smoothing prior, added to both the actual and typical totals to shrink each pace towards 1.
_PRIOR_S = 50_000.0


@dataclass(frozen=True)
class ArrivalModel:
    """Remaining-time model stored as two small lookup tables at ``path``: medians and pace factors.

    The typical time is the median for the bus's line and grid cell, falling back to the line and
    then the fleet median. It is multiplied by the pace factor for the hour slot and weather.
    """

    spark: SparkSession
    path: str

    def fit(self, fixes: DataFrame) -> None:
        """Fit on fixes labelled with ``remaining_s``. ``path`` must not already contain a model."""
        stacked = _with_features(fixes).selectExpr(
            "remaining_s",
            "stack(3, route_id, direction_id, cell, route_id, direction_id, NULL, NULL, NULL, NULL)"
            " AS (route_id, direction_id, cell)",
        )
        medians = exact_percentiles(
            stacked, [*LINE, "cell"], "remaining_s", {"median_s": 50}
        )
        valid_medians = medians.filter(
            col("cell").isNull() | (col("count") >= _MIN_FIXES_PER_CELL)
        )
        valid_medians.select(*_MEDIANS_SCHEMA.names).write.parquet(
            f"{self.path}/medians"
        )

        pace = (F.sum("remaining_s") + _PRIOR_S) / (F.sum("typical_s") + _PRIOR_S)
        paces = (
            self._with_typical_time(fixes)
            .groupBy("slot", "weather")
            .agg(pace.alias("pace"))
        )
        paces.write.parquet(f"{self.path}/paces")

    def predict(self, fixes: DataFrame) -> DataFrame:
        """Add ``predicted_s``, using only each fix's own line, position, time and weather.

        ``basis`` indicates which median was used: ``cell``, ``line`` or ``fleet``.
        """
        basis = when(isnotnull("median_s"), "cell").when(isnotnull("line_s"), "line")
        paces = self.spark.read.schema(_PACES_SCHEMA).parquet(f"{self.path}/paces")
        predicted_s = F.round(col("typical_s") * coalesce("pace", lit(1.0)), 3)
        return (
            self._with_typical_time(fixes)
            .join(paces, ["slot", "weather"], "left")
            .withColumns(
                {"predicted_s": predicted_s, "basis": basis.otherwise("fleet")}
            )
            .select(*fixes.columns, "predicted_s", "basis")
        )

    def fleet_median_s(self) -> float:
        """Return the median remaining time of all training fixes, or 0 if there were none."""
        row = self._medians().filter(col("route_id").isNull()).first()
        return row.median_s if row else 0.0

    def _medians(self) -> DataFrame:
        return self.spark.read.schema(_MEDIANS_SCHEMA).parquet(f"{self.path}/medians")

    def _with_typical_time(self, fixes: DataFrame) -> DataFrame:
        medians = self._medians()
        line_medians = medians.filter(col("cell").isNull()).selectExpr(
            *LINE, "median_s AS line_s"
        )
        return (
            _with_features(fixes)
            .join(medians, [*LINE, "cell"], "left")
            .join(line_medians, LINE, "left")
            .withColumn(
                "typical_s", coalesce("median_s", "line_s", lit(self.fleet_median_s()))
            )
        )


def build_training_examples(fixes: DataFrame) -> DataFrame:
    """Return service trip fixes labelled with ``trip_end`` and the ``remaining_s`` until then."""
    return materialize(
        service_trip_fixes(fixes, ["weather_condition"])
        .withColumn("trip_end", col("run.last.event_time"))
        .withColumn("remaining_s", seconds_between("event_time", "trip_end"))
        .drop("run")
    )


def train_and_test(
    fixes: DataFrame, split: datetime | str, model_path: str
) -> tuple[DataFrame, EvaluationMetric]:
    """Fit and save a model on the trips that end before ``split``, and evaluate it on the rest."""
    examples = build_training_examples(fixes)
    is_train = col("trip_end") < instant(split)
    model = ArrivalModel(fixes.sparkSession, model_path)
    model.fit(examples.filter(is_train))
    predictions = model.predict(examples.filter(~is_train))
    baseline = lit(model.fleet_median_s())
    metric = mean_absolute_error(predictions, "remaining_s", "predicted_s", baseline)
    metric.report(fixes.sparkSession, model_path)
    return (
        predictions.select(
            "id", "vehicle_id", "route_id", "remaining_s", "predicted_s"
        ),
        metric,
    )


def _with_features(fixes: DataFrame) -> DataFrame:
    return fixes.withColumns(
        {
            "cell": when(is_in_box(WORLD_BOUNDS), encode_cell_id(**grid_cell())),
            "slot": hour_slot("event_time"),
            "weather": normalized_weather_condition(),
        }
    )
