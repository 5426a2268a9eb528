"""A spatially partitioned copy of the history that serves as a spatial index."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, greatest, least, lit

from fleetwake import schemas
from fleetwake.config import CITY_PROJECTION, BoundingBox, PlanarProjection, Point
from fleetwake.functions.geo import (
    bounding_box_around,
    row_point,
    is_in_box,
    planar_distance_m,
)
from fleetwake.functions.parsing import is_finite
from fleetwake.sources import storage

# One partition per latitude band (about 7 km). Within a partition, rows are sorted by latitude
# strip (about 430 m) and then longitude, so each Parquet file and page covers a small bounding box.
_BANDS_PER_DEGREE = 16
_STRIPS_PER_DEGREE = 256


@dataclass(frozen=True)
class SpatialCopy:
    """History rows clustered by location so that small-area queries read only a few files."""

    spark: SparkSession
    path: str

    def write(self, history: DataFrame) -> None:
        """Write the rows with finite coordinates, overwriting any existing copy.

        ``id`` is the last sort key so that rows at a single hot location can be split across files.
        """
        latitude = least(greatest("latitude", lit(-90.0)), lit(90.0))
        sort_keys = ["band", floor(latitude * _STRIPS_PER_DEGREE), "longitude", "id"]
        clustered = (
            history.filter(is_finite("latitude") & is_finite("longitude"))
            .withColumn("band", floor(latitude * _BANDS_PER_DEGREE))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        with storage.replacing(self.spark, self.path, all_of="band") as staging_path:
            clustered.write.partitionBy("band").parquet(staging_path)

    def within(self, box: BoundingBox) -> DataFrame:
        """Return the rows inside ``box``."""
        schema = schemas.extend_schema(schemas.HISTORY_SCHEMA, band=schemas.BIGINT)
        df = self.spark.read.schema(schema).parquet(self.path)
        partition_filter = col("band").between(_band(box.lat_min), _band(box.lat_max))
        return df.filter(partition_filter & is_in_box(box)).drop("band")

    def near(
        self,
        centre: Point,
        radius_m: float,
        projection: PlanarProjection = CITY_PROJECTION,
    ) -> DataFrame:
        """Return the rows within ``radius_m`` of ``centre``, adding a ``distance_m`` column."""
        return (
            self.within(
                BoundingBox(**bounding_box_around(centre, radius_m, projection))
            )
            .withColumn(
                "distance_m", planar_distance_m(centre, row_point(), projection)
            )
            .filter(col("distance_m") <= radius_m)
        )


def _band(latitude: float) -> int:
    return math.floor(min(max(latitude, -90.0), 90.0) * _BANDS_PER_DEGREE)
