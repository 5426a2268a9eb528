"""Batch small groups into hash buckets for numpy, to amortise the per-call Python UDF overhead."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

ROWS_PER_BUCKET = 500_000


def group_by_bucket(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> GroupedData:
    """Group ``df`` by a new ``_bundle`` hash bucket column, keeping equal ``keys`` together.

    Uses enough buckets to keep the cluster busy and each bucket near or below ``rows_per_bucket``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(math.ceil(row_count / rows_per_bucket), 8 * parallelism)
    return df.withColumn("_bundle", pmod(xxhash64(*keys), num_buckets)).groupBy(
        "_bundle"
    )
