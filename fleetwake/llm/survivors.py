"""Filter full documents using keep/drop decisions computed on a narrow projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, struct, xxhash64

from fleetwake.workspace import broadcast_if_small, materialize_with_metrics


def identity() -> Column:
    """Build a document key that sorts by ``doc_id`` and disambiguates null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``decisions(identity, kept)``, which has one row per input row.

    Only the keys of rows to drop are joined, which avoids shuffling the texts when there are few.
    Rows with the same id and text are deduplicated to a single row if any of them is kept.
    """
    drop_keys, has_duplicates = materialize_with_metrics(
        decisions.groupBy("identity")
        .agg(bool_or("kept").alias("some_kept"), bool_and("kept").alias("all_kept"))
        .filter("NOT all_kept"),
        bool_or("some_kept"),
    )
    rows = docs.select(identity(), struct("*").alias("row"))
    retained = rows.join(
        broadcast_if_small(drop_keys.select("identity")), "identity", "left_anti"
    )
    if has_duplicates:
        duplicate_keys = broadcast_if_small(
            drop_keys.filter("some_kept").select("identity")
        )
        deduped = rows.join(duplicate_keys, "identity", "left_semi").dropDuplicates(
            ["identity"]
        )
        retained = retained.union(deduped)
    return retained.select("row.*")
