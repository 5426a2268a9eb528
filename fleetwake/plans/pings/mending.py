"""Repair and replay quarantined messages that were rejected only for formatting errors."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, isnotnull, regexp_replace

from fleetwake.config import DEFAULT_RULES, PingRules
from fleetwake.operators import enrichment, messages
from fleetwake.operators.sequences import top_n_per_key
from fleetwake.sources import storage
from fleetwake.sources.dated_table import DatedTable
from fleetwake.sources.keyed_table import KeyedTable
from fleetwake.sources.stores import ProcessorStores
from fleetwake.workspace import broadcast_if_small, materialize, materialize_with_count

# Formatting errors with an unambiguous repair: a decimal comma, and a timestamp with seconds.
_DECIMAL_COMMA = (r"\A([+-]?\d+),(\d+)\z", "$1.$2")
_SECONDS = (r"\A(\d{8} \d\d?:\d\d?):[0-5]\d\z", "$1")
_REPAIR_RULES = {"lat": _DECIMAL_COMMA, "lon": _DECIMAL_COMMA, "tmstmp": _SECONDS}


def recover_quarantined_pings(
    quarantined: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Return the quarantined messages that are valid pings once the repair rules are applied.

    ``mended`` flags those that needed repair; the rest were quarantined only for their length.
    Each ping keeps its ``seq`` and ``reason``.
    """
    repaired_cols = {
        name: regexp_replace(name, *rule) for name, rule in _REPAIR_RULES.items()
    }
    decoded = messages.decode(quarantined, time_zone).withColumn(
        "mended", isnotnull("fault")
    )
    return messages.filter_valid(
        messages.revalidate(decoded.withColumns(repaired_cols), time_zone)
    )


def replay_quarantine(
    stores: ProcessorStores,
    rules: PingRules = DEFAULT_RULES,
    last_fixes: KeyedTable | None = None,
) -> DataFrame:
    """Update the Parquet stores as if the repairable messages had originally been valid.

    Inserts repaired pings into the history under their original ``seq``, recomputes the speed of
    the ping after each, and updates the status table and the processor's ``last_fixes``. The
    processor must be stopped. Messages are removed from quarantine last, so a failed run can be
    retried. The replay is idempotent.

    Returns the ``id`` of each changed row with its ``replay_effect``: inserted or corrected.
    """
    for table in (stores.history, stores.quarantine):
        storage.recover_interrupted_replace(table.spark, table.path)
    quarantined_pings = materialize(
        recover_quarantined_pings(stores.quarantine.read(), rules.time_zone)
    )
    speeds = materialize(
        _recompute_speeds(quarantined_pings, stores.history.read(), rules)
    )
    recovered = quarantined_pings.filter("mended").join(
        speeds.select("seq", "velocity_kmh", "high_delay_risk"), "seq"
    )
    inserted, inserted_count = materialize_with_count(
        enrichment.history_rows(recovered)
    )

    changes = _merge_into_history(
        stores.history, inserted, speeds.filter("velocity_kmh != speed")
    )
    corrections = speeds.select(
        enrichment.status_key("vid").alias("status_key"), "seq", "velocity_kmh"
    )
    status_rows = stores.status.read().join(corrections, ["status_key", "seq"], "left")
    status_rows = status_rows.withColumn(
        "velocity", coalesce("velocity_kmh", "velocity")
    )
    _upsert_latest(stores.status, status_rows, enrichment.to_status_rows(recovered))
    if last_fixes is not None:
        _upsert_latest(last_fixes, last_fixes.read(), recovered)
    if inserted_count:
        replayed_keys = broadcast_if_small(inserted.selectExpr("id AS seq"))
        stores.quarantine.replace(
            stores.quarantine.read().join(replayed_keys, "seq", "left_anti")
        )
    return changes


def _recompute_speeds(
    quarantined_pings: DataFrame, history: DataFrame, rules: PingRules
) -> DataFrame:
    """Recompute speeds for repaired pings and the ping after each, keeping any stored ``speed``.

    A ping quarantined for its length has no history row, but is part of its vehicle's sequence.
    """
    repaired_keys = broadcast_if_small(
        quarantined_pings.filter("mended").select("seq", "mended")
    )
    affected_vehicles = broadcast_if_small(
        quarantined_pings.filter("mended").select("vid").distinct()
    )
    history_fixes = (
        history.withColumnsRenamed({"vehicle_id": "vid", "id": "seq"})
        .join(affected_vehicles, "vid", "left_semi")
        .join(repaired_keys, "seq", "left_anti")
        .select(*enrichment.LAST_FIX.names, "speed")
    )
    quarantined_fixes = quarantined_pings.select(*enrichment.LAST_FIX.names, "mended")
    combined_fixes = materialize(
        history_fixes.unionByName(quarantined_fixes, allowMissingColumns=True)
    )
    return (
        enrichment.enrich(combined_fixes, rules=rules)
        .join(repaired_keys.toDF("prev_seq", "follows_mended"), "prev_seq", "left")
        .filter("mended OR follows_mended")
    )


def _merge_into_history(
    history: DatedTable, inserted: DataFrame, corrected: DataFrame
) -> DataFrame:
    insertions = inserted.selectExpr("id", "event_time", "speed", "'inserted'")
    corrections = corrected.selectExpr(
        "seq", "event_time", "velocity_kmh", "'corrected'"
    )
    changes, change_count = materialize_with_count(
        insertions.union(corrections).toDF(
            "id", "event_time", "new_speed", "replay_effect"
        )
    )
    if change_count:
        existing = (
            history.read_dates_of(changes)
            .join(broadcast_if_small(changes.drop("event_time")), "id", "left")
            .filter("replay_effect IS DISTINCT FROM 'inserted'")
            .withColumn("speed", coalesce("new_speed", "speed"))
        )
        history.replace_dates(existing.unionByName(inserted, allowMissingColumns=True))
    return changes.select("id", "replay_effect")


def _upsert_latest(table: KeyedTable, existing: DataFrame, updates: DataFrame) -> None:
    columns = table.schema.names
    combined = existing.select(*columns).union(updates.select(*columns))
    latest = materialize(top_n_per_key(combined, table.key, [desc("seq")]))
    if not latest.exceptAll(table.read()).isEmpty():
        table.replace(latest, f"replay-{uuid.uuid4().hex}")
