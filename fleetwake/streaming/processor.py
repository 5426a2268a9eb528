"""The ping processor: validate messages, derive speed and delay risk, and write to the stores."""

from pyspark.sql import DataFrame, SparkSession

from fleetwake.concurrency import run_concurrently
from fleetwake.config import DEFAULT_RULES, PingRules
from fleetwake.operators import enrichment, messages
from fleetwake.sources.keyed_table import KeyedTable
from fleetwake.sources.stores import ProcessorStores
from fleetwake.streaming.job import MicroBatch, StreamJob
from fleetwake.workspace import persisted

# Minimum number of decoded messages that justifies a separate task.
_MESSAGES_PER_TASK = 10_000


def last_fix_table(spark: SparkSession, checkpoint: str) -> KeyedTable:
    """Return a job's state table of the last GPS fix per vehicle. Entries never expire.

    Each batch reads the table version that precedes its own tag, so replays are deterministic.
    """
    return KeyedTable(spark, f"{checkpoint}/fixes", enrichment.LAST_FIX, ("vid",))


def processor(
    source: DataFrame,
    into: ProcessorStores,
    checkpoint: str,
    rules: PingRules = DEFAULT_RULES,
) -> StreamJob:
    """Process a message stream in ``seq`` order per vehicle and write to all three stores.

    No transaction spans the stores. Instead each write is idempotent, so a partially written batch
    is completed when it is replayed.
    """
    spark = source.sparkSession
    last_fixes = last_fix_table(spark, checkpoint)

    def process_batch(batch: MicroBatch) -> None:
        blocks = batch.plan_ahead("seq", _MESSAGES_PER_TASK)
        valid_df = messages.filter_valid(batch.rows)
        rejected_df = messages.filter_rejected(batch.rows)

        def write_pings() -> None:
            previous_fixes_df = last_fixes.read_keys_of(valid_df, before=batch.tag)
            with persisted(
                enrichment.enrich(valid_df, previous_fixes_df, rules, blocks.number)
            ) as enriched_df:
                history_df = enrichment.history_rows(enriched_df)
                latest_df = enriched_df.filter("is_newest")
                run_concurrently(
                    spark,
                    lambda: into.history.append_batch(history_df, batch.may_be_replay),
                    lambda: into.status.upsert(
                        enrichment.to_status_rows(latest_df), batch.tag
                    ),
                    lambda: last_fixes.upsert(latest_df, batch.tag),
                )

        run_concurrently(
            spark,
            write_pings,
            lambda: into.quarantine.append_batch(rejected_df, batch.may_be_replay),
        )

    return StreamJob(
        messages.drop_unused_text(messages.decode(source, rules.time_zone)),
        process_batch,
        checkpoint,
    )


def status_updater(
    source: DataFrame,
    status: KeyedTable,
    checkpoint: str,
    rules: PingRules = DEFAULT_RULES,
) -> StreamJob:
    """Update only the live status. An entry is overwritten by any message with a higher ``seq``."""
    spark = source.sparkSession
    last_fixes = last_fix_table(spark, checkpoint)

    def upsert_status(batch: MicroBatch) -> None:
        previous_fixes_df = last_fixes.read_keys_of(batch.rows, before=batch.tag)
        with persisted(
            enrichment.enrich_latest(batch.rows, previous_fixes_df, rules)
        ) as latest_df:
            run_concurrently(
                spark,
                lambda: status.upsert(enrichment.to_status_rows(latest_df), batch.tag),
                lambda: last_fixes.upsert(latest_df, batch.tag),
            )

    pings_df = messages.decode_valid_pings(source, rules.time_zone)
    projected_df = pings_df.select(
        *enrichment.LAST_FIX.names, "rt", "des", "tmstmp", "received_at"
    )
    return StreamJob(projected_df, upsert_status, checkpoint)
