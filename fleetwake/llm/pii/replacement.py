"""Replace each PII entity with a unique surrogate, consistently across a corpus."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
)

from fleetwake.llm.pii.detection import find_mentions
from fleetwake.llm.pii.surrogates import generate_surrogate, match_original_format
from fleetwake.llm.text import as_strings
from fleetwake.workspace import broadcast_if_small, materialize, materialize_with_count

_ENTITY_KEYS = ["kind", "value"]
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"
_MENTIONS_TYPE = "array<struct<start: int, end: int, kind: string, value: string>>"


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text``, adding the surrogates' ``spans`` in the new text and ``n_replaced``.

    Names, e-mail and IP addresses, secrets, and phone, card, account and social security numbers
    are replaced. An entity gets the same surrogate regardless of location or formatting. Surrogates
    are unique per entity and never equal a real value from anywhere in the corpus. The result
    depends only on the secret ``key`` and the set of entities.

    All rows are returned, including duplicates, and no id is required. Texts without detected PII,
    including null and empty ones, are unchanged and never shuffled. Other columns pass through,
    except that existing ``spans`` and ``n_replaced`` columns are overwritten. The shared folder
    contains unredacted PII while the job runs.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    docs = docs.drop("spans", "n_replaced")
    # Nondeterministic, so Spark does not run the UDF once for the filter and again for the column.
    mentions = arrow_udf(_detect_mentions, _MENTIONS_TYPE).asNondeterministic()("text")
    scanned = docs.select(struct("*").alias("row"), mentions.alias("mentions"))
    clean_docs = scanned.filter(size("mentions") == 0)
    # Materialize to keep the generated row ids stable.
    pii_docs = materialize(
        scanned.filter(size("mentions") > 0).withColumn(
            "number", monotonically_increasing_id()
        )
    )

    entities = transform("mentions", lambda mention: mention.dropFields("start", "end"))
    doc_entities = pii_docs.select("number", inline(array_distinct(entities)))
    # First-attempt surrogates can be recomputed in the UDF, so only collision overrides are joined.
    overrides = assign_surrogates(doc_entities, key).filter("attempt > 0")
    doc_overrides = (
        doc_entities.join(broadcast_if_small(overrides), _ENTITY_KEYS)
        .groupBy("number")
        .agg(collect_list(struct(*_ENTITY_KEYS, "surrogate")).alias("glossary"))
    )

    @arrow_udf(f"text string, spans {_SPANS_TYPE}")
    def rewrite(
        texts: pa.Array, mention_lists: pa.Array, override_lists: pa.Array
    ) -> pa.Array:
        return _replace_mentions(key, texts, mention_lists, override_lists)

    rewritten = (
        pii_docs.join(broadcast_if_small(doc_overrides), "number", "left")
        .withColumn("new", rewrite("row.text", "mentions", "glossary"))
        .select(col("row").withField("text", col("new.text")).alias("row"), "new.spans")
    )
    return rewritten.union(clean_docs.select("row", array().cast(_SPANS_TYPE))).select(
        "row.*", "spans", size("spans").alias("n_replaced")
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return a unique ``surrogate`` and its ``attempt`` per distinct ``entities(kind, value)`` row.

    A candidate is rejected if it is a real value or is already assigned. When candidates collide,
    only one is accepted. Unassigned entities retry with twice as many candidates in the next pass,
    so few passes are needed even when a format's value space is nearly exhausted.
    """
    pending = originals = materialize(entities.select(*_ENTITY_KEYS).distinct())
    assigned = originals.withColumns(
        {"attempt": lit(0), "surrogate": col("value")}
    ).limit(0)
    attempts = range(1)
    while True:
        reserved = assigned.select("surrogate").union(originals.select("value"))
        accepted = materialize(
            pending.withColumn("attempt", explode(lit(list(attempts))))
            .withColumn("surrogate", _candidate_surrogate(key))
            .groupBy("surrogate")
            .agg(F.min(struct("attempt", *_ENTITY_KEYS)).alias("claim"))
            .join(reserved, "surrogate", "left_anti")
            .groupBy("claim.kind", "claim.value")
            .agg(F.min(struct("claim.attempt", "surrogate")).alias("earliest"))
            .select(*_ENTITY_KEYS, "earliest.*")
        )
        assigned = assigned.union(accepted)
        pending, pending_count = materialize_with_count(
            pending.join(accepted, _ENTITY_KEYS, "left_anti")
        )
        if not pending_count:
            return assigned
        attempts = range(attempts.stop, attempts.stop + 2 * len(attempts))


def _candidate_surrogate(key: bytes) -> Column:
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(kinds.to_pylist(), values.to_pylist(), attempts.to_pylist())
        return pa.array((generate_surrogate(key, *row) for row in rows), pa.string())

    return arrow_udf(generate_candidates, "string")(*_ENTITY_KEYS, "attempt")


def _detect_mentions(texts: pa.Array) -> pa.Array:
    mention_type = pa.struct([*_SPAN_FIELDS, ("value", pa.string())])
    return pa.array(find_mentions(texts), pa.list_(mention_type))


def _replace_mentions(
    key: bytes, texts: pa.Array, mention_lists: pa.Array, override_lists: pa.Array
) -> pa.Array:
    results = []
    for text, mentions, override_list in zip(
        as_strings(texts), mention_lists, override_lists
    ):
        entries = map(dict.values, override_list.as_py() or ())
        overrides = {(kind, value): surrogate for kind, value, surrogate in entries}
        segments = []
        spans = []
        input_offset = 0
        output_offset = 0
        for start, end, kind, value in map(dict.values, mentions.as_py()):
            surrogate = overrides.get((kind, value)) or generate_surrogate(
                key, kind, value
            )
            replacement = match_original_format(kind, surrogate, text[start:end])
            segments += [text[input_offset:start], replacement]
            output_offset += start - input_offset + len(replacement)
            spans.append((output_offset - len(replacement), output_offset, kind))
            input_offset = end
        results.append(("".join([*segments, text[input_offset:]]), spans))
    fields = [("text", pa.string()), ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))]
    return pa.array(results, pa.struct(fields))
