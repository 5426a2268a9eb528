"""Word-based language identification with backoff to character n-grams.

Follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A word in any language's vocabulary is scored by its log frequency in each
language. An out-of-vocabulary word gets the mean score of its longest in-vocabulary n-grams.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    explode,
    get,
    lit,
    log,
    sequence,
    size,
    split,
)

from fleetwake.llm.text import as_strings, code_points, in_categories, iter_slices
from fleetwake.workspace import broadcast_if_small, materialize, materialize_with_count

UNDETERMINED = "und"

# Longer runs of letters, as in scripts without spaces, are represented only by their n-grams.
_MAX_WORD_LENGTH = 40
_WORD = 0
_SPACE = ord(" ")


class LanguageModel(NamedTuple):
    """Feature vocabularies and per-language weights.

    Feature ids run consecutively across ``vocabularies``: words first, then n-grams by length.
    ``gains`` maps each language to its feature ids and the amount by which each feature's log
    frequency exceeds that of an unseen feature.
    """

    vocabularies: list[pd.Index]
    gains: dict[str, tuple[np.ndarray, np.ndarray]]


def fit_language_model(
    examples: DataFrame,
    max_ngram_length: int = 4,
    min_share: float = 2e-6,
    max_entries: int = 5_000_000,
) -> LanguageModel:
    """Fit a model on the words and n-grams of ``examples(text, lang)``, ignoring rows with nulls.

    Features with a relative frequency below ``min_share`` in a language are scored at that floor
    and not stored, which limits the model to ``1 / min_share`` entries per language and feature
    length. The model is broadcast to every executor, so exceeding ``max_entries`` raises
    ``ValueError``.
    """
    words = materialize(
        examples.select("lang", "text")
        .dropna()
        .mapInArrow(_count_words, "lang string, feature string, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
    )
    ngrams = materialize(_count_ngrams(words, max_ngram_length))
    counts = ngrams.unionByName(words.withColumn("length", lit(_WORD)))
    totals = counts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
    entries, num_entries = materialize_with_count(
        counts.join(broadcast_if_small(totals), ["lang", "length"])
        .withColumn("gain", log(col("count") / col("total") / min_share))
        .where((col("gain") > 0) & (F.length("feature") <= _MAX_WORD_LENGTH))
        .select("lang", "length", "feature", "gain")
    )
    if num_entries > max_entries:
        raise ValueError(
            f"The model would have {num_entries} entries; raise min_share or max_entries."
        )
    return _build_model(entries.toArrow().to_pandas(), max_ngram_length)


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Return a struct of the whole text's most likely language, ``lang_pred``, and its ``score``.

    The score is that language's posterior probability times the fraction of words that matched a
    feature, so text in an unknown script scores 0. Ties are broken by language name. Text that is
    null or has no letters is ``und`` with score 0, as is all text if the model is empty.
    """
    # Broadcast a plain tuple so executors without this package can deserialise the model.
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        return pa.concat_arrays(
            [_predict(local_model, chunk) for chunk in iter_slices(texts)]
        )

    return arrow_udf(predict, "lang_pred string, score double")(text)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` has a detected language scoring at least ``min_score``."""
    prediction = predict_language(docs.sparkSession, model, col("text"))
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return all lowercased runs of letters and marks, and the index of each one's source text."""
    codepoints, text_indices = code_points([f"{text.lower()} " for text in texts])
    in_word = in_categories(codepoints, "L", "M")
    text_indices = text_indices[:-1][in_word[:-1] & ~in_word[1:]]
    cleaned = (
        np.where(in_word, codepoints, _SPACE)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    return (
        pc.ascii_split_whitespace(pa.array([cleaned.strip()])).flatten()[
            : len(text_indices)
        ],
        text_indices,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_slices(batch.to_struct_array()):
            words, text_indices = _split_words(list(as_strings(rows.field("text"))))
            occurrences = pa.table(
                {"lang": rows.field("lang").take(text_indices), "feature": words}
            )
            groups = occurrences.group_by(["lang", "feature"], use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "count"}).to_batches()


def _count_ngrams(words: DataFrame, max_length: int) -> DataFrame:
    """Count the n-grams of each distinct space-padded word, weighted by the word's count."""
    letters = split(concat(lit(" "), "feature", lit(" ")), "")
    ngram_chars = [
        get("letters", col("start") + offset) for offset in range(max_length)
    ]
    ngrams = array(
        *(concat(*ngram_chars[:length]) for length in range(1, max_length + 1))
    )
    return (
        words.select("lang", "count", letters.alias("letters"))
        .withColumn("start", explode(sequence(lit(0), size("letters") - 1)))
        .select("lang", "count", explode(ngrams).alias("feature"))
        .where(col("feature") != " ")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .withColumn("length", F.length("feature"))
    )


def _hash_ngrams(strings: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every n-gram in ``strings``, and the index of its source string."""
    codepoints, string_indices = code_points(strings)
    num_windows = max(0, len(codepoints) - length + 1)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(length):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + codepoints[offset : offset + num_windows]
        )
    within_string = string_indices[:num_windows] == string_indices[length - 1 :]
    return hashes[within_string], string_indices[:num_windows][within_string]


def _build_model(entries: pd.DataFrame, max_ngram_length: int) -> LanguageModel:
    vocabularies = []
    feature_ids = np.zeros(len(entries), np.int32)
    for length in range(max_ngram_length + 1):
        mask = (entries["length"] == length).to_numpy()
        codes, features = pd.factorize(entries["feature"][mask].to_numpy(object))
        feature_ids[mask] = codes + sum(map(len, vocabularies))
        keys = features if length == _WORD else _hash_ngrams(list(features), length)[0]
        vocabularies.append(pd.Index(keys, dtype=keys.dtype))
    gains = entries["gain"].to_numpy()
    by_language = sorted(entries.groupby("lang").indices.items())
    return LanguageModel(
        vocabularies,
        {lang: (feature_ids[idx], gains[idx]) for lang, idx in by_language},
    )


def _lookup_features_with_backoff(
    model: LanguageModel, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of indices into ``words`` and the ids of their matching features."""
    vocab_offsets = np.cumsum([0, *map(len, model.vocabularies)])
    is_unmatched = np.ones(len(words), bool)
    word_indices, feature_ids = [], []
    for length in [_WORD, *range(len(model.vocabularies) - 1, 0, -1)]:
        pending = np.flatnonzero(is_unmatched)
        if length == _WORD:
            keys = pd.Index(words, dtype=object)
            source_indices = pending
        else:
            keys, source_indices = _hash_ngrams(
                [f" {word} " for word in words[pending]], length
            )
        vocab_indices = model.vocabularies[length].get_indexer(keys)
        word_indices.append(pending[source_indices[vocab_indices >= 0]])
        feature_ids.append(vocab_indices[vocab_indices >= 0] + vocab_offsets[length])
        is_unmatched[word_indices[-1]] = False
    return np.concatenate(word_indices), np.concatenate(feature_ids)


def _predict(model: LanguageModel, batch: pa.Array) -> pa.StructArray:
    texts = list(as_strings(batch))
    words, text_indices = _split_words(texts)
    encoded = words.dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(False)
    word_codes = encoded.indices.to_numpy()
    word_indices, feature_ids = _lookup_features_with_backoff(model, unique_words)
    match_counts = np.bincount(word_indices, minlength=len(unique_words))

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values[word_codes], len(texts))

    languages = np.array(list(model.gains) or [UNDETERMINED], object)
    log_likelihood = np.zeros((len(languages), len(texts)))
    for lang_index, (lang_feature_ids, gains) in enumerate(model.gains.values()):
        feature_gains = np.bincount(
            lang_feature_ids, gains, sum(map(len, model.vocabularies))
        )
        word_gains = np.bincount(
            word_indices, feature_gains[feature_ids], len(unique_words)
        )
        log_likelihood[lang_index] = sum_by_text(
            word_gains / np.maximum(match_counts, 1)
        )

    posterior = 1 / np.exp(log_likelihood - log_likelihood.max(axis=0)).sum(axis=0)
    coverage = sum_by_text(match_counts > 0) / np.bincount(
        text_indices, minlength=len(texts)
    ).clip(1)
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
    predictions = np.where(
        has_letter, languages[log_likelihood.argmax(axis=0)], UNDETERMINED
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(predictions, pa.string()),
            pa.array(posterior * coverage * has_letter),
        ],
        ["lang_pred", "score"],
    )
