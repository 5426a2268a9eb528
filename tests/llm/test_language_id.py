import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from fleetwake.llm import queries
from fleetwake.llm.language_id import (
    fit_language_model,
    filter_by_language_score,
    predict_language,
)
from tests.llm.corpus import doc, documents, make_edge_case_documents, generate_text
from tests.support.rows import records

SYLLABLES = {
    "aa": "ba ko mi ru te sa lo",
    "bb": "zü ch ei ko ng sa pf",
    "cc": "ба ко ми ру те",
}
TRAINING = [
    doc(n, generate_text(n, 12, SYLLABLES[lang]), lang)
    for lang in SYLLABLES
    for n in range(8)
]
MIN_SHARE = 0.004


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING, doc(1, None, "dd"), doc(2, "qqq", None), doc(3, "123", "ee")]
    return fit_language_model(documents(spark, rows), min_share=MIN_SHARE)


def predictions(spark, model, texts):
    docs = documents(spark, map(doc, range(len(texts)), texts))
    predictions_df = docs.select(
        "doc_id", predict_language(spark, model, col("text")).alias("language")
    )
    return [
        tuple(row["language"].values()) for row in records(predictions_df, "doc_id")
    ]


def features(word, ngram_size):
    padded = f" {word} "
    ngrams = [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
    return [ngram for ngram in ngrams if ngram != " "] if ngram_size else [word]


def by_brute_force(text):
    counts = defaultdict(Counter)
    for row in TRAINING:
        for word in row["text"].split():
            for ngram_size in range(5):
                counts[row["lang"], ngram_size].update(features(word, ngram_size))

    def relative_frequency(lang, ngram_size, feature):
        return max(
            counts[lang, ngram_size][feature] / counts[lang, ngram_size].total(),
            MIN_SHARE,
        )

    words = re.findall(r"[^\W\d_]+", text.lower())
    log_scores = Counter()
    num_scored_words = 0
    for word in words:
        for ngram_size in (0, 4, 3, 2, 1):
            known_features = [
                feature
                for feature in features(word, ngram_size)
                if any(
                    relative_frequency(lang, ngram_size, feature) > MIN_SHARE
                    for lang in SYLLABLES
                )
            ]
            if known_features:
                num_scored_words += 1
                for lang in SYLLABLES:
                    log_probs = [
                        math.log(relative_frequency(lang, ngram_size, feature))
                        for feature in known_features
                    ]
                    log_scores[lang] += sum(log_probs) / len(known_features)
                break
    best_lang = max(SYLLABLES, key=log_scores.__getitem__)
    posterior = 1 / sum(
        math.exp(log_scores[lang] - log_scores[best_lang]) for lang in SYLLABLES
    )
    return best_lang, pytest.approx(posterior * num_scored_words / len(words))


def test_scoring_backs_off_from_words_to_longest_known_ngrams(spark, model):
    texts = [
        generate_text(100 + n, 1 + n % 3, SYLLABLES[lang])
        for lang in SYLLABLES
        for n in range(9)
    ]
    texts += [TRAINING[0]["text"].upper(), "sako, kosa!", "xkx", "q 語 zü", "語", "m"]
    assert predictions(spark, model, texts) == list(map(by_brute_force, texts))


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predictions(spark, model, [None, "", " 12 -", "\u0301"]) == [("und", 0.0)] * 4
    )


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(1, 60_000, SYLLABLES['cc'])}"
    assert predictions(spark, model, [text]) == [("cc", 1.0)]


def test_filter_drops_only_unidentified_documents(spark, model):
    docs = documents(spark, make_edge_case_documents())
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    ids = [row["doc_id"] for row in records(filtered_df, "doc_id")]
    assert ids == [9005, 9006, 9007, 9007, 9008, 9008, None]


def test_fit_handles_edge_case_documents(spark):
    fitted_model = fit_language_model(documents(spark, make_edge_case_documents()))
    assert predictions(spark, fitted_model, ["xxx"]) == [("en", 1.0)]


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    empty_model = fit_language_model(empty_df)
    assert predictions(spark, empty_model, ["word"]) == [("und", 0.0)]
    assert filter_by_language_score(empty_df, empty_model).count() == 0


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="entries"):
        fit_language_model(documents(spark, TRAINING), max_entries=10)


def test_query_predicts_language_of_held_out_documents(spark, sample_dir):
    labeled_df = queries.read_table(spark, sample_dir, "documents")
    result = (
        queries.document_languages(spark, sample_dir)
        .join(labeled_df, "doc_id")
        .toPandas()
    )
    assert len(result) == labeled_df.count()
    assert result.score.between(0, 1).all()
    assert 0.2 < result.held_out.mean() < 0.3
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98
