"""Queries that apply the corpus operators to the tables in a data directory.

The tables are ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality)``,
``pages(page_id, url, html)`` and ``embeddings(vec_id, embedding)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fleetwake.llm import (
    exact_dedup,
    knn_join,
    language_id,
    mixing,
    packing,
    quality,
    simhash,
)
from fleetwake.llm.pii.replacement import replace_personal_data
from fleetwake.llm.warc import reader, writer
from fleetwake.sources.tables import get_table_path
from fleetwake.workspace import materialize, new_folder

# Spark redacts a config value in its logs if the key contains "secret".
SURROGATE_KEY_SETTING = "spark.fleetwake.surrogates.secret"
_DEMO_KEY = "for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag the 25% of documents held out from language model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates. Set ``SURROGATE_KEY_SETTING`` if the result will be shared."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key.encode())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's placement."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_sequences(
        packing.cluster_near_duplicates(docs, shingle_words=4, radius=4)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using ``source`` as the host and ``lang`` as the section."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(docs, labels, host=col("source"), section=col("lang"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared folder, read them back and list the captures."""
    archive_dir = new_folder(spark, "archives")
    writer.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return reader.list_captures(reader.read_payloads(spark, archive_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and its group at Hamming distance 4."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_duplicates(docs, shingle_words=4, radius=4).drop("identity")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture the size of the corpus, with its sources weighted more evenly."""
    docs = read_table(spark, data_dir, "documents")
    lengths = docs.select(
        "doc_id", "source", mixing.word_count(col("text")).alias("n_tokens")
    )
    return mixing.mix_sources(materialize(lengths), tokens=col("n_tokens"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the size of its exact-duplicate group."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents")).drop(
        "identity"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.filter(~is_held_out()))
    prediction = language_id.predict_language(spark, model, col("text"))
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", "found.*")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", knn_join.quantize(col("embedding")).alias("vector")
    )
    return knn_join.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )
