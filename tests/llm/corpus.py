"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetwake import sql_specs
from tests.support.rows import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "row identity kept key digest node count number mentions spans origin block lot epoch n_tokens "
    "feature score found label host measures payload content rule cell a.b"
).split()


def generate_text(
    seed: int, num_words: int = 60, syllables: str = "ba ko mi ru te sa lo"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
    )


def doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_edge_case_documents() -> list[dict]:
    """Return rows with nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    return [
        doc(9001, None),
        doc(9002, ""),
        doc(9003, " \t\n"),
        doc(None, generate_text(9004)),
        doc(9005, generate_text(9005), lang=None, source=None),
        doc(9006, generate_text(9006, 80_000)),
        doc(9007, generate_text(9007)),
        doc(9007, generate_text(9007)),
        doc(9008, generate_text(9008)),
        doc(9008, generate_text(9009)),
        doc(9010, "x" * 20_000),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def documents(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return with_clashing_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))


def run_reference_sql(query_name: str, table: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql_specs.build_statement(query_name)).to_arrow_table()
