"""Test that results are unchanged when tasks fail after emitting their rows and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from fleetwake.llm import exact_dedup, language_id, mixing, packing, simhash
from fleetwake.llm.pii.replacement import replace_personal_data
from fleetwake.llm.warc import reader, writer
from fleetwake.workspace import new_folder
from tests.llm.corpus import DOCUMENTS_SCHEMA, doc, generate_text
from tests.support.rows import create_df


def inject_task_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("This task is lost on purpose.")

    return df.coalesce(2).mapInArrow(fail_first_attempt, df.schema)


def identified(docs):
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_model(docs)
    )


def archived(docs):
    spark = docs.sparkSession
    archive_dir = new_folder(docs.sparkSession, "archives")
    pages = docs.select("doc_id", "source", "text").toDF("page_id", "url", "html")
    writer.write_archives(pages, archive_dir, writer.ArchiveLayout(segment_bytes=200))
    return reader.read_records(spark, archive_dir)


OPERATORS = {
    "languages": identified,
    "exact copies": exact_dedup.find_copies,
    "near copies": simhash.near_duplicates,
    "mixing": lambda docs: mixing.mix_sources(docs, mixing.word_count(col("text"))),
    "packing": packing.pack_documents,
    "surrogates": lambda docs: replace_personal_data(docs, b"made up for the test"),
    "archives": archived,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_change_results(spark, name):
    # The email addresses are synthetic.
    rows = [
        doc(
            n,
            f"{generate_text(n % 25)} user{n % 25}@example.com",
            source="web" if n % 6 else "books",
        )
        for n in range(60)
    ]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    expected, actual = (
        OPERATORS[name](input_df).collect()
        for input_df in (docs, inject_task_failure(docs))
    )
    assert expected
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
