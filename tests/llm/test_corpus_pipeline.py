from collections import Counter

import corpus_pipeline
from tests.llm.corpus import doc, documents, make_edge_case_documents, generate_text
from tests.support.rows import records


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        doc(n, generate_text(n), source="web" if n % 4 else "books") for n in range(120)
    ]
    rows += [
        doc(200, generate_text(1).upper()),
        doc(201, generate_text(7, 900)),
        doc(202, f"{generate_text(7, 900)} ba"),
    ]
    rows += [
        doc(203, "12345"),
        doc(204, "語 語", lang=None),
        *make_edge_case_documents(),
    ]
    docs_df = documents(spark, rows)
    columns = docs_df.columns
    id_counts_by_stage = [Counter(row["doc_id"] for row in rows)]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.columns == columns
        id_counts_by_stage.append(Counter(row["doc_id"] for row in records(docs_df)))

    original, lang_filtered, exact_deduped, near_deduped, sampled = id_counts_by_stage
    assert sorted(original - lang_filtered) == [203, 204, 9001, 9002, 9003]
    assert lang_filtered - exact_deduped == {1: 1, 9007: 1}
    assert exact_deduped - near_deduped == {202: 1}
    assert sampled.keys() < near_deduped.keys()
    assert sampled[0] > 1

    placements = records(pack(spark, docs_df, str(tmp_path)))
    assert (
        Counter(row["doc_id"] for row in placements if row["token_start"] == 0)
        == sampled
    )
    assert (
        len({row["sequence_id"] for row in placements if row["doc_id"] == 0})
        == sampled[0]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
