import pytest
from pyspark.sql.functions import col

from fleetwake.llm import queries
from fleetwake.llm.quality import score_quality
from fleetwake.llm.url_filter import extract_host, extract_section
from tests.llm.corpus import doc, documents, make_edge_case_documents, generate_text
from tests.support.brute_force import area_under_roc
from tests.support.rows import create_df, records


def score(spark, rows, labels, **kwargs):
    labels = create_df(
        spark,
        [{"doc_id": doc_id, "quality": quality} for doc_id, quality in labels],
        "doc_id long, quality int",
    )
    scored = score_quality(
        documents(spark, rows), labels, col("source"), col("lang"), **kwargs
    )
    return records(scored, "doc_id")


def test_host_and_section_determine_score_when_text_is_uninformative(spark):
    labeled_sections = [
        ("good", "a", 1),
        ("good", "b", 1),
        ("good", "ads", 0),
        ("bad", "a", 0),
    ] * 50
    labeled_sections += [("bad", "b", 0), ("good", "c", 1)] * 50 + [("sparse", "a", 0)]
    test_sections = [
        ("good", "a"),
        ("good", "new"),
        ("new", "a"),
        ("sparse", "a"),
        ("good", "ads"),
    ]
    rows = [
        doc(n, generate_text(0), source=host, lang=section)
        for n, (host, section, *_) in enumerate(labeled_sections + test_sections)
    ]
    scored = score(
        spark, rows, [(n, label) for n, (*_, label) in enumerate(labeled_sections)]
    )[-len(test_sections) :]
    assert [row["text_score"] for row in scored] == pytest.approx([0.5] * 5, abs=0.01)
    scores = [row["quality_score"] for row in scored]
    assert scores == sorted(scores, reverse=True)
    assert scores[0] > 0.95 and scores[1] > 0.6 and scores[3] > 0.2 and scores[4] < 0.1
    assert scores[2] == pytest.approx(0.5, abs=0.01)


def test_extracts_host_and_section_from_url(spark):
    # The hostnames are synthetic.
    urls = [
        "https://A.example/blog/2024/post?x=/y/",
        "http://a.example/post",
        "http://b.example",
        None,
    ]
    docs = documents(
        spark, [doc(n, generate_text(n), source=url) for n, url in enumerate(urls)]
    )
    labels = create_df(spark, [], "doc_id long, quality int")
    url = col("source")
    scored = records(
        score_quality(docs, labels, extract_host(url), extract_section(url)), "doc_id"
    )
    assert [(row["host"], row["section"]) for row in scored] == [
        ("a.example", "/blog/"),
        ("a.example", "/"),
        ("b.example", ""),
        ("", ""),
    ]


def test_scores_all_edge_case_documents_and_rejects_blank_texts(spark):
    labels = [
        (9001, 1),
        (9005, 1),
        (9005, 1),
        (9006, None),
        (9007, 1),
        (None, 0),
        (9010, 0),
    ]
    scored = score(spark, make_edge_case_documents(), labels)
    assert len(scored) == len(make_edge_case_documents())
    assert [(row["quality_score"], row["keep"]) for row in scored[:3]] == [
        (0.0, False)
    ] * 3
    assert all(0 < row["quality_score"] < 1 for row in scored[3:])
    assert (scored[3]["host"], scored[3]["section"], scored[3]["keep"]) == (
        "",
        "",
        True,
    )


def test_scores_are_neutral_without_labels(spark):
    scored = score(spark, [doc(1, generate_text(1)), doc(2, "$$$")], [])
    assert [(row["quality_score"], row["keep"]) for row in scored] == [(0.5, True)] * 2
    assert score(spark, [], [(1, 1)]) == []


@pytest.mark.parametrize("training_rows", [150, 200_000])
def test_predicts_held_out_labels(spark, sample_dir, training_rows):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    host_section_cols = col("source"), col("lang")
    scored = score_quality(
        docs,
        labels.where("doc_id % 3 > 0"),
        *host_section_cols,
        training_rows=training_rows,
    )
    held_out = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    is_good = held_out.quality == 1
    assert area_under_roc(is_good, held_out.quality_score) > 0.9
    assert held_out.keep[is_good].mean() > 0.97
    assert held_out.keep[~is_good].mean() < 0.3


def test_query_scores_every_document(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    assert queries.document_quality(spark, sample_dir).count() == docs.count()
