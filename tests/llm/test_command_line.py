from fleetwake.llm import __main__ as command_line
from tests.llm.corpus import doc, documents, generate_text


def test_cli_writes_job_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    documents(spark, [doc(n, generate_text(n)) for n in range(5)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    command_line.main(
        ["source_mixture", "--data", str(tmp_path), "--output", f"{tmp_path}/mix"]
    )
    assert spark.read.parquet(f"{tmp_path}/mix").count() == 5
