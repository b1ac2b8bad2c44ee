"""Interrupted corpus jobs resume after the last completed stage, and corpus commands never overwrite output."""

import pytest

from hitcurve.llm.__main__ import main
from hitcurve.llm.stages import run_stages
from tests.llm.corpus import write_corpus


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def stopping(spark, docs, data_dir):
    raise InterruptedError


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [
        (1, "one", None, None, 3),
        (2, "second", None, None, 6),
        (3, None, None, None, None),
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), documents=rows)


def test_resumed_run_skips_completed_stages_and_ignores_partial_output(
    spark, folder, tmp_path
):
    with pytest.raises(InterruptedError):
        run_stages(
            spark,
            [("later", make_filter_stage("doc_id > 1")), ("none", stopping)],
            folder,
            str(tmp_path),
        )
    # Simulate the partial output of an interrupted write.
    partial_file = tmp_path / "stage-2" / "attempt-1" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("cut short")

    records = run_stages(
        spark,
        [("later", stopping), ("none", make_filter_stage("false"))],
        f"{folder}/",
        str(tmp_path),
    )
    assert records == [
        ("later", folder, "stage-1/attempt-1", 2, 6),
        ("none", folder, "stage-2/attempt-2", 0, 0),
    ]
    assert (
        run_stages(
            spark, [("later", stopping), ("none", stopping)], folder, str(tmp_path)
        )
        == records
    )
    assert partial_file.read_text() == "cut short"


def test_rejects_output_folder_from_different_input_or_stages(spark, folder, tmp_path):
    output_dir = str(tmp_path / "output")
    run_stages(spark, [("all", make_filter_stage("true"))], folder, output_dir)
    for name, data_dir in (("other", folder), ("all", write_corpus(tmp_path))):
        with pytest.raises(ValueError, match="another output folder"):
            run_stages(spark, [(name, stopping)], data_dir, output_dir)


def test_query_does_not_overwrite_existing_table(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr("hitcurve.llm.__main__.build_session", lambda: spark)
    (tmp_path / "part-0.parquet").write_text("kept")
    with pytest.raises(SystemExit):
        main(["token_counts", folder, str(tmp_path)])
    assert [path.read_text() for path in tmp_path.iterdir()] == ["kept"]
