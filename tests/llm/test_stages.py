"""Tests for the stage runner and CLI, using synthetic documents and pages."""

import pytest
from pyspark.sql import functions as F

from cliptrail.llm.__main__ import COMMANDS, main
from cliptrail.llm.stages import run_stages
from tests.helpers import assert_rows
from tests.llm.corpus import make_df


def write_table(spark, folder, name, schema, rows):
    make_df(spark, schema, rows).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def drop_nulls(spark, docs, data_dir):
    return docs.dropna()


def shout(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def fail_while_writing(spark, docs, data_dir):
    return docs.withColumn("text", F.raise_error("stopped").cast("string"))


def test_resumed_run_skips_completed_stages(spark, tmp_path):
    rows = [(1, "a"), (2, None), (3, "c")]
    input_dir = write_table(
        spark, tmp_path, "documents", "doc_id long, text string", rows
    )
    output_dir = str(tmp_path / "corpus")

    def run_pipeline(first_stage, second_stage, data_dir=input_dir):
        return run_stages(
            spark,
            [("first", first_stage), ("second", second_stage)],
            data_dir,
            output_dir,
        )

    with pytest.raises(Exception, match="stopped"):
        run_pipeline(drop_nulls, fail_while_writing)
    stage_results = run_pipeline(fail_while_writing, shout)
    assert [(stage.rows_read, stage.rows_written) for stage in stage_results] == [
        (3, 2),
        (2, 2),
    ]
    assert_rows(
        spark.read.parquet(stage_results[-1].table), "doc_id text", [(1, "A"), (3, "C")]
    )
    assert run_pipeline(fail_while_writing, fail_while_writing) == stage_results
    with pytest.raises(ValueError, match="was made from"):
        run_pipeline(drop_nulls, shout, str(tmp_path / "other"))


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cliptrail.llm.__main__.build_session", lambda: spark)
    pages = [(1, "https://example.com/en/a"), (2, None)]
    input_dir = write_table(spark, tmp_path, "pages", "page_id long, url string", pages)
    argv = ["urls", "--tables", input_dir, "--output", str(tmp_path / "verdicts")]
    main(argv)
    assert_rows(
        spark.read.parquet(argv[-1]), "page_id verdict", [(1, "block"), (2, "allow")]
    )
    with pytest.raises(Exception, match="already exists"):
        main(argv)


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())
