"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import re

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    get_sample_data_dir,
    collect_rows,
)


def write_documents_source(spark, source_dir, rows):
    make_documents(spark, rows).write.parquet(f"{source_dir}/documents.parquet")
    pq.write_table(
        create_arrow_table([], "doc_id bigint, quality int, toxic int"),
        source_dir / "labels.parquet",
    )
    return str(source_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(n, prose(n, 2000), "en", "a" if n < 4 else "b") for n in range(8)]
    toxic_row = (20, "shut up, you st00pid m0ron", "en", "a")
    exact_duplicate = (21, prose(0, 2000).upper(), "en", "a")
    near_duplicate = (22, prose(5, 2000) + " again", "en", "b")
    result_df = corpus_pipeline.run(
        spark,
        write_documents_source(
            spark, tmp_path, [*clean_rows, toxic_row, exact_duplicate, near_duplicate]
        ),
    )
    # The word budget equals 12 documents. Source a is capped at twice its 4 documents, leaving 4 for source b.
    assert_rows_equal(
        result_df.select("doc_id", "round_trips"),
        [(n, True) for n in [21, 1, 2, 3] * 2 + [4, 5, 6, 7]],
    )


def test_every_stage_preserves_columns_of_edge_case_rows(spark, tmp_path):
    source_dir = write_documents_source(spark, tmp_path, EDGE_CASE_ROWS)
    docs_df = spark.read.parquet(f"{source_dir}/documents.parquet")
    input_dtypes, row_counts = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, source_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        row_counts.append(docs_df.count())
    assert row_counts[:3] == [14, 9, 8] and row_counts[3] == row_counts[4]
    assert set(collect_rows(docs_df.select("round_trips", "score"))) == {(True, "mine")}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_plan_has_at_most_one_full_row_shuffle_and_one_python_eval(
    spark, no_broadcast, capsys, stage
):
    source_dir = get_sample_data_dir("sf0.001")
    stage(
        spark, spark.read.parquet(f"{source_dir}/documents.parquet"), source_dir
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .* row#", plan)) <= 1
    assert len(re.findall(r"\) ArrowEvalPython", plan)) <= 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_documents_source(spark, tmp_path, [])
    ).isEmpty()
