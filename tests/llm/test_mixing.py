"""Test source mixing against hand-computed targets and the guarantees of systematic sampling."""

import math
import random

import pytest
from pyspark.sql import functions as F

from playtally.llm import jobs
from playtally.llm.mixing import apply_mix, plan_mix
from playtally.llm.prefix_sums import with_exclusive_prefix_sum
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, count_words
from tests.support import (
    assert_rows_equal,
    get_sample_data_dir,
    create_df,
    collect_rows,
    settings,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_prefix_sums_span_partitions_and_reset_per_group(spark):
    rows = [(("hot", "hot", None, "b")[i % 4], i) for i in range(200)]
    with settings(spark, NO_PARTITION_COALESCING):
        result_df = with_exclusive_prefix_sum(
            create_df(spark, rows, "kind string, n int"),
            "before",
            F.col("n"),
            ["n"],
            ["kind"],
        )
    assert_rows_equal(
        result_df,
        [
            (kind, n, sum(m for other_kind, m in rows[:n] if other_kind == kind))
            for kind, n in rows
        ],
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 100, "é": 50, None: 140}
    plan_df = plan_mix(
        make_documents(
            spark, [(size, "w " * size, "en", source) for source, size in sizes.items()]
        ),
        **jobs.MIX_OPTIONS
    )
    # Of 450 words, B is capped at 20. That raises é from 100 to 143, so it is capped too; the other 330 are split 1:3.
    assert_rows_equal(
        plan_df.select("doc_id", "target"),
        [(10, 20), (100, 82.5), (50, 100), (140, 247.5)],
    )


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark, no_broadcast
):
    rng = random.Random(0)
    rows = [
        (
            n,
            "w " * rng.randrange(80),
            "en",
            rng.choice(["hot"] * 4 + ["a", None, "out"]),
        )
        for n in range(900)
    ]
    weights = {"hot": 1, "a": 2, None: 1.5}
    docs_df = make_documents(spark, rows)
    plan_df = plan_mix(docs_df, weights)
    for (size, target), source_pdf in (
        plan_df.toArrow().to_pandas().groupby(["source_size", "target"])
    ):
        assert set(source_pdf.copies) == {
            math.floor(target / size),
            math.ceil(target / size),
        }
        assert abs(source_pdf.copies.sum() - len(source_pdf) * target / size) < 1
        assert abs(source_pdf.taken.sum() - target) <= source_pdf["size"].max()
    with settings(spark, NO_PARTITION_COALESCING):
        assert_rows_equal(
            plan_mix(docs_df.repartition(5), weights), collect_rows(plan_df)
        )


def test_edge_case_rows_are_planned_and_upsampled_unchanged(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    plan_df = plan_mix(docs_df, [1], volume=9, max_copies=2)
    assert_rows_equal(
        plan_df.select("doc_id", "taken"),
        [(doc_id, 2 * count_words(text)) for doc_id, text, *_ in EDGE_CASE_ROWS],
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "lang", "source"),
        [row for row in EDGE_CASE_ROWS if row[3] != ""] * 2,
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "en", "a")]], ids=["no rows", "no words"]
)
def test_empty_corpus_samples_nothing(spark, rows):
    assert_rows_equal(
        plan_mix(make_documents(spark, rows), **jobs.MIX_OPTIONS).select(
            "target", "taken"
        ),
        [(0, 0)] * len(rows),
    )


def test_sample_corpus_is_upsampled_by_50_percent(spark):
    plan_pdf = (
        jobs.source_mix(spark, get_sample_data_dir("sf0.01")).toArrow().to_pandas()
    )
    assert (plan_pdf.taken <= 2 * plan_pdf["size"]).all()
    assert plan_pdf.taken.sum() == pytest.approx(1.5 * plan_pdf["size"].sum(), rel=0.02)
