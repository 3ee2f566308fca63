"""Test that shards balance bytes, tokens and rows, co-locate groups and number their rows contiguously."""

import random
import zlib

import numpy as np
import pandas as pd

from playtally.llm import jobs
from playtally.llm.sharding import assign_shards, pack_bins, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    get_sample_table,
    count_words,
)
from tests.support import assert_rows_equal, get_sample_data_dir


def collect_and_validate(sharded_df):
    sharded_pdf = sharded_df.toArrow().to_pandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )
    return sharded_pdf


def max_relative_imbalance(loads):
    return (loads / loads.mean() - 1).abs().max()


def test_pack_bins_selects_feasible_bin_with_highest_dot_product():
    capacity = np.array([[5.0, 1.0, 9.0], [4.0, 9.0, 1.0], [0.5, 99.0, 99.0]])
    assert list(pack_bins(np.array([[1.0, 3.0, 0.0], [1.0, 0.0, 3.0]]), capacity)) == [
        1,
        0,
    ]


def test_balances_bytes_tokens_and_rows_across_packing_partitions(spark, no_broadcast):
    rng = random.Random(0)
    sizes = [min(400, int(5 * rng.paretovariate(1.2))) for _ in range(3000)]
    texts = [
        f"{n} " + rng.choice(["a ", "longerword "]) * size
        for n, size in enumerate(sizes)
    ]
    sharded_pdf = collect_and_validate(
        assign_shards(make_documents(spark, enumerate(texts + texts[:5] * 40)), 4)
    )
    loads = sharded_pdf.groupby("shard").agg(
        size=("size", "sum"), tokens=("tokens", "sum"), rows=("slot", "count")
    )
    assert len(loads) == 4 and max_relative_imbalance(loads).max() < 0.02
    assert sharded_pdf.groupby("text").shard.nunique().max() == 1


def test_oversized_group_is_split_across_shards(spark):
    sharded_pdf = collect_and_validate(
        assign_shards(
            make_documents(spark, [(n, prose(n if n % 3 else 0)) for n in range(900)]),
            8,
        )
    )
    assert max_relative_imbalance(sharded_pdf.groupby("shard")["size"].sum()) < 0.02


def test_edge_case_rows_are_assigned_slots_and_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(make_documents(spark, EDGE_CASE_ROWS), 3)
    expected = [
        (doc_id, len((text or "").encode()) + 1, count_words(text), "mine")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows_equal(sharded_df.select("doc_id", "size", "tokens", "row"), expected)
    write_shards(sharded_df, f"{tmp_path}/shards")
    for shard, rows in collect_and_validate(sharded_df).groupby("shard"):
        part_files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for path in part_files for slot in pd.read_parquet(path).slot
        ] == list(range(len(rows)))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 3).isEmpty()


def test_sample_documents_produce_sixteen_balanced_shards(spark):
    sharded_pdf = collect_and_validate(
        jobs.balanced_shards(spark, get_sample_data_dir("sf0.01"))
    ).merge(get_sample_table("documents"), how="outer")
    assert list(sharded_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in sharded_pdf.text
    ]
    assert (
        set(sharded_pdf.shard) == set(range(16))
        and max_relative_imbalance(sharded_pdf.groupby("shard")["size"].sum()) < 0.02
    )
