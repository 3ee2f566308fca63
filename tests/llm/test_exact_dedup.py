"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playtally.llm import jobs, sql
from playtally.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from playtally.llm.radix_trie import ENTRY_BYTES, RadixTrie, Terminal
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents,
    prose,
)
from tests.support import assert_rows_equal, get_sample_data_dir


def expected_rows(rows, select_id, normalize):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[normalize((text or "").encode())].append(doc_id)
    for text, ids in groups.items():
        canonical_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text).hexdigest()
        yield from (
            (doc_id, canonical_id, len(ids), i == ids.index(canonical_id), digest)
            for i, doc_id in enumerate(ids)
        )


@given(
    st.lists(st.text("ab", max_size=6).map(str.encode), max_size=60), st.integers(0, 12)
)
def test_trie_retains_or_spills_all_duplicates_of_a_key(keys, capacity):
    trie, spilled = RadixTrie(), []
    for i, key in reversed(list(enumerate(keys))):
        terminal = Terminal(i, 1, [i])
        spilled += (
            trie.spill_down_to(capacity * ENTRY_BYTES)
            if trie.insert(key, terminal)
            else [(key, terminal)]
        )
    in_memory = dict(trie.entries())
    assert bool(keys) <= len(in_memory) <= max(capacity, 1)
    assert in_memory.keys().isdisjoint(key for key, _ in spilled)
    assert all(
        entry.smallest == entry.members[0] == keys.index(key)
        for key, entry in in_memory.items()
    )
    members = [
        (i, key) for key, entry in [*in_memory.items(), *spilled] for i in entry.members
    ]
    assert sorted(members) == list(enumerate(keys))


def test_edge_case_rows_keep_largest_id_and_ignore_only_ascii_case(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT.upper()),
        (21, LONG_TEXT[:-1] + "!"),
        (22, "É"),
        (23, "é"),
    ]
    result_df = exact_duplicates(
        make_documents(spark, rows), keep="largest", ignore_ascii_case=True
    )
    assert_rows_equal(result_df, expected_rows(rows, max, bytes.lower))


def test_spilling_and_skew_do_not_change_canonical_ids(spark):
    rows = [(doc_id, prose(doc_id % 40 if doc_id % 3 else 0)) for doc_id in range(300)]
    result_df = exact_duplicates(make_documents(spark, rows), trie_bytes=16 * 1024)
    assert_rows_equal(result_df, expected_rows(rows, min, bytes))


def test_distinct_texts_with_same_length_and_hash_are_not_merged(spark, monkeypatch):
    class CollidingHasher:
        xxh32_intdigest = staticmethod(len)

    monkeypatch.setattr("playtally.llm.exact_dedup.xxhash", CollidingHasher)
    rows = list(enumerate(["ab", "ac", "ab", "bb"]))
    assert_rows_equal(
        exact_duplicates(make_documents(spark, rows)), expected_rows(rows, min, bytes)
    )


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, ignore_ascii_case=True)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(*EDGE_CASE_ROWS[i][:2], "mine") for i in (0, 2, 3, 5, 6, 7, 9, 10, 12)]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "kept"), expected)


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_sql(spark):
    source_dir = get_sample_data_dir("sf0.01")
    assert_matches_sql(
        jobs.exact_copies(spark, source_dir), source_dir, "documents", sql.EXACT_COPIES
    )
