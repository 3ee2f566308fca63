"""Test byte-level BPE: token IDs against tiktoken, offsets against the tokenizers library, and lossless round trips."""

import hashlib
import os
import random
import sys

import pytest
import tiktoken
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from playtally.llm import byte_bpe, jobs
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, get_sample_table
from tests.support import assert_rows_equal, get_sample_data_dir, collect_rows

WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(sys.maxunicode) if chr(code_point).isspace()
]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    " ",
    "  ",
    "\n\n",
    "'s",
    "'LL",
    "'",
    "a",
    "The",
    "7",
    "٣",
    "é",
    "日本",
    "🙂",
    "!",
    "€",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_production_tokenizer()


@pytest.fixture(scope="module")
def plain_encode():
    ranks = byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)
    )
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture
def loaded_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def make_edge_case_texts():
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS + [" "] * 20, k=rng.randrange(30)))
        for _ in range(2000)
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer, plain_encode):
    unicode_chars = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *make_edge_case_texts(),
        "a" * 50_000,
        " " * 20_000 + "x",
        "'s ".join(unicode_chars),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(make_documents(spark, rows), tokenizer), tokenizer
    )
    actual = (
        decoded_df.select("text", "token_ids", "decoded_text").toArrow().to_pylist()
    )
    assert len(actual) == len(rows)
    assert [
        row["text"][:80]
        for row in actual
        if row["token_ids"] != plain_encode(row["text"] or "")
    ] == []
    assert all(row["decoded_text"] == (row["text"] or "") for row in actual)


def test_offsets_use_code_points_and_overlap_on_split_characters(spark, tokenizer):
    encoded_df = byte_bpe.encode(
        make_documents(spark, enumerate(make_edge_case_texts()[:300])), tokenizer
    )
    for text, starts, ends in collect_rows(
        encoded_df.select("text", "token_starts", "token_ends")
    ):
        assert list(zip(starts, ends)) == tokenizer.encode(text).offsets


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, tokenizer):
    lead_id, continuation_id = (
        tokenizer.token_to_id(chr(byte_bpe.BYTE_TO_CHARACTER[byte]))
        for byte in "é".encode()
    )
    cases = [
        ([lead_id, continuation_id], b"\xc3\xa9", "é"),
        ([lead_id], b"\xc3", "\ufffd"),
        ([], b"", ""),
        (None, b"", ""),
    ]
    cases += [([lead_id, invalid_id], None, None) for invalid_id in (None, -1, 10**6)]
    token_ids_df = spark.createDataFrame(
        [case[:1] for case in cases], "token_ids array<int>"
    ).coalesce(1)
    assert_rows_equal(byte_bpe.decode(token_ids_df, tokenizer), cases)


def test_encode_ignores_truncation_padding_and_special_tokens(spark, loaded_tokenizer):
    ranks = byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    reference = tiktoken.Encoding(
        "plain",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    loaded_tokenizer.enable_truncation(4)
    loaded_tokenizer.enable_padding(length=64)
    texts = make_edge_case_texts()[:200]
    encoded_df = byte_bpe.encode(
        make_documents(spark, enumerate(texts)).coalesce(1), loaded_tokenizer
    )
    assert dict(collect_rows(encoded_df.select("doc_id", "token_ids"))) == dict(
        enumerate(map(reference.encode_ordinary, texts))
    )


@pytest.mark.parametrize(
    ("part", "step"),
    [
        ("normalizer", normalizers.Lowercase()),
        ("pre_tokenizer", pre_tokenizers.ByteLevel(add_prefix_space=True)),
        ("pre_tokenizer", pre_tokenizers.Whitespace()),
    ],
)
def test_rejects_tokenizer_that_modifies_input_bytes(
    spark, loaded_tokenizer, part, step
):
    setattr(loaded_tokenizer, part, step)
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.encode(make_documents(spark, []), loaded_tokenizer)


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        byte_bpe.decode(
            byte_bpe.encode(make_documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_token_digests_match_reference_on_sample_documents(spark, plain_encode):
    def build_expected_row(doc_id, text):
        token_ids = plain_encode(text)
        return (
            doc_id,
            len(token_ids),
            *(
                hashlib.sha256(s.encode()).hexdigest()
                for s in (",".join(map(str, token_ids)), text)
            ),
        )

    docs = get_sample_table("documents")
    assert_rows_equal(
        jobs.token_digests(spark, get_sample_data_dir("sf0.01")),
        map(build_expected_row, docs.doc_id, docs.text),
    )
