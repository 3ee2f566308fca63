"""Byte-level BPE encoding and decoding with the tokenizers library, over Arrow batches and without a shuffle.

The library works on characters, so each byte is mapped to one printable character. Encoding tokenizes each distinct
word in a batch once. Decoding inverts the mapping and concatenates a document's bytes before decoding them as
UTF-8, because a token may end in the middle of a character.
"""

import base64
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from playtally.llm.columns import named, text_or_empty
from playtally.llm.tasks import SLICE_BYTES, slice_by_size

# Pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-to-character mapping: printable Latin-1 bytes map to themselves, the rest to code points from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE} | {
    byte: 256 + n for n, byte in enumerate(_UNPRINTABLE)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Lookup tables for ASCII whitespace, and for the UTF-8 lead bytes of any Unicode whitespace character.
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MAY_BEGIN_SPACE = _IS_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])

_WORDS_PER_CALL = 2048
_MAX_CACHE_BYTES = 16 * 2**20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64 token and its rank per line. The file is only needed on the driver."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer that uses ranks as token ids and always merges the lowest-ranked adjacent pair."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold every single byte")
    vocabulary = {
        token.decode("latin-1").translate(BYTE_TO_CHARACTER): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split in range(1, len(token))
        if token[:split] in vocabulary and token[split:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_column: str = "text",
    *,
    offsets: bool = True,
    round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` and, with ``offsets``, each token's span in code points: ``token_starts``, ``token_ends``.

    With ``round_trip``, the ids are also decoded into ``decoded_bytes``, using half as many Python workers as a
    separate ``decode`` call. A character split across tokens is included in each token's span. Null and empty texts
    produce empty arrays, and long texts are not truncated. All rows are returned, including duplicates, and output
    columns replace input columns of the same name. The tokenizer's special tokens, truncation and padding are not
    used. Raises ``ValueError`` if the tokenizer adds or drops bytes through a normalizer or a prefix space.
    """
    if tokenizer.normalizer is not None or not _preserves_bytes(
        tokenizer.pre_tokenizer
    ):
        raise ValueError(
            "the tokenizer must be byte-level and leave the bytes of a text as they are"
        )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _build_token_bytes_table(tokenizer))
    )
    fields = dict.fromkeys(
        ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"],
        "array<int>",
    )
    fields |= {"decoded_bytes": "binary"} if round_trip else {}

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_tokenizer, token_bytes = broadcast.value
        encoder = _Encoder(worker_tokenizer, pc.binary_length(token_bytes))
        for batch in batches:
            for batch_slice in slice_by_size(pc.binary_length(batch)):
                data, text_offsets = _get_bytes_and_offsets(batch[batch_slice])
                ids = encoder.token_ids(data, text_offsets)
                spans = encoder.spans(data, text_offsets, ids) if offsets else []
                decoded = [_decode_documents(ids, token_bytes)] if round_trip else []
                yield pa.StructArray.from_arrays([ids, *spans, *decoded], list(fields))

    encoded = F.arrow_udf(encode_texts, ", ".join(map(" ".join, fields.items())))(
        text_or_empty(text_column)
    )
    return docs.withColumns({field: encoded[field] for field in fields})


def decode(
    docs: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids, adding their exact bytes as ``decoded_bytes`` and their text as ``decoded_text``.

    If the ids begin or end mid-character, the text contains a replacement character. A null array decodes to an
    empty value. An array with a null or unknown id cannot be decoded and produces null. Output columns replace
    input columns of the same name.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        _build_token_bytes_table(tokenizer)
    )

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_size(
                pc.list_value_length(batch), SLICE_BYTES // 4
            ):
                yield _decode_documents(batch[batch_slice], broadcast.value)

    decoded = F.arrow_udf(decode_ids, "binary")(named(ids_column))
    return docs.withColumns(
        {
            "decoded_bytes": decoded,
            "decoded_text": F.make_valid_utf8(decoded.cast("string")),
        }
    )


class _Encoder:
    """Per-task text encoder with a bounded cache of token ids by word."""

    def __init__(self, tokenizer: Tokenizer, token_lengths: pa.Array):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._token_lengths = token_lengths.fill_null(0).to_numpy()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def token_ids(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text in the UTF-8 buffer ``data``, as delimited by ``offsets``."""
        # The last whitespace before a word always starts a pattern match, so splitting there preserves the tokens.
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = _IS_SPACE[data[:-1]] & ~_MAY_BEGIN_SPACE[data[1:]]
        # Do not split at a text's trailing whitespace, even if the next text starts with a word.
        is_split[offsets[offsets > 0] - 1] = False
        is_split[offsets] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        ).dictionary_encode()
        ids_by_word = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(splits, offsets)),
            ids_by_word.values,
        )

    def spans(
        self, data: np.ndarray, offsets: np.ndarray, ids: pa.ListArray
    ) -> list[pa.ListArray]:
        """Return each token's start and end offset within its text, converted from bytes to code points."""
        is_char_start = (data & 0xC0) != 0x80
        char_offsets = _lengths_to_offsets(is_char_start)
        token_offsets = _lengths_to_offsets(self._token_lengths[ids.values.to_numpy()])
        text_start = np.repeat(char_offsets[offsets[:-1]], np.diff(ids.offsets))
        starts = char_offsets[token_offsets[:-1] + 1] - 1
        ends = char_offsets[token_offsets[1:]]
        return [
            pa.ListArray.from_arrays(ids.offsets, positions - text_start)
            for positions in (starts, ends)
        ]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(cache_misses))
        ids = pa.concat_arrays([self._ids, self._encode_words(cache_misses)])
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, cache_misses]), ids
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        flat_ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL].to_pylist()
            flat_ids += self._tokenizer.encode_batch_fast(
                [chunk], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(flat_ids, np.int32)
        word_offsets = _lengths_to_offsets(pc.binary_length(words).to_numpy())
        list_offsets = np.searchsorted(
            _lengths_to_offsets(self._token_lengths[ids]), word_offsets
        )
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), ids)


def _preserves_bytes(pre_tokenizer: pre_tokenizers.PreTokenizer | None) -> bool:
    sample = "One  été\n"
    pieces = pre_tokenizer.pre_tokenize_str(sample) if pre_tokenizer is not None else []
    return "".join(piece for piece, _ in pieces) == sample.encode().decode(
        "latin-1"
    ).translate(BYTE_TO_CHARACTER)


def _decode_documents(documents: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = documents.flatten()
    lengths = pc.list_value_length(documents).fill_null(0)
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            _lengths_to_offsets(lengths.to_numpy()), token_bytes.take(valid_ids)
        ),
        b"",
    )


def _build_token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes using the inverse byte mapping. Unassigned ids are null."""
    vocabulary = tokenizer.get_vocab()
    bytes_by_id = {
        rank: token.translate(CHARACTER_TO_BYTE).encode("latin-1")
        for token, rank in vocabulary.items()
    }
    return pa.array(
        [bytes_by_id.get(rank) for rank in range(max(bytes_by_id) + 1)], pa.binary()
    )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    return data, _lengths_to_offsets(pc.binary_length(texts).to_numpy())


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, dtype=np.int32, out=offsets[1:])
    return offsets
