"""Exact deduplication by inserting full texts into Patricia tries.

1. Each input partition combines its local duplicates in a trie. A text is emitted once with a group id
   (``ticket``), and its document ids go in a separate membership record, so heavy duplication causes no skew.
2. Texts are partitioned by length and content hash, and each partition inserts them into a trie whose
   terminals keep the smallest id. The hash only co-locates texts; equality is checked byte for byte.
3. A trie that exceeds its memory budget spills whole subtrees to shared storage, to be resolved in another pass.
4. The terminals' results are joined to the membership records on group id. This join carries no text.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count
from typing import Any, Literal

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.llm.columns import bytes_or_empty, named, select_rows_by_key
from playtally.llm.radix_trie import ENTRY_BYTES, RadixTrie, Terminal
from playtally.llm.tasks import SLICE_BYTES, Batches, make_text_udf, slice_by_size
from playtally.workspace import materialize_with_metrics

# Record kinds: a text with its group ids, one group's document ids (membership), or the result for a text's groups.
_TEXT, _ROSTER, _VERDICT = range(3)
_RECORD_SCHEMA = pa.schema(
    {
        "kind": pa.int8(),
        "length": pa.int64(),
        "hash": pa.int64(),
        "text": pa.binary(),
        "ticket": pa.int64(),
        "smallest": pa.int64(),
        "count": pa.int64(),
        "members": pa.list_(pa.int64()),
        "digest": pa.binary(),
    }
)
_TICKET_BITS = 33
_MAX_ROSTER_SIZE = 500_000

Record = dict[str, Any]


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_ascii_case: bool = False,
    trie_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Return one row per document with its integer id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row per duplicate group is ``kept``, the one with the smallest or largest id, even if rows or ids
    repeat. Null ids rank last. A null text is treated as empty, and texts of any length are compared in full.
    The digest is computed on the text as compared. Other columns are ignored, and empty input gives empty output.
    Each task holds about ``trie_bytes`` of text, or a single text if that is larger.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def apply_keep_order(doc_id: Column) -> Column:
        # Bitwise NOT reverses the order of integers, cannot overflow and is its own inverse.
        return F.bitwise_not(doc_id) if keep == "largest" else doc_id

    texts = docs.select(
        apply_keep_order(named(id_column).cast("long")).alias("id"),
        bytes_or_empty(text_column).alias("text"),
    )
    # Sorting brings duplicates together and keeps group ids deterministic across task retries.
    sorted_texts = texts.sortWithinPartitions(F.length("text"), "id", "text")
    combine = partial(
        _combine_partition_duplicates,
        ignore_ascii_case=ignore_ascii_case,
        budget=min(trie_bytes, SLICE_BYTES),
    )
    combined = sorted_texts.mapInArrow(
        lambda batches: _batch_records(combine(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    records = _resolve_duplicates(combined, trie_bytes)

    members = records.where(F.col("kind") == _ROSTER).select(
        "ticket", F.posexplode("members").alias("place", "id")
    )
    results = records.where(F.col("kind") == _VERDICT).select(
        "smallest",
        "count",
        "digest",
        F.posexplode("members").alias("ticket_place", "ticket"),
    )
    return members.join(results, "ticket").select(
        apply_keep_order(F.col("id")).alias(id_column),
        apply_keep_order(F.col("smallest")).alias("keep_id"),
        F.col("count").alias("group_size"),
        ((F.col("place") == 0) & (F.col("ticket_place") == 0)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_ascii_case: bool = False,
) -> DataFrame:
    """Deduplicate by text, returning the rows that ``exact_duplicates`` keeps with all columns unchanged."""
    results = exact_duplicates(
        docs, id_column, text_column, keep=keep, ignore_ascii_case=ignore_ascii_case
    )

    def build_key(digest: Column) -> Column:
        # The digest distinguishes documents with duplicate or null ids.
        return F.struct(
            named(id_column).cast("long").alias("id"), digest.alias("digest")
        )

    def hash_text(text: bytes) -> bytes:
        return hashlib.sha256(text.lower() if ignore_ascii_case else text).digest()

    kept_keys = results.where("kept").select(
        build_key(F.unhex("text_sha256")).alias("key"), F.lit(1).alias("copies")
    )
    return select_rows_by_key(
        docs,
        build_key(
            make_text_udf(lambda: hash_text, "binary")(bytes_or_empty(text_column))
        ),
        kept_keys,
    )


def _resolve_duplicates(records: DataFrame, budget: int) -> DataFrame:
    """Run trie passes until every text is resolved, materializing each pass to shared storage."""
    passes = []
    partitioned = records.repartition("length", "hash", "ticket")
    while True:
        processed = partitioned.mapInArrow(
            lambda batches: _batch_records(_resolve_partition(batches, budget)),
            records.schema,
        )
        output, metrics = materialize_with_metrics(
            processed, "owners", weight=F.sum(F.col("length") + ENTRY_BYTES)
        )
        passes.append(output)
        if not metrics["weight"]:
            return reduce(DataFrame.union, passes)
        num_partitions = math.ceil(2 * metrics["weight"] / max(budget, SLICE_BYTES))
        partitioned = output.where(F.col("kind") == _TEXT).repartition(
            num_partitions, "length", "hash", F.lit(len(passes))
        )


def _combine_partition_duplicates(
    batches: Batches, ignore_ascii_case: bool, budget: int
) -> Iterator[Record]:
    """Combine duplicates within one partition, whose rows arrive sorted by text length."""
    group_ids = count(TaskContext.get().partitionId() << _TICKET_BITS)

    def emit_records(trie: RadixTrie) -> Iterator[Record]:
        for (text, terminal), group_id in zip(trie.entries(), group_ids):
            yield {"kind": _ROSTER, "ticket": group_id, "members": terminal.members}
            yield _make_text_record(
                text, Terminal(terminal.smallest, terminal.count, [group_id])
            )

    trie = RadixTrie()
    for row_number, row in enumerate(_iter_records(batches), 1):
        trie.insert(
            row["text"].lower() if ignore_ascii_case else row["text"],
            Terminal(row["id"], 1, [row["id"]]),
        )
        if (
            trie.weight > budget + len(row["text"]) + ENTRY_BYTES
            or row_number % _MAX_ROSTER_SIZE == 0
        ):
            yield from emit_records(trie)
            trie = RadixTrie()
    yield from emit_records(trie)


def _resolve_partition(batches: Batches, budget: int) -> Iterator[Record]:
    """Emit a result for each text left in the trie, and pass through spilled texts and membership records."""
    trie = RadixTrie()
    for record in _iter_records(batches):
        terminal = Terminal(record["smallest"], record["count"], record["members"])
        if record["kind"] == _TEXT and trie.insert(record["text"], terminal):
            yield from (
                _make_text_record(*entry) for entry in trie.spill_down_to(budget)
            )
        else:
            yield record
    for text, terminal in trie.entries():
        yield {
            "kind": _VERDICT,
            "digest": hashlib.sha256(text).digest(),
            **vars(terminal),
        }


def _make_text_record(text: bytes, terminal: Terminal) -> Record:
    return {
        "kind": _TEXT,
        "length": len(text),
        "hash": xxhash.xxh32_intdigest(text),
        "text": text,
        **vars(terminal),
    }


def _iter_records(batches: Batches) -> Iterator[Record]:
    for batch in batches:
        for batch_slice in slice_by_size(pc.binary_length(batch["text"])):
            yield from batch[batch_slice].to_pylist()


def _batch_records(records: Iterable[Record]) -> Batches:
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += (
            (record.get("length") or 0) + 8 * len(record["members"]) + ENTRY_BYTES
        )
        if buffer_bytes > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
