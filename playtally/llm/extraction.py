"""Extract the main text from HTML by comparing each page with the page that has the closest URL on the same host.

When pages are sorted by URL, the page with the longest common path prefix is always adjacent. The sorted pages
are split into equal-sized range partitions, regardless of host size. Boundary pages are replicated to the
adjacent partition, so every page can be compared with both neighbours. Pages are parsed before their only
shuffle, so raw HTML is never shuffled, and each task compares them in a sliding window of three.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.llm.columns import named, text_or_empty
from playtally.llm.html_lines import Page, read_page
from playtally.llm.page_difference import extract_page_text
from playtally.llm.prefix_sums import with_position
from playtally.llm.tasks import SLICE_BYTES, Batches, slice_by_size
from playtally.session import get_shuffle_partitions

# Captures a URL's host (group 1) and its path and query, excluding the fragment (group 2).
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#\s]*)([^#]*)"

_PAGE_SCHEMA = (
    "struct<title string, texts array<string>, linked array<int>, homes array<int>, "
    "parents array<int>, kinds array<string>>"
)


class _PartitionPage(NamedTuple):
    """A page within a partition. ``is_guest`` marks a replicated boundary page, used only as a neighbour."""

    key: str
    page: Page
    is_guest: bool
    row: dict[str, object]


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row per page with its id, URL, the main ``text`` of its full HTML and that text's ``n_chars``.

    Null or boilerplate-only HTML yields empty text. Extraction relies on markup alone if a page has no host, is
    the only page on its host or has only duplicates as neighbours. Ties between neighbours go to the preceding
    page. Duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    keyed = pages.select(
        F.struct(
            named(id_column).alias("id"),
            F.make_valid_utf8(named(url_column)).alias("url"),
        ).alias("row"),
        _build_sort_key(text_or_empty(url_column), text_or_empty(id_column)).alias(
            "key"
        ),
        text_or_empty(html_column).alias("html"),
    )
    row_ddl = f"row {keyed.schema['row'].dataType.simpleString()}"
    parsed_schema = StructType.fromDDL(
        f"{row_ddl}, key string, size long, page {_PAGE_SCHEMA}, stretch int, is_guest boolean"
    )
    result_schema = StructType.fromDDL(f"{row_ddl}, text string")

    num_partitions = get_shuffle_partitions(pages.sparkSession)
    lasts, firsts = _compute_partition_boundaries(keyed.select("key"), num_partitions)
    parse = partial(
        _parse_pages, lasts=lasts, firsts=firsts, schema=to_arrow_schema(parsed_schema)
    )
    partitioned = keyed.mapInArrow(parse, parsed_schema).repartitionById(
        num_partitions, "stretch"
    )
    sorted_pages = partitioned.sortWithinPartitions("key", F.xxhash64("page"))
    extracted = sorted_pages.mapInArrow(
        partial(_extract_partition_text, schema=to_arrow_schema(result_schema)),
        result_schema,
    )
    return extracted.select(
        F.col("row.id").alias(id_column),
        F.col("row.url").alias(url_column),
        "text",
        F.length("text").cast("long").alias("n_chars"),
    )


def _build_sort_key(url: Column, identifier: Column) -> Column:
    return F.concat_ws(
        " ",
        F.lower(F.regexp_extract(url, _URL_PATTERN, 1)),
        F.regexp_extract(url, _URL_PATTERN, 2),
        identifier,
    )


def _compute_partition_boundaries(
    keys: DataFrame, num_partitions: int
) -> tuple[list[str], list[str]]:
    """Return the last key before and the first key after each partition boundary."""
    partition_size = max(1, math.ceil(keys.count() / num_partitions))
    numbered = with_position(keys.distinct(), "place", ["key"])
    boundary_keys = dict(
        numbered.where((F.col("place") + 1) % partition_size <= 1)
        .select("place", "key")
        .collect()
    )
    boundaries = range(
        partition_size, max(boundary_keys, default=0) + 1, partition_size
    )
    return [boundary_keys[pos - 1] for pos in boundaries], [
        boundary_keys[pos] for pos in boundaries
    ]


def _parse_pages(
    batches: Batches, lasts: list[str], firsts: list[str], schema: pa.Schema
) -> Batches:
    for batch in batches:
        for batch_slice in slice_by_size(pc.binary_length(batch["html"])):
            rows = []
            for record in batch[batch_slice].to_pylist():
                key = record["key"]
                page = read_page(record.pop("html"))
                partition_id = bisect_left(lasts, key)
                min_id = partition_id - (
                    partition_id > 0 and key == firsts[partition_id - 1]
                )
                max_id = partition_id + (
                    partition_id < len(lasts) and key == lasts[partition_id]
                )
                record |= {
                    "page": vars(page),
                    "size": sum(map(len, page.texts + page.kinds)),
                }
                rows += (
                    {**record, "stretch": i, "is_guest": i != partition_id}
                    for i in range(min_id, max_id + 1)
                )
            yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_partition_pages(batches: Batches) -> Iterator[_PartitionPage]:
    for batch in batches:
        for batch_slice in slice_by_size(batch["size"]):
            for record in batch[batch_slice].to_pylist():
                yield _PartitionPage(
                    record["key"],
                    Page(**record["page"]),
                    record["is_guest"],
                    record["row"],
                )


def _extract_partition_text(batches: Batches, schema: pa.Schema) -> Batches:
    results, buffered_size = [], 0
    for (previous, current), (_, following) in pairwise(
        pairwise(chain([None], _iter_partition_pages(batches), [None]))
    ):
        if current.is_guest:
            continue
        host = current.key.partition(" ")[0]
        neighbours = [
            other
            for other in (previous, following)
            if other and host and other.key.startswith(f"{host} ")
        ]
        neighbours.sort(key=lambda other: -len(commonprefix([current.key, other.key])))
        text = extract_page_text(current.page, [other.page for other in neighbours])
        results.append({"row": current.row, "text": text})
        buffered_size += len(current.key) + len(text)
        if buffered_size > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(results, schema)
            results, buffered_size = [], 0
    if results:
        yield pa.RecordBatch.from_pylist(results, schema)
