"""A persistent positional inverted index over a corpus, with exact phrase and proximity search.

As in search engines, the index is partitioned by document: each row of its Parquet table is a *segment* holding the
term dictionary and postings for a few megabytes of text. This spreads the posting lists of frequent terms evenly,
and neither building nor searching needs a shuffle. Once built, the index can be reused for any number of benchmarks.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    ALPHANUMERIC,
    Ragged,
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from tillhouse.llm.frames import (
    BLOB_OPTIONS,
    doc_key_columns,
    select_id_and_text,
    repartition_if_small,
    text_or_empty,
)
from tillhouse.llm.postings import POSITION_DTYPE, Postings, build_inverted_index
from tillhouse.operators.joins import stack
from tillhouse.session import pin
from tillhouse.sources.files import escape_glob

SEGMENT_BYTES = 4 << 20
# Queries are broadcast in blocks of about this size. Each block requires one scan of the index.
QUERY_BLOCK_BYTES = 8 << 20

_DOCUMENT_SCHEMA = "doc_id long, doc_rank long, text_hash long, n_words long"
_SEGMENT_SCHEMA = f"documents array<struct<{_DOCUMENT_SCHEMA}>>, terms array<binary>, counts array<int>, positions binary"
_MATCH_SCHEMA = "segment long, slot long, doc_id long, item_id string, item_start long, start long, stop long"


class PositionalIndex:
    """An index stored at ``path``. Each corpus row is identified by its ``segment`` and its ``slot`` within it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def build(
        self, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word of every row, treating null text as empty. An existing index is never overwritten."""

        def index_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text", segment_bytes):
                n_words, terms, posting_lists = build_inverted_index(batch["text"])
                documents = (
                    batch.drop_columns("text")
                    .append_column("n_words", pa.array(n_words))
                    .to_struct_array()
                )
                columns = {
                    "documents": documents,
                    "terms": terms,
                    "counts": pa.array(posting_lists.lengths, pa.int32()),
                }
                row = {
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in columns.items()
                }
                yield pa.record_batch(
                    row | {"positions": [posting_lists.values.tobytes()]}
                )

        segments = (
            repartition_if_small(select_id_and_text(docs))
            .select("doc_id", *doc_key_columns(), "text")
            .mapInArrow(index_texts, _SEGMENT_SCHEMA)
        )
        segments_with_ids = segments.withColumn(
            "segment", F.monotonically_increasing_id()
        )
        segments_with_ids.write.options(**BLOB_OPTIONS).parquet(self._path)
        return self

    def documents(self) -> DataFrame:
        """Return each row's ``segment``, ``slot``, ``doc_id``, document key and ``n_words`` without reading postings."""
        rows = self._segments().select(
            "segment", F.posexplode("documents").alias("slot", "document")
        )
        return rows.select("segment", F.col("slot").cast("long"), "document.*")

    def search(
        self,
        items: DataFrame,
        window_size: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find every occurrence of each item's ``text``, or of any ``window_size`` consecutive words in it.

        Each result has the document, the ``item_id`` (as a string), the window's word offset in the item, and the
        matched word range ``start`` to ``stop`` (exclusive) in the document. ``slop`` is the maximum number of extra
        words allowed within a match. An item shorter than ``window_size`` is a single window, and an item with no
        words matches nothing. Items are deduplicated.
        """
        queries = items.select(
            F.col("item_id").cast("string"), text_or_empty().alias("text")
        ).distinct()
        total_bytes = queries.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 1
        n_blocks = math.ceil(total_bytes / block_bytes)
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        return stack(
            self._search_block(
                queries.filter(block_id == n).toArrow(), window_size, slop
            )
            for n in range(n_blocks)
        )

    def _search_block(
        self, items: pa.Table, window_size: int | None, slop: int
    ) -> DataFrame:
        broadcast_items = self._spark.sparkContext.broadcast(items)

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms, window_groups = _build_windows(
                broadcast_items.value["text"].combine_chunks(), window_size
            )
            item_ids = broadcast_items.value["item_id"].combine_chunks()
            for segment in slice_batches(batches, "positions", 0):
                yield from _search_segment(
                    segment, terms, window_groups, item_ids, slop
                )

        matches = pin(self._segments().mapInArrow(search_segments, _MATCH_SCHEMA))
        broadcast_items.destroy()
        return matches

    def _segments(self) -> DataFrame:
        return self._spark.read.schema(f"{_SEGMENT_SCHEMA}, segment long").parquet(
            escape_glob(self._path)
        )


class _Windows(NamedTuple):
    """Query windows of equal length, with each window's item index, start offset in that item, and term ids."""

    items: np.ndarray
    starts: np.ndarray
    terms: np.ndarray


def _build_windows(
    texts: pa.Array, window_size: int | None
) -> tuple[pa.Array, list[_Windows]]:
    """Return the distinct terms in the query texts and their sliding windows, grouped by length."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    encoded = words.spellings().dictionary_encode()
    word_counts = np.diff(words.offsets)
    window_groups = []
    lengths = np.minimum(word_counts, window_size or word_counts)
    for length in np.unique(lengths[lengths > 0]):
        item_indices = np.flatnonzero(lengths == length)
        windows_per_item = word_counts[item_indices] - length + 1
        item_indices, starts = np.repeat(item_indices, windows_per_item), concat_ranges(
            np.zeros_like(item_indices), windows_per_item
        )
        term_ids = encoded.indices.to_numpy()[
            (words.offsets[item_indices] + starts)[:, None] + np.arange(length)
        ]
        window_groups.append(_Windows(item_indices, starts, term_ids.astype(np.int64)))
    return encoded.dictionary, window_groups


def _search_segment(
    segment: pa.RecordBatch,
    terms: pa.Array,
    window_groups: list[_Windows],
    item_ids: pa.Array,
    slop: int,
) -> Iterator[pa.RecordBatch]:
    documents = segment["documents"].flatten()
    doc_offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    # Terms missing from the segment map to an empty posting list appended at the end.
    counts = np.append(segment["counts"].flatten().to_numpy(), 0)
    posting_lists = Ragged(
        Ragged.of(segment["positions"], POSITION_DTYPE).values,
        lengths_to_offsets(counts),
    )
    term_ids = (
        pc.index_in(terms, segment["terms"].flatten())
        .fill_null(len(counts) - 1)
        .to_numpy()
    )
    postings = Postings(posting_lists.take(term_ids), doc_offsets)
    for windows in window_groups:
        for window_indices, first, last in postings.match(windows.terms, slop):
            slots = postings.document_at(first)
            yield pa.record_batch(
                {
                    "segment": np.full(
                        len(window_indices), segment["segment"][0].as_py()
                    ),
                    "slot": slots,
                    "doc_id": documents.field("doc_id").take(slots),
                    "item_id": item_ids.take(windows.items[window_indices]),
                    "item_start": windows.starts[window_indices],
                    "start": first - doc_offsets[slots],
                    "stop": last + 1 - doc_offsets[slots],
                }
            )
