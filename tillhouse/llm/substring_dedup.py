"""Deduplicate passages by finding runs of content-defined chunks with previously seen digests.

Duplicate detection shuffles only digests, with map-side aggregation, so even a passage in a third of all documents
produces one row per task. Only texts that may contain a removable passage are shuffled and chunked again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    slice_batches,
)
from tillhouse.llm.chunking import chunk_texts
from tillhouse.llm.frames import (
    DOC_KEY,
    add_columns,
    doc_key_columns,
    select_id_and_text,
    split_candidates,
    repartition_if_small,
)
from tillhouse.operators.joins import skew_join
from tillhouse.session import pin, create_scratch_dir

# Gives an average chunk length of five words.
CHUNK_RADIUS = 2
# A passage's boundary chunks include surrounding text, so about eight of its words go unmatched. This threshold
# detects fifty-word passages while preserving common phrases and a line or two of boilerplate.
MIN_WORDS = 26
# A single-word edit changes up to this many chunks. Duplicate runs separated by such a gap count as one passage.
MAX_GAP_CHUNKS = 4
# Shorter runs are common phrases, which in a large corpus would chain into false positive passages.
MIN_RUN_WORDS = 8

_SPANS_TYPE = "array<struct<start: long, stop: long>>"
_SMALL_ROW_GROUPS = {"parquet.block.size": str(32 << 20)}


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, radius: int = CHUNK_RADIUS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_removed_words`` and ``removed_spans`` as byte offsets.

    A chunk is a duplicate if, ignoring whitespace, it occurs in a document with a smaller id or earlier in the same
    document. Consecutive duplicates are removed if they total at least ``min_words`` words, so the first occurrence
    of a passage is kept and a single hash collision removes nothing. Duplicate runs separated by a short gap, such
    as an edited word, count as one passage; the gap is new text and is kept. Rows with equal ids, or both with null
    ids, are not deduplicated against each other. Null text stays null, and fully duplicated text becomes empty.
    """
    deduplicated = _deduplicate_passages(
        docs.select("doc_id", "text"), min_words, radius
    )
    return deduplicated.select("row.doc_id", "text", "n_removed_words", "removed_spans")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, radius: int = CHUNK_RADIUS
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_repeated_passages` and drop documents that become empty as a result.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """
    changed = F.col("n_removed_words") > 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").try_cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(changed, length).otherwise(columns["n_chars"])
    deduplicated = _deduplicate_passages(docs, min_words, radius).filter(
        ~changed | (F.col("text") != "")
    )
    return deduplicated.select(
        *[column.alias(name) for name, column in columns.items()]
    )


def chunk_digests(docs: DataFrame, radius: int = CHUNK_RADIUS) -> DataFrame:
    """Return one row per chunk: document key, ``digest``, ``words`` and ``again`` (seen earlier in the document)."""

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            chunks = chunk_texts(batch["text"], radius)
            chunk_cols = {
                "digest": chunks.digests,
                "words": chunks.words,
                "again": chunks.repeats_within_text(),
            }
            yield pa.record_batch(
                {name: batch[name].take(chunks.texts) for name in DOC_KEY} | chunk_cols
            )

    texts = repartition_if_small(select_id_and_text(docs)).select(
        *doc_key_columns(), "text"
    )
    return texts.mapInArrow(
        hash_chunks,
        "doc_rank long, text_hash long, digest long, words long, again boolean",
    )


def _find_duplicate_chunks(docs: DataFrame, min_words: int, radius: int) -> DataFrame:
    """Find documents with at least ``min_words`` duplicate words, and their digests ``known`` from earlier ones."""
    with create_scratch_dir(docs.sparkSession, "chunks") as scratch:
        chunks = pin(chunk_digests(docs, radius), scratch, _SMALL_ROW_GROUPS)
        digests = chunks.groupBy("digest").agg(
            F.min("doc_rank").alias("owner"), F.count("*").alias("uses")
        )
        in_earlier_doc = F.col("owner") < F.col("doc_rank")
        duplicates = skew_join(chunks, digests.filter("uses > 1"), "digest").filter(
            in_earlier_doc | F.col("again")
        )
        per_document = duplicates.groupBy(*DOC_KEY).agg(
            F.collect_set(F.when(in_earlier_doc, F.col("digest"))).alias("known"),
            F.sum("words").alias("words"),
        )
        return pin(per_document.filter(F.col("words") >= min_words).drop("words"))


def _deduplicate_passages(docs: DataFrame, min_words: int, radius: int) -> DataFrame:
    """Return each document as a ``row`` struct, with its deduplicated text, removed word count and removed spans."""

    def deduplicate_batch(batch: pa.StructArray) -> list:
        return _remove_repeats_batch(
            batch.field("text"),
            Ragged.of(batch.field("known"), "u8"),
            min_words,
            radius,
        )

    known_digests = _find_duplicate_chunks(docs, min_words, radius)
    candidates, non_candidates = split_candidates(docs, known_digests)
    original_text = F.col("row.text").cast("string").alias("text")
    deduplicated = add_columns(
        skew_join(candidates, known_digests, DOC_KEY, "left"),
        F.struct(original_text, "known"),
        deduplicate_batch,
        f"rest binary, n_removed_words long, removed_spans {_SPANS_TYPE}",
        drop=["known", *DOC_KEY],
    )
    remaining_text = F.when(
        F.col("row.text").isNotNull(), F.col("rest").cast("string")
    ).alias("text")
    unchanged = non_candidates.select(
        "row", original_text, F.lit(0), F.array().cast(_SPANS_TYPE)
    )
    return deduplicated.select(
        "row", remaining_text, "n_removed_words", "removed_spans"
    ).union(unchanged)


def _in_long_passage(
    runs: np.ndarray,
    is_duplicate: np.ndarray,
    word_counts: np.ndarray,
    text_indices: np.ndarray,
    min_words: int,
) -> np.ndarray:
    """Flag duplicate runs of chunks that reach ``min_words`` words, either alone or combined across short gaps."""
    candidates = np.flatnonzero(
        is_duplicate & (word_counts >= min(MIN_RUN_WORDS, min_words))
    )
    prev, curr = candidates[:-1], candidates[1:]
    is_boundary = np.ones(len(candidates) + 1, bool)
    is_boundary[1:-1] = (text_indices[curr] != text_indices[prev]) | (
        runs[curr] - runs[prev + 1] > MAX_GAP_CHUNKS
    )
    passages = Ragged(word_counts[candidates], np.flatnonzero(is_boundary))
    drop_mask = np.zeros(len(word_counts), bool)
    drop_mask[candidates] = np.repeat(passages.sums() >= min_words, passages.lengths)
    return drop_mask


def _remove_repeats_batch(
    column: pa.Array, known_digests: Ragged, min_words: int, radius: int
) -> list:
    texts = Ragged.of(column)
    chunks = chunk_texts(column, radius)

    def build_keys(digests: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return digests.view(np.uint64) + indices.astype(np.uint64) * GOLDEN_GAMMA

    in_earlier_doc = np.isin(
        build_keys(chunks.digests, chunks.texts),
        build_keys(
            known_digests.values, offsets_to_parent_indices(known_digests.offsets)
        ),
    )
    is_duplicate = in_earlier_doc | chunks.repeats_within_text()
    runs = run_offsets(2 * chunks.texts + is_duplicate)
    word_counts = Ragged(chunks.words, runs).sums()
    lengths = Ragged(chunks.lengths, runs).sums()
    text_indices = chunks.texts[runs[:-1]]
    drop_mask = _in_long_passage(
        runs, is_duplicate[runs[:-1]], word_counts, text_indices, min_words
    )

    span_offsets = np.searchsorted(text_indices[drop_mask], np.arange(len(column) + 1))
    starts = (lengths_to_offsets(lengths)[:-1] - texts.offsets[text_indices])[drop_mask]
    spans = pa.StructArray.from_arrays(
        [starts, starts + lengths[drop_mask]], ["start", "stop"]
    )
    remaining = Ragged(
        texts.values[np.repeat(~drop_mask, lengths)],
        texts.offsets - lengths_to_offsets(lengths[drop_mask])[span_offsets],
    )
    return [
        remaining.as_bytes(),
        Ragged(word_counts[drop_mask], span_offsets).sums(),
        pa.ListArray.from_arrays(span_offsets, spans),
    ]
