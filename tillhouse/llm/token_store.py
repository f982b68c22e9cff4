"""Store a corpus as a single stream of token ids, ordered by ``doc_id``, in grammar-compressed shards.

A store is a directory with two Parquet tables, so Spark's commit protocol protects it from task failures:

``shards``
    One row per shard of whole documents, with their ids and lengths and the shard's serialised
    :class:`~tillhouse.llm.grammar.Grammar`. Each task writes one *part*, a range partition of ids, as one file.
``parts``
    The start offset of each part in the stream. It is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    slice_batches,
    split_by_size,
)
from tillhouse.llm.frames import BLOB_OPTIONS, select_id_and_text
from tillhouse.llm.grammar import Grammar
from tillhouse.llm.tokens import token_ids_column, token_ids_type, read_tokenizer_file
from tillhouse.llm.word_encoder import WordEncoder
from tillhouse.operators.windows import running_total
from tillhouse.sources.files import escape_glob

TOKENIZER_FILE = "word_bpe_49k.json"
SHARD_TOKENS = 1 << 18

_ENCODE_BATCH_BYTES = 20 << 20
_SHARD_SCHEMA = (
    "first_doc_id long, last_doc_id long, start_in_part long, n_tokens long, "
    "doc_ids array<long>, doc_tokens array<long>, grammar binary"
)


class TokenStore:
    """A token store in the directory ``path``, on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def write(
        self,
        docs: DataFrame,
        eos_id: int,
        tokenizer_file: str = TOKENIZER_FILE,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Encode each text using a ``tokenizers`` JSON file, append ``eos_id`` and write the token ids.

        A null or empty text yields only the EOS id. Every row is stored: duplicate ids are ordered by text hash,
        and null ids come last. A document longer than ``shard_tokens`` gets its own shard.
        Other columns are ignored, and an existing store is never overwritten.
        """
        tokenizer_bc = self._spark.sparkContext.broadcast(
            {"definition": read_tokenizer_file(tokenizer_file)}
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Workers reuse a broadcast across tasks, so storing the encoder in it preserves its word cache.
            if "encoder" not in tokenizer_bc.value:
                tokenizer_bc.value["encoder"] = WordEncoder(
                    tokenizer_bc.value["definition"]
                )
            return _encode_shards(
                batches, tokenizer_bc.value["encoder"], eos_id, shard_tokens
            )

        sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
        texts = select_id_and_text(docs)
        # Salt with the input partition id so that heavily duplicated rows do not skew one partition.
        partitioned = texts.withColumn(
            "origin", F.spark_partition_id()
        ).repartitionByRange(*sort_keys, "origin")
        shards = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            encode_partition, _SHARD_SCHEMA
        )
        shards.withColumn("part", F.spark_partition_id()).write.options(
            **BLOB_OPTIONS
        ).parquet(f"{self._path}/shards")
        tokenizer_bc.destroy()

        sizes = (
            self._table("shards", f"{_SHARD_SCHEMA}, part int")
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("size"))
        )
        starts = running_total(sizes, "size", "end").select(
            "part", (F.col("end") - F.col("size")).alias("part_start")
        )
        starts.write.parquet(f"{self._path}/parts")
        return self

    def shards(self) -> DataFrame:
        """Return the shards, each with its ``start`` offset in the stream."""
        # Small enough to broadcast: one row per shuffle partition of the session that wrote the store.
        parts = F.broadcast(self._table("parts", "part int, part_start long"))
        shards = self._table("shards", f"{_SHARD_SCHEMA}, part int").join(parts, "part")
        return shards.withColumn("start", F.col("part_start") + F.col("start_in_part"))

    def documents(
        self, between: tuple[int, int] | None = None, packed: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for all documents or an inclusive id range."""

        def decode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in slice_batches(batches, "grammar", 0):
                doc_ids = shard["doc_ids"].flatten()
                offsets = lengths_to_offsets(shard["doc_tokens"].flatten().to_numpy())
                if between:
                    valid_ids = doc_ids.drop_null().to_numpy()
                    lo = np.searchsorted(valid_ids, between[0])
                    hi = np.searchsorted(valid_ids, between[1], "right")
                    doc_ids = doc_ids[lo:hi]
                    offsets = offsets[lo : max(lo, hi) + 1]
                ids = Ragged(
                    _read_grammar(shard).expand(offsets[0], offsets[-1]),
                    offsets - offsets[0],
                )
                columns = [
                    doc_ids,
                    shard["start"][0].as_py() + offsets[:-1],
                    ids.lengths,
                    token_ids_column(ids, packed),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )

        shards = self.shards()
        if between:
            shards = shards.filter(
                (F.col("last_doc_id") >= between[0])
                & (F.col("first_doc_id") <= between[1])
            )
        return shards.mapInArrow(
            decode_shards,
            f"doc_id long, start long, n_tokens long, token_ids {token_ids_type(packed)}",
        )

    def tokens(self, start: int, stop: int, packed: bool = False) -> DataFrame:
        """Return the tokens in ``[start, stop)``, as one row of ``start`` and ``token_ids`` per overlapping shard."""

        def decode_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in slice_batches(batches, "grammar", 0):
                shard_start = shard["start"][0].as_py()
                ids = Ragged.stack(
                    [
                        _read_grammar(shard).expand(
                            start - shard_start, stop - shard_start
                        )
                    ]
                )
                yield pa.record_batch(
                    {
                        "start": [max(start, shard_start)],
                        "token_ids": token_ids_column(ids, packed),
                    }
                )

        overlapping = self.shards().filter(
            (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
        )
        # Finding the part range does not read the grammar column, and lets the next scan skip all other files.
        first_part, last_part = overlapping.agg(F.min("part"), F.max("part")).first()
        selected = overlapping.filter(
            F.col("part").between(first_part, last_part)
        ).select("start", "grammar")
        return selected.mapInArrow(
            decode_shards, f"start long, token_ids {token_ids_type(packed)}"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            escape_glob(f"{self._path}/{name}")
        )


def _read_grammar(shard: pa.RecordBatch) -> Grammar:
    return Grammar.from_bytes(shard["grammar"][0].as_py())


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: WordEncoder,
    eos_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    start = 0
    for batch in slice_batches(batches, "text", _ENCODE_BATCH_BYTES):
        pieces, piece_ids = encoder.encode(batch["text"])
        doc_lengths = Ragged(
            piece_ids.lengths.astype(np.int32)[pieces.values], pieces.offsets
        ).sums()
        for rows in split_by_size(doc_lengths + 1, shard_tokens):
            ids = piece_ids.take(
                pieces.values[pieces.offsets[rows.start] : pieces.offsets[rows.stop]]
            ).values
            ids = np.insert(ids, np.cumsum(doc_lengths[rows]), eos_id)
            doc_ids = batch["doc_id"][rows]
            yield pa.record_batch(
                {
                    "first_doc_id": pa.array([pc.min(doc_ids)], pa.int64()),
                    "last_doc_id": pa.array([pc.max(doc_ids)], pa.int64()),
                    "start_in_part": [start],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "doc_tokens": [doc_lengths[rows] + 1],
                    "grammar": [Grammar.compress(ids).to_bytes()],
                }
            )
            start += len(ids)
