"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import slice_batches
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.session import estimate_size_in_bytes

BatchFunction = Callable[[pa.Array], Sequence]

# Composite key that identifies documents even when ids are duplicated or null. See :func:`doc_key_columns`.
DOC_KEY = ["doc_rank", "text_hash"]
# Parquet options for tables with large, dense rows. Small row groups limit reader memory usage.
BLOB_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_MAX_LONG = 2**63 - 1
_MIN_TASK_BYTES = 1 << 18
_MIN_SPLIT_BYTES = 4 << 20


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so that names containing dots resolve literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each array element."""
    return F.transform(F.array(value), body)[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def doc_key_columns() -> list[Column]:
    """Return the non-null :data:`DOC_KEY` columns: the id (null maps to the maximum long) and a hash of the text."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_LONG))
    return [rank.alias("doc_rank"), F.xxhash64(text_or_empty()).alias("text_hash")]


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split, since text processing is expensive per byte."""
    size_bytes = estimate_size_in_bytes(docs)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(parallelism, size_bytes // _MIN_TASK_BYTES)
    return (
        docs.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def add_columns(
    df: DataFrame,
    source: Column,
    batch_fn: BatchFunction,
    schema_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying ``batch_fn`` to size-bounded batches of ``source``."""
    added_schema = StructType.fromDDL(schema_ddl)
    passthrough_fields = [
        field
        for field in df.schema
        if field.name.lower() not in [*added_schema.names, *drop]
    ]
    arrow_types = to_arrow_schema(added_schema).types
    # Use positional aliases inside mapInArrow to support arbitrary column names.
    aliases = [f"_{i}" for i in range(len(passthrough_fields) + len(added_schema))]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "source"):
            added_columns = [
                pa.array(values, dtype)
                for values, dtype in zip(
                    batch_fn(batch["source"]), arrow_types, strict=True
                )
            ]
            yield pa.record_batch([*batch.columns[:-1], *added_columns], aliases)

    input_df = df.select(
        *[
            quoted(field.name).alias(name)
            for field, name in zip(passthrough_fields, aliases)
        ],
        source.alias("source"),
    )
    output_schema = StructType()
    for name, field in zip(aliases, [*passthrough_fields, *added_schema]):
        output_schema.add(name, field.dataType)
    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *[field.name for field in [*passthrough_fields, *added_schema]]
    )


def map_texts(docs: DataFrame, batch_fn: BatchFunction, schema_ddl: str) -> DataFrame:
    """Apply :func:`add_columns` to ``text``, dropping that column to avoid serializing it back from Python."""
    return add_columns(docs, text_or_empty(), batch_fn, schema_ddl, drop=["text"])


def split_candidates(
    docs: DataFrame, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches of the materialized ``lookup_keys`` and the rest, which need no shuffle.

    Both outputs have :data:`DOC_KEY`, with the original columns nested in a ``row`` struct to avoid name collisions.
    """
    keyed_docs = docs.select(
        *doc_key_columns(), F.struct(*map(quoted, docs.columns)).alias("row")
    )
    return split_by_bloom_filter(keyed_docs, lookup_keys.select("doc_rank"))


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized ``excluded_keys`` table on :data:`DOC_KEY`."""
    candidates, non_candidates = split_candidates(docs, excluded_keys)
    return non_candidates.unionByName(
        skew_join(candidates, excluded_keys.select(DOC_KEY), DOC_KEY, "left_anti")
    ).select("row.*")
