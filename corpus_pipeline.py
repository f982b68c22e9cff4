"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, decontamination, tokenization.

Run with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``. The data folder must contain
``documents.parquet`` and ``benchmark.parquet``. Each stage writes its result to the output folder and the next stage
reads it back, so an interrupted run resumes after the last completed stage.

Each stage delegates handling of empty tables, nulls and duplicate rows to its underlying operator. All stages except
the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import read_corpus_table
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.session import build_session, create_scratch_dir
from tillhouse.sources.warehouse import Warehouse


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row with the smallest ID."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each long passage, and drop documents that become empty."""
    return remove_repeated_passages(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """BPE-encode each text, replacing it with ``text_md5``, ``n_tokens``, ``token_ids`` and a ``round_trip`` flag."""
    encoded = bpe.encode_and_decode(
        docs.withColumn("text_md5", F.md5(text_or_empty())), bpe.BytePairCodec(spark)
    )
    return encoded.withColumn("round_trip", F.md5("decoded") == F.col("text_md5")).drop(
        "decoded"
    )


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``data_dir``, skipping stages already written to ``output_dir``."""
    warehouse = Warehouse(spark, output_dir or create_scratch_dir(spark, "corpus").url)
    docs = read_corpus_table(spark, data_dir)
    for name, stage in PIPELINE_STAGES:
        table = warehouse.table(name)
        docs = (
            table.read()
            if table.exists()
            else table.create(stage(spark, docs, data_dir))
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output).agg(
        F.count("*"), F.sum("n_tokens")
    ).show()
