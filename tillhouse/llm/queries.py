"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.decontamination import detect_contamination
from tillhouse.llm.language_id import train_language_identifier
from tillhouse.llm.licences import scan_licences
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.positional_index import PositionalIndex
from tillhouse.llm.pseudo_likelihood import train_masked_model
from tillhouse.llm.quality import assess_quality
from tillhouse.llm.similarity import SimilarityConfig
from tillhouse.llm.substring_dedup import find_repeated_passages
from tillhouse.llm.token_store import TokenStore
from tillhouse.llm.toxicity import train_toxicity_model
from tillhouse.session import create_scratch_dir
from tillhouse.sources.tables import get_table_path

END_OF_DOCUMENT = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""
    return bpe.encode_and_decode(
        _texts(spark, data_dir), bpe.BytePairCodec(spark), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and flag the one to keep in each group."""
    return find_near_duplicates(
        _texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as a compressed token stream and read back each document's offset, length and checksum."""
    store = TokenStore(spark, output or create_scratch_dir(spark, "tokens").url)
    stored = store.write(_texts(spark, data_dir), END_OF_DOCUMENT).documents(
        packed=True
    )
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate passages removed, along with the offsets of the removed spans."""
    return find_repeated_passages(_texts(spark, data_dir))


def benchmark_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the corpus and report how many words of each document overlap the benchmark, and which items match."""
    index = PositionalIndex(
        spark, output or f"{create_scratch_dir(spark, 'index').url}/segments"
    )
    report = detect_contamination(
        index.build(_texts(spark, data_dir)),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on 80% of the labels."""
    docs = _texts(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their permitted use and the ids of the matching sentences."""
    list_cols = [
        F.array_join(name, ",").alias(name) for name in ("licences", "sentence_ids")
    ]
    return scan_licences(_texts(spark, data_dir)).select("doc_id", "use", *list_cols)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    held_out = _in_fold(2, of=4)
    model = train_language_identifier(
        read_corpus_table(spark, data_dir).filter(~held_out)
    )
    return model.predict(_texts(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source outlier check."""
    return assess_quality(read_corpus_table(spark, data_dir))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-log-likelihood and perplexity under a model trained on the same corpus."""
    docs = _texts(spark, data_dir)
    return train_masked_model(docs).score(docs)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
