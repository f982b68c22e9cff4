"""Detect and drop training documents that overlap with a benchmark, using a positional index of the corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import DOC_KEY, without
from tillhouse.llm.positional_index import PositionalIndex
from tillhouse.session import pin, create_scratch_dir

WINDOW_WORDS = 10

_ROW_KEY = ["segment", "slot"]


def detect_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each indexed row.

    ``n_hit`` counts the words covered by a match of ``window_words`` consecutive words of a benchmark item, or of
    the whole item if it is shorter. ``item_ids`` holds the distinct ids of the matched items, sorted as strings;
    items with a null id count towards ``n_hit`` but are not listed. Null texts are treated as empty in both the
    corpus and the benchmark. Duplicate rows and rows with a null id are reported individually.
    """
    preceding_matches = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_newly_covered = F.greatest(
        F.col("stop") - F.greatest("start", F.max("stop").over(preceding_matches)),
        F.lit(0),
    )
    match_stats = (
        index.search(benchmark, window_words, slop)
        .withColumn("newly_hit", n_newly_covered)
        .groupBy(*_ROW_KEY)
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(match_stats, _ROW_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "n_hit IS NOT NULL AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the documents that :func:`detect_contamination` would flag, using a temporary index."""
    with create_scratch_dir(docs.sparkSession, "index") as scratch_dir:
        index = PositionalIndex(docs.sparkSession, f"{scratch_dir.url}/segments").build(
            docs
        )
        matched_rows = (
            index.search(benchmark, window_words, slop).select(_ROW_KEY).distinct()
        )
        contaminated_keys = pin(
            index.documents().join(matched_rows, _ROW_KEY).select(DOC_KEY).distinct()
        )
    return without(docs, contaminated_keys)
