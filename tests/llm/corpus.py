"""Small test corpora. All texts are synthetic."""

import random
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tests.support import create_df
from tillhouse.schemas import BIGINT, layout
from tillhouse.sources.tables import get_table_path

DOCUMENTS_SCHEMA = layout(
    doc_id=BIGINT,
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=BIGINT,
)
BENCHMARK_SCHEMA = layout(item_id=BIGINT, text=StringType())
# Column names that collide with those the operators use, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "doc_rank",
        "text_hash",
        "digest",
        "count",
        "group",
        "known",
        "rest",
        "stays",
        "_salt",
        "_word",
        "_0",
    ),
    *(
        "n_words",
        "n_tokens",
        "token_ids",
        "score",
        "rate",
        "toxic",
        "label",
        "use",
        "kept",
        "origin",
        "a.b`c",
    ),
]


def generate_text(
    seed: int, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate random words separated by spaces, punctuation and line breaks."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = "".join(rng.choices(string.ascii_lowercase, k=7))
    return " ".join(words)


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from a dict of texts keyed by id, or from an iterable with ids starting at 0."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df(
        spark, [document(*pair) for pair in id_text_pairs], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(get_table_path(data_dir, table_name)).to_pylist()
    ]


MIXED_TEXT = "Zoë's cafÉ, ΟΔΟΣ. 漢字。\U0001f600\u00a0x\x1c\x00y e\u0301, <|endoftext|>\n\n  it'll do.-"
# Covers nulls in every column, blank and very long texts, non-Latin scripts, a duplicate row and an id with two texts.
EDGE_CASE_ROWS = [
    document(1, None),
    document(2, ""),
    document(3, " \t\r\n\x0b\x0c "),
    document(4, "One"),
    document(5, MIXED_TEXT, None, None),
    document(6, generate_text(6, 40_000)),
    document(7, generate_text(7, 80)),
    document(7, generate_text(7, 80)),
    document(8, generate_text(8, 80), source=None),
    document(8, generate_text(9, 80), lang=None),
    document(None, generate_text(10, 80)),
    document(None, None, None, None),
    document(-9, "ab " * 500),
]
