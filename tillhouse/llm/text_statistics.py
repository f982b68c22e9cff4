"""Text statistics computed with built-in Spark expressions, without a shuffle."""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import let, text_or_empty

REPEAT_WINDOW = 8
STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_marks",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS, _MARKS = "#*$%&|<>", "!?"


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the following count columns, all 0 for null or empty text. Words are delimited by ASCII whitespace.

    ``n_words``, ``word_chars``
        Number of words and their total length in code points.
    ``n_symbols``, ``n_marks``, ``n_capitals``
        Number of characters in ``#*$%&|<>``, ``!?`` and A-Z, respectively.
    ``n_lines``, ``n_dup_lines``
        Number of non-blank lines, and how many of them duplicate an earlier line.
    ``n_repeat_words``
        Number of words covered by eight-word windows that occur more than once, including the first occurrence.
    """
    text = text_or_empty()
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        F.regexp_replace(
            text, f"[^{_SYMBOLS}{_MARKS}{string.ascii_uppercase}]+", ""
        ).alias("signs"),
    )
    # Use a generator so that the statistics are evaluated once, however many downstream expressions reference them.
    return docs.drop(*STATISTIC_COLUMNS).select(
        "*", F.inline(F.transform(F.array(parts), _counts))
    )


def _counts(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    filtered_chars = parts["signs"]

    def count_chars(characters: str) -> Column:
        return F.length(F.regexp_replace(filtered_chars, f"[^{characters}]+", ""))

    stats = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars(_SYMBOLS),
        "n_marks": count_chars(_MARKS),
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            _may_have_repeated_window(words), _count_repeated_words(words)
        ).otherwise(0),
    }
    return F.struct(
        *[stats[name].cast("long").alias(name) for name in STATISTIC_COLUMNS]
    )


def _may_have_repeated_window(words: Column) -> Column:
    """Check for duplicate window hashes to cheaply rule out most texts. Each step doubles the window width."""

    def double_window(hashes: Column, width: int) -> Column:
        def hash_pairs(parts: Column) -> Column:
            return F.zip_with(
                parts,
                F.slice(parts, width + 1, F.size(parts)),
                lambda a, b: F.xxhash64(a, b),
            )

        return let(hashes, hash_pairs)

    window_hashes = reduce(
        double_window,
        [2**step for step in range(REPEAT_WINDOW.bit_length() - 1)],
        words,
    )
    return (F.size(words) > REPEAT_WINDOW) & (
        F.size(F.array_distinct(window_hashes)) < F.size(words)
    )


def _count_repeated_words(words: Column) -> Column:
    def build_window(start: Column) -> Column:
        # Avoid ``slice``: inside a lambda it copies the whole array on every call.
        window = F.array_join(
            F.array(*[F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]),
            " ",
        )
        return F.struct(window.alias("window"), start.alias("start"))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_window
    )
    return let(
        let(F.sort_array(windows), _duplicate_window_starts), _count_covered_words
    )


def _duplicate_window_starts(sorted_windows: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            F.get(sorted_windows, i - 1)["window"],
            F.get(sorted_windows, i + 1)["window"],
        )

    return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)
