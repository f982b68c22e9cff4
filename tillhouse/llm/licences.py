"""Detect licences by sentence matching (German et al., "A sentence-matching method for automatic license
identification of source code files", 2010), using built-in Spark expressions and no shuffle.

Each text is split into sentences. Those containing a legal or pattern keyword are normalised and mapped to the
ids in :data:`~tillhouse.llm.licence_rules.SENTENCE_PATTERNS`. The id sequence is then matched against the ordered
:data:`~tillhouse.llm.licence_rules.RULES`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import let, repartition_if_small, text_or_empty
from tillhouse.llm.licence_rules import (
    SENTENCE_KEYWORD_PATTERN,
    LEGAL_KEYWORD_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    SPELLING_REPLACEMENTS,
    USE_CATEGORIES,
    LicenceRule,
)

UNKNOWN = "Unknown"

# Matches a mid-sentence line break, e.g. after a comma or before a line starting with a lowercase letter or bracket.
# Comment markers at the start of the continuation line are included in the match.
_LINE_WRAP = r"\r?\n[ \t]*+(?:[#*;%]++|//++|--)?+[ \t]*+"
_SOFT_BREAK = rf"{_LINE_WRAP}(?=[a-z0-9(\"])|(?<=,|\b(?:the|of|to|a|under|by|GNU|General|Public|Free|Software)){_LINE_WRAP}"
_SENTENCE_END = r"(?i)[.!?:](?<!\bv\.|identifier:|licen[cs]e:)\s|\n"


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
) -> DataFrame:
    """Add ``sentence_ids``, ``licences`` (distinct, in text order) and ``use`` (their most restrictive category).

    Rules are applied in order and consume the sentences they match, so BSD-3-Clause is not also reported as
    BSD-2-Clause. Unrecognised sentences may appear between those of a rule. ``use`` is ``unknown`` if legal
    sentences are present but no rule matches, and ``none`` if there are no legal sentences, as in a null or empty
    text. Rows are processed independently, so null and duplicate ids pass through.
    """
    scanned = repartition_if_small(docs).withColumn(
        "sentence_ids", _match_sentences(text_or_empty(), sentence_patterns)
    )
    scanned = scanned.withColumn(
        "licences", _match_licences(F.col("sentence_ids"), rules)
    )
    use = F.when(F.size("sentence_ids") == 0, "none")
    for category in reversed(USE_CATEGORIES):
        if licences := [rule.licence for rule in rules if rule.use == category]:
            use = use.when(F.arrays_overlap("licences", F.lit(licences)), category)
    return scanned.withColumn("use", use.otherwise("unknown"))


def normalise(sentence: Column) -> Column:
    """Lowercase a sentence, strip punctuation and replace known variant spellings with their canonical form."""
    sentence = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}©+]+", " ")
    for pattern, replacement in SPELLING_REPLACEMENTS.items():
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_sentences(text: Column, sentence_patterns: Mapping[str, str]) -> Column:
    def has_legal_keyword(column: Column) -> Column:
        return column.rlike(LEGAL_KEYWORD_PATTERN)

    def is_candidate(column: Column) -> Column:
        return has_legal_keyword(column) | column.rlike(SENTENCE_KEYWORD_PATTERN)

    def find_first_match(sentence: Column) -> Column:
        return F.coalesce(
            *[
                F.when(sentence.rlike(pattern), sentence_id)
                for sentence_id, pattern in sentence_patterns.items()
            ],
            F.lit(None),
        )

    def classify_sentence(sentence: Column) -> Column:
        return F.coalesce(
            let(normalise(sentence), find_first_match),
            F.when(has_legal_keyword(sentence), UNKNOWN),
        )

    candidates = F.filter(
        F.split(F.regexp_replace(text, _SOFT_BREAK, " "), _SENTENCE_END), is_candidate
    )
    sentence_ids = F.filter(
        F.transform(candidates, classify_sentence),
        lambda sentence_id: sentence_id.isNotNull(),
    )
    return F.when(is_candidate(text), sentence_ids).otherwise(F.array())


def _match_licences(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    sequence = F.concat(
        F.lit(" "), F.array_join(F.array_remove(sentence_ids, UNKNOWN), " "), F.lit(" ")
    )
    for rule in rules:
        step_patterns = [
            f"(?: (?:{step.rstrip('?')})){'?' * step.endswith('?')}"
            for step in rule.sentences.split()
        ]
        sequence = F.regexp_replace(
            sequence, "".join(step_patterns) + "(?= )", f" <{rule.licence}>"
        )
    licences = F.array_distinct(F.regexp_extract_all(sequence, F.lit("<([^>]+)>")))
    return F.when(F.size(sentence_ids) > 0, licences).otherwise(F.array())
