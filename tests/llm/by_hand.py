"""Brute-force reference implementations of the corpus operators, in plain Python."""

import re
from collections import Counter, defaultdict


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def index_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def word_ngrams(words: list[str], size: int) -> list[tuple]:
    """Return all n-grams of ``size`` words. A shorter, non-empty input yields a single n-gram of all its words."""
    return [
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def shingles(text: str | None, size: int) -> frozenset:
    return frozenset(word_ngrams(spaced_words(lower_ascii(text)), size))


def connected_components(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, int]:
    """Map each document to the smallest id in its connected component, using pairwise Jaccard similarity."""
    shingle_sets = {
        doc_id: frozenset(map(hash, shingles(text, shingle_size)))
        for doc_id, text in texts.items()
    }
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    ids_by_size = sorted(
        (doc_id for doc_id in shingle_sets if shingle_sets[doc_id]),
        key=lambda doc_id: len(shingle_sets[doc_id]),
    )
    for i, left_id in enumerate(ids_by_size):
        for right_id in ids_by_size[i + 1 :]:
            if 100 * len(shingle_sets[left_id]) < 80 * len(shingle_sets[right_id]):
                break
            overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
            if 100 * overlap >= 80 * (
                len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
            ):
                min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
                parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in texts}


def benchmark_overlaps(
    texts: list[str | None], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each text's word count, number of words covered by benchmark n-grams, and matching item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(index_words(text), ngram_size):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    overlaps = []
    for words in map(index_words, texts):
        matched_positions, item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    item_ids |= ids
        overlaps.append(
            (
                len(words),
                len(matched_positions),
                tuple(sorted(map(str, item_ids - {None}))),
            )
        )
    return overlaps


def counts(text: str | None) -> tuple:
    """Count words, characters in words, symbols, duplicate lines and words covered by duplicate 8-grams."""
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = word_ngrams(words, 8) if len(words) >= 8 else []
    ngram_counts = Counter(ngrams)
    duplicate_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(duplicate_positions),
    )
