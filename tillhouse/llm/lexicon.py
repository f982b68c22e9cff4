"""Weighted lexicon matching with Aho-Corasick, on text normalised to undo common obfuscations."""

import re
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cached_property

import ahocorasick
import numpy as np

# Maps Cyrillic and Greek homoglyphs to their Latin equivalents.
HOMOGLYPHS = dict(zip("авекмнорстухѕіјԁ", "abekmhopctyxsijd"))
HOMOGLYPHS |= dict(zip("αβεικνορτυχ", "abeikvoptux"))
# Maps leetspeak digits and symbols to the letters they represent.
LEET_SUBSTITUTIONS = str.maketrans("0134578@$!", "oieastbasi")

_LEET_PATTERN = re.compile(r"[0-9@$!]+")
_BLANK, _NOTHING = ord(" "), 0


class TextNormaliser:
    """Normalises text to lowercase words, separated and padded by single spaces.

    Removes invisible characters and leftover combining marks, maps homoglyphs to Latin, and maps ``l`` to ``i``
    because ``1`` can represent either. Leetspeak inside a word is decoded. Standalone numbers are preserved, as are
    accents, which in many languages are the only difference between a benign word and an offensive one.
    """

    def __init__(self):
        self._folded = np.full(0x110000, -1, np.int32)

    def __call__(self, text: str) -> str:
        code_points = np.frombuffer(
            unicodedata.normalize("NFC", f" {text} ").encode("utf-32-le"), "<i4"
        )
        folded = self._folded.take(code_points)
        if folded.min() < 0:
            for code_point in np.unique(code_points[folded < 0]):
                self._folded[code_point] = _normalise_character(chr(code_point))
            folded = self._folded.take(code_points)
        normalised = folded[folded != _NOTHING].tobytes().decode("utf-32-le")
        normalised = _LEET_PATTERN.sub(_decode_leetspeak, normalised)
        while "  " in normalised:
            normalised = normalised.replace("  ", " ")
        return normalised


def _normalise_character(character: str) -> int:
    if unicodedata.category(character) in ("Mn", "Me", "Cf"):
        return _NOTHING
    base = unicodedata.normalize("NFKC", character).lower()[0]
    if character in "@$!" or (
        unicodedata.category(character)[0] in "LMN" and not base.isspace()
    ):
        return ord(HOMOGLYPHS.get(base, base).replace("l", "i"))
    return _BLANK


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a run of digits and symbols in context. At a word boundary, ``!`` and ``@`` count as punctuation."""
    at_word_start = run.string[run.start() - 1] == " "
    at_word_end = run.string[run.end()] == " "
    symbols = (
        run[0].lstrip("@!" if at_word_start else "").rstrip("@!" if at_word_end else "")
    )
    if at_word_end and symbols.endswith("$$$"):
        symbols = symbols.rstrip("$")
    return (
        symbols.strip("$")
        if at_word_start and at_word_end
        else symbols.translate(LEET_SUBSTITUTIONS)
    )


class Lexicon:
    """Weighted words and phrases, with an allowlist of ``exceptions`` that suppress the matches they contain.

    Entries match whole words. A trailing ``*`` makes an entry a prefix match.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        self.weights = dict(weights)
        self.exceptions = tuple(exceptions)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "exceptions": self.exceptions}

    def scan(self, text: str) -> tuple[list[str], int]:
        """Return the matched entries (the highest-weighted one per start position) and the text's word count."""
        normalised = self._fold(text)
        raw_matches = self._automaton.iter(normalised) if len(self._automaton) else ()
        matches = sorted(
            (end - length, -weight, end, entry)
            for end, (length, weight, entry) in raw_matches
        )
        hits, exception_end = {}, -1
        for start, neg_weight, end, entry in matches:
            if neg_weight == -np.inf:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                hits.setdefault(start, entry)
        return list(hits.values()), normalised.count(" ") - 1

    @cached_property
    def _fold(self) -> TextNormaliser:
        return TextNormaliser()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in (
            self.weights | dict.fromkeys(self.exceptions, np.inf)
        ).items():
            pattern = (
                self._fold(entry).rstrip() if entry.endswith("*") else self._fold(entry)
            )
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), weight, entry))
        automaton.make_automaton()
        return automaton
