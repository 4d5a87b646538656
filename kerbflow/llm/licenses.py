"""Fuzzy detection of short license notices.

A notice allowing ``k`` edits is split into ``k + 1`` seeds, so at least one must match exactly. A
single Aho-Corasick pass finds all seeds in a text, and only the words around each hit are verified
with the ``regex`` library's bounded-error matching.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from kerbflow.llm.arrays import list_lengths
from kerbflow.llm.batches import map_texts
from kerbflow.llm.words import PUNCTUATION_TRANSLATION, normalize_texts, split_words


class Notice(NamedTuple):
    label: str
    phrase: str
    max_edits: int


# Names and opening words of common licenses. Longer phrases tolerate more edits.
NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("apache", "apache license", 1),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)

_OUTPUT_SCHEMA = """n_words long, notices array<struct<
    first_word: long, last_word: long, start: long, end: long,
    label: string, phrase: string, edits: int>>"""


class _Match(NamedTuple):
    """A match at character offsets ``[start, end)`` of the normalized, single-spaced text."""

    edits: int
    start: int
    end: int
    notice: Notice


def _resolve_overlaps(matches: set[_Match]) -> Iterator[_Match]:
    """Yield exact matches, plus fuzzy matches that overlap no better match of the same notice."""
    covered = defaultdict(set)
    for match in sorted(matches):
        span = range(match.start, match.end)
        if match.edits == 0 or covered[match.notice].isdisjoint(span):
            covered[match.notice].update(span)
            yield match


def _locate_matches(
    matches: Iterable[_Match], joined_text: str, normalized_text: str
) -> list[tuple]:
    """Map matches to word indices and character offsets in the original text, in text order."""
    spans = [word.span() for word in re.finditer("[^ ]+", normalized_text)]
    results, first_word, prev_start = [], 0, 0
    for edits, start, end, notice in sorted(matches, key=lambda match: match[1:]):
        first_word = first_word + joined_text.count(" ", prev_start, start)
        prev_start = start
        last_word = first_word + joined_text.count(" ", start, end)
        location = (first_word, last_word, spans[first_word][0], spans[last_word][1])
        results.append((*location, notice.label, notice.phrase, edits))
    return results


class _NoticeScanner:
    def __init__(self, notices: Sequence[Notice]):
        phrases = pa.array([notice.phrase for notice in notices], pa.string())
        normalized = pc.binary_join(
            split_words(normalize_texts(phrases, PUNCTUATION_TRANSLATION)), " "
        ).to_pylist()
        self._notices = [
            notice._replace(phrase=phrase)
            for notice, phrase in zip(notices, normalized)
        ]
        if not notices or any(
            len(phrase) <= edits for _, phrase, edits in self._notices
        ):
            raise ValueError(
                "give at least one notice, each longer than the edits that it allows"
            )

    @cached_property
    def _seeds(self) -> ahocorasick.Automaton:
        """Automaton mapping each seed to ``(notice, offset of the seed's last character)`` pairs."""
        entries_by_seed = defaultdict(list)
        for notice in self._notices:
            n_seeds = notice.max_edits + 1
            boundaries = [len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)]
            for start, end in pairwise(boundaries):
                entries_by_seed[notice.phrase[start:end]].append((notice, end - 1))
        automaton = ahocorasick.Automaton()
        for seed, entries in entries_by_seed.items():
            automaton.add_word(seed, entries)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _patterns(self) -> dict[Notice, list]:
        """One pattern per edit count, since a fuzzy match may not use the fewest possible edits."""
        return {
            notice: [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in self._notices
        }

    def _verify(
        self, text: str, notice: Notice, expected_start: int
    ) -> Iterator[_Match]:
        """Yield whole-word matches of ``notice`` that start near ``expected_start``."""

        def nearby_offsets(offset: int) -> range:
            radius = notice.max_edits
            return range(max(offset - radius, 0), min(offset + radius, len(text)) + 1)

        for start in nearby_offsets(expected_start):
            if start > 0 and text[start - 1] != " ":
                continue
            for end in nearby_offsets(start + len(notice.phrase)):
                if end < len(text) and text[end] != " ":
                    continue
                for edits, pattern in enumerate(self._patterns[notice]):
                    if pattern.fullmatch(text[start:end]):
                        yield _Match(edits, start, end, notice)
                        break

    def _matches(self, text: str) -> set[_Match]:
        hits = self._seeds.iter(text)
        candidates = {
            (notice, end - offset)
            for end, entries in hits
            for notice, offset in entries
        }
        return {
            match
            for candidate in candidates
            for match in self._verify(text, *candidate)
        }

    def scan(self, texts: pa.Array) -> list:
        normalized = normalize_texts(texts, PUNCTUATION_TRANSLATION)
        words = split_words(normalized)
        notices = []
        for row, joined_text in enumerate(pc.binary_join(words, " ").to_pylist()):
            matches = list(_resolve_overlaps(self._matches(joined_text)))
            notices.append(
                _locate_matches(matches, joined_text, normalized[row].as_py())
                if matches
                else []
            )
        return [list_lengths(words), notices]


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Find all whole-word matches of each notice within its maximum edit distance.

    A-Z is lowercased, and each run of non-alphanumeric ASCII characters is treated as one space.
    An edit is a character insertion, deletion or substitution. When fuzzy matches of a notice
    overlap, the one with the fewest edits is reported; ties go to the earliest, then the shortest.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_words`` and ``notices`` in
    text order. Each notice has ``first_word`` and ``last_word`` (zero-based), character offsets
    ``start`` and ``end`` (exclusive) in the original text, ``label``, ``phrase`` and ``edits``.
    Null or empty texts have no words and no notices.
    """
    return map_texts(docs, _NoticeScanner(notices).scan, _OUTPUT_SCHEMA)
