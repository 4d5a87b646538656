"""Tests for exact and fuzzy matching of license notices."""

import random
from collections import Counter

import pytest

from kerbflow.llm import queries
from kerbflow.llm.licenses import NOTICES, Notice, find_notices
from tests.llm.brute_force import edit_distance, terms
from tests.llm.corpus import to_multiset, collect_by_doc_id, documents, read

BASE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def test_exact_mentions_match_brute_force_scan(spark, corpus_dir):
    expected = Counter()
    for doc_id, text in read(corpus_dir, "documents", "doc_id", "text"):
        words = terms(text)
        matches = {
            start: BASE_LABELS[phrase]
            for start in range(len(words))
            for size in (2, 3)
            if (phrase := " ".join(words[start : start + size])) in BASE_LABELS
        }
        bounds = min(matches, default=None), max(matches, default=None)
        expected[
            doc_id,
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted({*matches.values()})),
        ] += 1
    report = queries.license_notices(spark, corpus_dir).cache()
    assert to_multiset(report, *report.columns[:6]) == expected
    for row in report.collect():
        assert {*row.base_labels.split(",")} <= {*row.labels.split(","), ""}
        assert row.score == 1 if row.n_base else 0 <= row.score <= 1


def test_span_offsets_refer_to_original_text():
    text = (
        "Ünïcode 🛵!  Under the MIT\n -- Licence; see GNU Lesser Genral Public License."
    )
    (matches,) = collect_by_doc_id(find_notices(documents(text)), "notices")
    actual = [(m.label, m.edits, m.first_word, text[m.start : m.end]) for m in matches]
    assert actual == [
        ("mit", 1, 4, "MIT\n -- Licence"),
        ("lgpl", 1, 8, "Lesser Genral Public License"),
        ("gpl", 1, 9, "Genral Public License"),
    ]


def add_typos(phrase: str, n_edits: int, rng: random.Random) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(phrase) + 1)
        n_removed = rng.randrange(2)
        phrase = (
            phrase[:pos]
            + rng.choice(["", "e", "l", "é", " "])
            + phrase[pos + n_removed :]
        )
    return phrase


def test_finds_minimum_edit_distance_for_typos_at_any_position():
    rng = random.Random(0)
    # Inject typos into the notices, deliberately exceeding max_edits in some cases.
    cases = [
        (notice, add_typos(notice.phrase, rng.randrange(notice.max_edits + 2), rng))
        for notice in NOTICES * 40
    ]
    texts = [
        rng.choice(["", "a "]) + phrase + rng.choice(["", " b"]) for _, phrase in cases
    ]
    results = collect_by_doc_id(find_notices(documents(*texts)), "notices")
    for (notice, _), text, matches in zip(cases, texts, results):
        words = terms(text)
        spans = (" ".join(words[a:b]) for b in range(len(words) + 1) for a in range(b))
        candidates = (
            s for s in spans if abs(len(s) - len(notice.phrase)) <= notice.max_edits
        )
        distances = (edit_distance(s, notice.phrase) for s in candidates)
        expected = min(
            (edits for edits in distances if edits <= notice.max_edits), default=None
        )
        actual = min(
            (m.edits for m in matches if m.phrase == notice.phrase), default=None
        )
        assert actual == expected, text


def test_custom_notices_are_normalised_and_allow_overlapping_matches():
    (matches,) = collect_by_doc_id(
        find_notices(documents("ha ha ha"), [Notice("x", "Ha-HA", 1)]), "notices"
    )
    assert [(m.first_word, m.last_word, m.edits) for m in matches] == [
        (0, 1, 0),
        (1, 2, 0),
    ]
    with pytest.raises(ValueError, match="longer than the edits"):
        find_notices(documents(""), [Notice("x", "ab", 2)])
