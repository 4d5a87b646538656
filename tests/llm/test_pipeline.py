"""Test each pipeline stage against its operator's reference result for the same input."""

from collections import Counter

import pytest

import corpus_pipeline
from kerbflow.llm.quality_rules import check_quality
from kerbflow.llm.queries import read_table
from tests.llm import brute_force
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    BENCHMARK_PASSAGE,
    to_multiset,
    replace_random_words,
    prose,
    read,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(params=["odd", "empty"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture
def rows(corpus_dir) -> list[tuple]:
    return read(corpus_dir, "documents", "doc_id", "text")


@pytest.fixture
def kept_by(spark, corpus_dir):
    """Provide a function that runs a stage and returns its (doc_id, text) rows as a multiset.

    The function also asserts that the stage preserves every input column.
    """

    def run_stage(stage: str) -> Counter:
        docs = read_table(spark, corpus_dir, "documents")
        result = STAGES[stage](spark, docs, corpus_dir)
        assert result.dtypes == docs.dtypes
        output = result.collect()
        assert all(row[name] == name for row in output for name in CLASHING_COLUMNS)
        assert all(
            row.n_chars == (None if row.text is None else len(row.text))
            for row in output
        )
        return Counter((row.doc_id, row.text) for row in output)

    return run_stage


def test_drops_documents_failing_quality_rules(spark, corpus_dir, kept_by):
    quality_report = check_quality(read_table(spark, corpus_dir, "documents"))
    kept_ids = Counter((doc_id,) for doc_id, _ in kept_by("quality_rules").elements())
    assert kept_ids == to_multiset(quality_report.filter("kept"), "doc_id")


def test_removes_duplicate_lines(rows, kept_by):
    assert kept_by("line_dedup") == Counter(brute_force.deduplicate_lines(rows))


def test_keeps_one_row_per_near_duplicate_group(rows, kept_by):
    fingerprints = {row: brute_force.simhash(row[1]) for row in rows}
    groups = brute_force.simhash_groups(fingerprints.values(), 4)
    first_row_by_group = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        first_row_by_group.setdefault(min(groups[fingerprints[row]]), row)
    assert kept_by("simhash_near_dedup") == Counter(first_row_by_group.values())


def test_drops_contaminated_documents(corpus_dir, rows, kept_by):
    items = read(corpus_dir, "benchmark", "item_id", "text")
    matches = brute_force.find_ngram_matches([text for _, text in rows], items, 13)
    expected = [
        row
        for row, (positions, _) in zip(rows, matches)
        if not positions or 20 * len(positions) < len(brute_force.terms(row[1]))
    ]
    assert kept_by("benchmark_decontamination") == Counter(expected)


def test_every_row_is_encoded(spark, corpus_dir, rows):
    encoded = STAGES["bpe_encoding"](
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    actual = Counter((row.doc_id, row.n_tokens > 0) for row in encoded.collect())
    assert actual == Counter(
        (doc_id, bool(brute_force.words(text))) for doc_id, text in rows
    )


def test_end_to_end_run_applies_every_stage(spark, tmp_path):
    footer = prose(9, 20)
    texts = {
        "clean": f"{prose(1, 200)}\n{footer}",
        "with a repeated line": f"{prose(2, 200)}\n{replace_random_words(footer, 0)}",
        "too short": "just this",
        "copy in capitals": f"{prose(1, 200)} {footer}".upper(),
        "quoting the benchmark": f"{prose(3, 100)} {BENCHMARK_PASSAGE}",
        "missing": None,
    }
    data_dir = write_corpus(
        tmp_path, list(enumerate(texts.values())), [(0, BENCHMARK_PASSAGE)], []
    )
    decoded = {
        row.doc_id: row.decoded
        for row in corpus_pipeline.run(spark, data_dir).collect()
    }
    words = {
        i: text.replace(" ", "").replace("</w>", " ").split()
        for i, text in decoded.items()
    }
    assert words == {0: texts["clean"].split(), 1: prose(2, 200).split()}
