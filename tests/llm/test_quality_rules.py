"""Tests for the quality rules: counts, thresholds and the physical plan."""

import re
from collections import Counter

import pytest

from kerbflow.llm import queries
from kerbflow.llm.quality_rules import Rule, check_quality, drop_low_quality
from tests.compare import get_physical_plan
from tests.llm.brute_force import quality_counts
from tests.llm.corpus import to_multiset, collect_by_doc_id, documents, prose, read


def test_counts_match_brute_force(spark, corpus_dir):
    expected = Counter()
    for doc_id, text in read(corpus_dir, "documents", "doc_id", "text"):
        n_words, *_, n_repeat_words = counts = quality_counts(text)
        expected[
            doc_id, *counts, n_words < 10 or 100 * n_repeat_words > 20 * n_words
        ] += 1
    report = queries.quality_verdicts(spark, corpus_dir)
    assert to_multiset(report.drop("kept", "failed_rules")) == expected
    assert report.filter("kept AND base_failed").isEmpty()


def test_keeps_high_quality_and_drops_low_quality_documents(spark, typical_corpus):
    labels = dict(read(typical_corpus, "labels", "doc_id", "quality"))
    report = queries.quality_verdicts(spark, typical_corpus).collect()
    high_quality_kept = [
        row.kept
        for row in report
        if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in report if labels.get(row.doc_id) == 0]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.05 * len(low_quality_kept)


def test_each_rule_flags_only_its_own_violation():
    lines = [prose(seed, 12) for seed in range(8)]
    cases = {
        prose(0, 9): ["too_short"],
        prose(0, 10): [],
        f"a b c d e {prose(0, 40)} a b c d e": [],
        f"a b c d e {prose(0, 39)} a b c d e": ["repetitive"],
        " ".join(f"{'x' * 20}{n}" for n in range(12)): ["odd_word_length"],
        " ".join(f"{word} {word}" for word in prose(0, 9).split()): ["stuttering"],
        prose(0, 20).replace(" ", "# "): ["many_symbols"],
        f"{prose(0, 20)} {' '.join(map(str, range(100, 120)))}": ["few_letters"],
        " ".join(f"word{n}" for n in range(50)): ["few_stop_words"],
        "\nok\nok\n".join(lines): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["mostly_bullets"],
        "...\n".join(lines): ["cut_off_lines"],
    }
    assert collect_by_doc_id(check_quality(documents(*cases)), "failed_rules") == list(
        cases.values()
    )


def test_custom_rules_replace_defaults():
    docs = documents("one", "one two", None)
    assert collect_by_doc_id(
        check_quality(docs, [Rule("long", "n_words", high=1)]), "kept"
    ) == [1, 0, 1]
    assert collect_by_doc_id(check_quality(docs, []), "kept") == [True] * 3
    with pytest.raises(ValueError, match="unknown measures"):
        check_quality(docs, [Rule("typo", "n_wrods", low=1)])


def test_filter_plan_has_no_shuffle_or_python_udf_and_tokenizes_once(
    spark, typical_corpus
):
    plan = get_physical_plan(
        drop_low_quality(queries.read_table(spark, typical_corpus, "documents"))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)
    assert plan.count(r", \S+, 0)") == 1
