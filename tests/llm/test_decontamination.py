"""Tests for benchmark decontamination and the underlying positional index."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

from kerbflow.llm import queries
from kerbflow.llm.decontamination import measure_contamination
from kerbflow.llm.phrase_search import find_passages
from kerbflow.llm.positional_index import PositionalIndex, build_index
from tests.compare import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    to_multiset,
    benchmark_table,
    collect_by_doc_id,
    documents,
    to_dataframe,
    prose,
    read,
)


def test_report_matches_brute_force_scan(spark, corpus_dir):
    rows = read(corpus_dir, "documents", "doc_id", "text")
    items = read(corpus_dir, "benchmark", "item_id", "text")
    matches = brute_force.find_ngram_matches([text for _, text in rows], items, 13)
    expected = Counter()
    for (doc_id, text), (positions, item_ids) in zip(rows, matches):
        n_words = len(brute_force.terms(text))
        digest = sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()
        contaminated = bool(positions) and 20 * len(positions) >= n_words
        expected[
            doc_id, n_words, len(positions), len(item_ids), digest, contaminated
        ] += 1
    assert (
        to_multiset(
            queries.benchmark_contamination(spark, corpus_dir).drop("n_near_items")
        )
        == expected
    )


def test_threshold_is_five_percent_and_matches_do_not_span_documents():
    item_words = [f"w{i}" for i in range(13)]
    item_text = " ".join(item_words)
    with_insertion = " ".join([*item_words[:6], "well", *item_words[6:]])
    docs = documents(
        f"{item_text} {prose(0, 247)}",
        f"{item_text} {prose(0, 248)}",
        " ".join(item_words[:6]),
        None,
        " ".join(item_words[6:]),
        with_insertion,
    )
    report = measure_contamination(
        build_index(docs), to_dataframe(benchmark_table([(7, item_text)]))
    ).cache()
    assert collect_by_doc_id(report, "n_hit") == [13, 13, 0, 0, 0, 0]
    assert collect_by_doc_id(report, "contaminated") == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]
    assert collect_by_doc_id(report, "near_item_ids") == [[], [], [], [], [], [7]]


def test_matches_high_frequency_terms_across_segments_and_blocks(spark, folder):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(25))) for _ in range(150)]
    items = [
        (n, " ".join(rng.choices("abcd", [9, 9, 9, 1], k=1 + n % 9))) for n in range(18)
    ]
    build_index(documents(*texts), folder.store, segment_bytes=600)
    index = PositionalIndex(spark.read.parquet(folder.path))
    passages = find_passages(
        index, to_dataframe(benchmark_table(items)), 5, slop=2, block_chars=70
    )
    assert get_physical_plan(passages).count(") FlatMapGroupsInArrow") == 1

    positions = defaultdict(set)
    exact_ids = defaultdict(set)
    near_ids = defaultdict(set)
    for passage in passages.collect():
        doc_id = passage.document.doc_id
        near_ids[doc_id].add(passage.item_id)
        if passage.is_exact:
            exact_ids[doc_id].add(passage.item_id)
            positions[doc_id].update(range(passage.first_word, passage.last_word + 1))

    for doc_id, expected in enumerate(brute_force.find_ngram_matches(texts, items, 5)):
        assert (positions[doc_id], exact_ids[doc_id]) == expected
        assert near_ids[doc_id] == {
            item_id
            for item_id, item in items
            for window in brute_force.sliding_windows(item.split(), 5)
            if brute_force.occurs_within(window, texts[doc_id].split(), 2)
        }


def test_empty_benchmark_flags_no_documents():
    report = measure_contamination(
        build_index(documents("a b", "")), to_dataframe(benchmark_table([]))
    )
    assert to_multiset(report, "n_words", "contaminated") == {
        (2, False): 1,
        (0, False): 1,
    }
