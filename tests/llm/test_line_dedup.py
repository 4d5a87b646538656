"""Tests for fuzzy line deduplication: Jaccard similarity, LSH banding and which line is kept."""

import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbflow.llm import buckets, queries
from kerbflow.llm.banding import find_candidate_buckets
from kerbflow.llm.line_dedup import dedupe_lines
from kerbflow.llm.minhash import LineSimilarity
from kerbflow.llm.prefix_filter import rare_shingles
from kerbflow.llm.steps import stored_steps
from tests.llm.brute_force import deduplicate_lines, jaccard, shingles
from tests.llm.corpus import (
    to_multiset,
    collect_by_doc_id,
    documents,
    replace_random_words,
    prose,
    read,
)


@pytest.fixture(scope="module")
def typical_corpus(data_root) -> str:
    """Use a corpus small enough to find all similar line pairs in pure Python."""
    return str(data_root / "sf0.001")


def test_report_matches_exact_similarity_join(spark, corpus_dir):
    expected = deduplicate_lines(read(corpus_dir, "documents", "doc_id", "text"))
    assert to_multiset(
        queries.deduplicated_lines(spark, corpus_dir), "doc_id", "text"
    ) == Counter(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab \x00é字\U0010ffff", min_size=1, max_size=14), min_size=1, max_size=6
    )
)
def test_jaccard_is_exact_for_arbitrary_characters(lines):
    expected = [[jaccard(shingles(a), shingles(b)) for b in lines] for a in lines]
    matrices = LineSimilarity().jaccard(lines * 2, [len(lines)] * 2)
    assert [matrix.tolist() for matrix in matrices] == [expected] * 2


def test_jaccard_is_exact_for_very_long_lines():
    line = " ".join(map(str, range(20_000)))
    lines = [line, replace_random_words(line, 0, 500)]
    (matrix,) = LineSimilarity().jaccard([*lines, "a third"], [3])
    assert matrix[0, 1] == jaccard(*map(shingles, lines))


def test_banding_has_high_recall_near_threshold_and_few_false_positives():
    pairs = [
        (prose(seed, 40), replace_random_words(prose(seed, 40), seed, 3))
        for seed in range(3000)
    ]
    borderline_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.82
    ]
    left, right = (LineSimilarity().band_keys(side) for side in zip(*borderline_pairs))
    assert len(borderline_pairs) > 300
    assert (left == right).any(axis=1).mean() >= 0.99
    assert (left[1:] == right[:-1]).any(axis=1).mean() <= 0.01


def test_large_bucket_is_complete_regardless_of_sharding(spark):
    texts = [replace_random_words(prose(0), seed) for seed in range(200)] + [
        prose(n) for n in range(1, 50)
    ]
    lines = documents(*texts).selectExpr("xxhash64(text) AS line_hash", "text AS line")
    with stored_steps(spark) as store:
        unsharded, sharded = (
            to_multiset(
                find_candidate_buckets(
                    df, len(texts), LineSimilarity(), store, entries_per_shard
                )
            )
            for df, entries_per_shard in [
                (lines.coalesce(1), 10**6),
                (lines.repartition(7), 400),
            ]
        )
    assert sharded == unsharded
    assert len({line_hash for _, line_hash in unsharded}) == 200


def test_threshold_is_inclusive_and_transitive_duplicates_keep_first_line():
    letters = "abcdefghijklmnopqrstuvwxyz"
    chain = [letters[start : start + 13] for start in range(3)]
    assert [jaccard(shingles(chain[0]), shingles(line)) for line in chain[1:]] == [
        0.8,
        7 / 11,
    ]
    dissimilar = [letters.upper()[start : start + 12] for start in range(2)]
    docs = documents(
        f"{chain[2]}\n{dissimilar[0]}",
        f"{chain[0]}\n\n{dissimilar[1]}\n{chain[1]}",
        chain[2],
    )
    deduplicated = dedupe_lines(docs, LineSimilarity(bands=60, band_rows=2)).cache()
    assert collect_by_doc_id(deduplicated, "removed_lines") == [[], [0, 3], [0]]
    assert collect_by_doc_id(deduplicated, "text")[1:] == [f"\n{dissimilar[1]}", ""]


def test_finds_all_duplicates_when_buckets_exceed_tile_size():
    texts = [
        replace_random_words(prose(seed % 2, 24), seed, 1 + seed % 3)
        for seed in range(120)
    ]
    deduplicated = dedupe_lines(
        documents(*texts), LineSimilarity(bands=30, band_rows=3), tile_size=2
    )
    expected = deduplicate_lines(list(enumerate(texts)))
    assert 10 < sum(text == "" for _, text in expected) < 110
    assert to_multiset(deduplicated, "doc_id", "text") == Counter(expected)


def test_similar_lines_share_anchor_shingle_for_any_length_and_characters(spark):
    rng = random.Random(0)
    base_text = "".join(rng.choices("abc \r\x00é字\U0001f600", k=60))
    lines = list(
        {base_text[rng.randrange(8) :][: rng.randrange(1, 50)] for _ in range(400)}
    )
    with stored_steps(spark) as store:
        nodes = spark.createDataFrame(list(enumerate(lines)), "node long, value string")
        rows = rare_shingles(nodes, LineSimilarity(), store).collect()
    keys, anchors = defaultdict(set), defaultdict(set)
    for node, key, is_anchor in rows:
        keys[node].add(key)
        if is_anchor:
            anchors[node].add(key)

    shingle_sets = list(map(shingles, lines))
    pairs = combinations(range(len(lines)), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    assert len(similar_pairs) > 1000
    assert all(keys[a] & anchors[b] or keys[b] & anchors[a] for a, b in similar_pairs)


def test_deduplicates_templated_lines_without_all_pairs_comparison(monkeypatch):
    rng = random.Random(0)
    codes = ["".join(rng.choices(string.ascii_letters, k=9)) for _ in range(600)]
    codes += [f"{code[:-1]}!" for code in codes[:20]]
    texts = [
        f"Your parcel has left our depot and travels under the code {code}"
        for code in codes
    ]
    tile_row_counts = []
    original_links = buckets._links

    def links_spy(tiles, verify):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, verify)

    monkeypatch.setattr(buckets, "_links", links_spy)
    deduplicated = dedupe_lines(documents(*texts), tile_size=4)
    expected = deduplicate_lines(list(enumerate(texts)))
    assert 20 <= sum(text == "" for _, text in expected) < 100
    assert to_multiset(deduplicated, "doc_id", "text") == Counter(expected)
    within_chunks, across_chunks = tile_row_counts
    assert across_chunks < 5 * within_chunks
