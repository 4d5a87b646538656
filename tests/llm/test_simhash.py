"""Tests for SimHash near-duplicate grouping and the underlying union-find and tiling."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbflow.llm import queries
from kerbflow.llm.components import EDGE_SCHEMA, connected_components
from kerbflow.llm.simhash import close_pairs, near_duplicate_groups, variant_masks
from kerbflow.llm.steps import stored_steps
from tests.llm import brute_force
from tests.llm.corpus import to_multiset, documents, replace_random_words, prose, read


def expected_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    groups = brute_force.simhash_groups((fp for _, fp in fingerprints), 4)

    def get_min_doc_id(group: set[int]) -> int | None:
        return min(
            (i for i, fp in fingerprints if fp in group and i is not None), default=None
        )

    return [
        (doc_id, f"{fp:016x}", get_min_doc_id(groups[fp]))
        for doc_id, fp in fingerprints
    ]


def test_report_matches_all_pairs_comparison(spark, corpus_dir):
    expected = expected_components(read(corpus_dir, "documents", "doc_id", "text"))
    assert to_multiset(queries.simhash_components(spark, corpus_dir)) == Counter(
        expected
    )


@given(st.sets(st.integers(0, 63), max_size=9))
def test_fingerprints_within_hamming_distance_share_variant(flipped):
    difference = sum(1 << bit for bit in flipped)
    assert any(difference & mask == 0 for mask in variant_masks(len(flipped)))


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_close_pairs_match_brute_force_for_small_and_large_tiles(distance):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(3)]
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(700)
    ]
    fingerprints = [rng.choice(centres) ^ mask for mask in masks]
    offsets = [0, 1, 40, 400, 464, 700]
    signed = pa.array(np.array(fingerprints, np.uint64).view(np.int64))
    pair_batches = close_pairs(signed, np.array(offsets), distance)
    assert {
        (min(pair), max(pair)) for batch in pair_batches for pair in zip(*batch)
    } == {
        (a, b)
        for tile in pairwise(offsets)
        for a, b in combinations(range(*tile), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    }


def test_finds_all_duplicates_when_buckets_exceed_tile_size():
    texts = [
        replace_random_words(prose(seed % 2, 150), seed, 1 + seed % 3)
        for seed in range(160)
    ]
    expected = [
        (i, group_id) for i, _, group_id in expected_components(list(enumerate(texts)))
    ]
    assert 10 < len({group_id for _, group_id in expected}) < 150
    groups = near_duplicate_groups(documents(*texts), tile_size=2)
    assert to_multiset(groups, "doc_id", "component_id") == Counter(expected)


@pytest.mark.parametrize("edges_per_shard", [40, 10_000])
def test_components_of_path_and_star_graphs_are_independent_of_sharding(
    spark, edges_per_shard
):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [*pairwise(range(-30, 30)), *pairwise(shuffled), (7, 7), (8, 9)]
    edges += [(999, leaf) for leaf in range(200, 260)]
    groups = brute_force.components({node for edge in edges for node in edge}, edges)
    expected = Counter(
        (node, min(group)) for node, group in groups.items() if node != min(group)
    )
    with stored_steps(spark) as store:
        edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
        assert (
            to_multiset(connected_components(edges_df, store, edges_per_shard))
            == expected
        )
