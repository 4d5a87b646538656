"""SimHash near-duplicate detection using deletion-variant signatures.

If fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment
differs in at most one bit, and matches once that bit is masked. Each fingerprint is therefore
indexed under the 64 single-wildcard variants of its segments. Fingerprints that share a variant are
joined, and their exact distance is verified. There are no false negatives, and the join keys are
longer than with ``d + 1`` exact segments.

A variant has only about 20 bits, so billions of fingerprints put thousands in every bucket. Large
buckets are self-joined again within the task, on the bits that the variant does not fix.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kerbflow.llm.arrays import (
    to_byte_buffer,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from kerbflow.llm.batches import map_texts
from kerbflow.llm.buckets import find_bucket_components
from kerbflow.llm.documents import document_key, select_documents
from kerbflow.llm.groups import salted_left_join
from kerbflow.llm.steps import stored_steps
from kerbflow.llm.words import WHITESPACE_TRANSLATION, normalize_texts, split_words
from kerbflow.operators.partitioning import ensure_parallelism
from kerbflow.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
FINGERPRINTS_PER_TILE = 65_536

_BRUTE_FORCE_LIMIT = 64
_BITS = 64
_HASH_SEED = 42


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every space-joined shingle and the shingle count per text."""
    words = split_words(normalize_texts(texts, WHITESPACE_TRANSLATION))
    n_words = list_lengths(words)
    buffer, word_starts = to_byte_buffer(
        pc.binary_join_element_wise(words.flatten(), "", " ")
    )

    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    spans = zip(
        memoryview(word_starts[shingle_starts]),
        memoryview(word_starts[shingle_ends] - 1),
    )
    hashes = (xxh64_intdigest(buffer[start:end], _HASH_SEED) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(shingle_starts)), n_shingles


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, n_shingles = _shingle_hashes(texts, shingle_words)
    hashes = hashes.view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(_BITS):
        votes = segment_sums((hashes >> bit) & 1, offsets)
        fingerprints |= (2 * votes > n_shingles).astype(np.int64) << bit
    return [fingerprints]


def _combine_masks(masks: np.ndarray) -> int:
    return int(np.bitwise_or.reduce(masks))


def _segment_masks(max_distance: int) -> list[np.ndarray]:
    """Return the signed single-bit masks of each segment."""
    return np.array_split(np.int64(1) << np.arange(_BITS), max_distance // 2 + 1)


def variant_masks(max_distance: int) -> list[int]:
    """For each bit, return the signed mask of its segment with that bit cleared."""
    return [
        _combine_masks(bits) ^ int(bit)
        for bits in _segment_masks(max_distance)
        for bit in bits
    ]


def _explode_masks(masks: list[int]) -> Column:
    return F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks)))


def _explode_variants(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    masked = fingerprints.withColumn(
        "mask", _explode_masks(variant_masks(max_distance))
    )
    return masked.withColumn("bucket", F.expr("xxhash64(mask, fingerprint & mask)"))


def _bucket_members(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    columns = {
        "node": F.col("fingerprint"),
        "value": F.col("fingerprint"),
        "weight": F.lit(1),
    }
    return (
        _explode_variants(fingerprints, max_distance)
        .withColumns(columns)
        .select("bucket", *columns)
    )


def _estimate_hot_bucket_sizes(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Compute upper bounds on hot bucket sizes by counting segments instead of all variants.

    A bucket covers two segment values, so its size is at most twice the larger of their counts.
    """
    segments = fingerprints.withColumn(
        "segment", _explode_masks([*map(_combine_masks, _segment_masks(max_distance))])
    )
    grouped = segments.groupBy(
        "segment", F.expr("fingerprint & segment").alias("fingerprint")
    )
    hot_segments = grouped.agg((2 * F.count("*")).alias("weight")).filter(
        F.col("weight") > tile_size
    )
    return _explode_variants(hot_segments, max_distance).filter(
        "(mask & segment) = mask"
    )


def _find_close_pairs_in_runs(
    fingerprints: np.ndarray, run_ends: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each fingerprint with every later one in its run, one offset at a time."""
    left, offset = np.arange(len(fingerprints)), 1
    while len(left := left[left + offset < run_ends[left]]):
        differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
            np.uint64
        )
        matches = left[np.bitwise_count(differing_bits) <= max_distance]
        yield matches, matches + offset
        offset += 1


def _find_close_pairs_in_large_tile(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Find close pairs by splitting the varying bits into ``max_distance + 2`` blocks.

    Close fingerprints must match on at least two blocks, so only those candidates are compared.
    """
    bits = np.int64(1) << np.arange(_BITS)
    varying_bits = bits[bits & _combine_masks(fingerprints ^ fingerprints[0]) != 0]
    block_masks = [
        _combine_masks(varying_bits[i :: max_distance + 2])
        for i in range(max_distance + 2)
    ]
    for mask_a, mask_b in combinations(block_masks, 2):
        keys = fingerprints & (mask_a | mask_b)
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        run_ends = np.repeat(runs[1:], np.diff(runs))
        for left, right in _find_close_pairs_in_runs(
            fingerprints[order], run_ends, max_distance
        ):
            yield order[left], order[right]


def close_pairs(
    values: pa.Array, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs within ``max_distance`` bits in each tile."""
    fingerprints = values.to_numpy()
    sizes = np.diff(offsets)
    is_small = sizes <= _BRUTE_FORCE_LIMIT
    yield from _find_close_pairs_in_runs(
        fingerprints, np.repeat(offsets[1:] * is_small, sizes), max_distance
    )
    for start, end in zip(offsets[:-1][~is_small], offsets[1:][~is_small]):
        for left, right in _find_close_pairs_in_large_tile(
            fingerprints[start:end], max_distance
        ):
            yield left + start, right + start


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = FINGERPRINTS_PER_TILE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in more than half of the text's shingle hashes, including duplicates; a tie leaves it unset.

    Returns one row per input row: ``doc_id``, ``document``, ``fingerprint`` (a signed long),
    ``component_id`` (the group's smallest non-null id) and ``is_representative`` (true for the
    group's first document).

    A text shorter than ``shingle_words`` is a single shingle. Null and blank texts have fingerprint
    0, which is matched like any other. Duplicate rows get the same result. ``tile_size`` sets how
    many members of a bucket or group are processed at once and does not affect the result.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    verify = partial(close_pairs, max_distance=max_distance)
    min_aggs = [
        F.min("first").alias("first"),
        F.min("component_id").alias("component_id"),
    ]

    with stored_steps(docs.sparkSession) as store:
        fingerprinted = materialize(
            map_texts(docs, fingerprint_fn, "fingerprint long", [document_key()])
        )
        singletons = fingerprinted.select(
            "fingerprint",
            F.col("document").alias("first"),
            F.col("document.doc_id").alias("component_id"),
        )
        distinct = store(singletons.groupBy("fingerprint").agg(*min_aggs))
        nodes = ensure_parallelism(distinct.select("fingerprint"))
        hot_bucket_sizes = _estimate_hot_bucket_sizes(nodes, max_distance, tile_size)
        components = find_bucket_components(
            _bucket_members(nodes, max_distance),
            verify,
            tile_size,
            store,
            hot_bucket_sizes,
        )

        assignments = distinct.join(
            components, F.col("fingerprint") == F.col("node"), "left"
        )
        assignments = store(
            assignments.withColumn("component", F.coalesce("component", "fingerprint"))
        )
        representatives = assignments.groupBy("component").agg(*min_aggs)
        members = assignments.select("fingerprint", "component")
        groups = materialize(
            salted_left_join(members, representatives, "component", tile_size, store)
        )

    return salted_left_join(
        fingerprinted, groups, "fingerprint", tile_size, materialize
    ).select(
        "document.doc_id",
        "document",
        "fingerprint",
        "component_id",
        (F.col("document") == F.col("first")).alias("is_representative"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group in ``near_duplicate_groups``, preserving all input columns."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    return select_documents(docs, groups.filter("is_representative"))
