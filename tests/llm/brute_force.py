"""Brute-force reference implementations of each operator, computed per document or per pair."""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations

from xxhash import xxh64_intdigest


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, width: int) -> list[tuple]:
    """Return all windows of `width` items. A shorter, non-empty sequence yields one window."""
    starts = range(max(len(sequence) - width + 1, bool(sequence)))
    return [tuple(sequence[start : start + width]) for start in starts]


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    reachable = {node: {node} for node in nodes}
    for left, right in edges:
        if reachable[left] is not reachable[right]:
            merged = reachable[left] | reachable[right]
            reachable.update(dict.fromkeys(merged, merged))
    return reachable


def find_ngram_matches(
    texts: list, items: list[tuple], width: int
) -> Iterable[tuple[set, set]]:
    """For each text, yield the word positions covered by item n-grams and the matching item ids."""
    ngram_index = defaultdict(set)
    for item_id, item in items:
        for window in sliding_windows(terms(item), width):
            ngram_index[window].add(item_id)
    sizes = set(map(len, ngram_index))
    for text in texts:
        tokens = terms(text)
        positions = set()
        item_ids = set()
        for size in sizes:
            for start in range(len(tokens) - size + 1):
                if matched_ids := ngram_index.get(tuple(tokens[start : start + size])):
                    positions.update(range(start, start + size))
                    item_ids |= matched_ids
        yield positions, item_ids - {None}


def occurs_within(window: tuple, tokens: list[str], slop: int) -> bool:
    spans = (
        iter(tokens[start : start + len(window) + slop]) for start in range(len(tokens))
    )
    return any(all(word in span for word in window) for span in spans)


def simhash(text: str | None) -> int:
    ngrams = sliding_windows(words(lower_ascii(text)), 4)
    hashes = [xxh64_intdigest(" ".join(ngram).encode(), 42) for ngram in ngrams]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in columns), 2
    )


def simhash_groups(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, set[int]]:
    distinct = set(fingerprints)
    edges = (
        (a, b)
        for a, b in combinations(distinct, 2)
        if (a ^ b).bit_count() <= max_distance
    )
    return components(distinct, edges)


def jaccard(left: set, right: set) -> float:
    common = len(left & right)
    return common / (len(left) + len(right) - common)


def shingles(line: str) -> set[str]:
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def _find_similar_line_pairs(lines: set[str]) -> Iterable[tuple[str, str]]:
    """Yield all line pairs with Jaccard similarity >= 0.8.

    Uses prefix filtering: such a pair must share a shingle from the rarest fifth of each line.
    """
    sets = {line: shingles(line) for line in lines}
    frequency = Counter(
        shingle for line_shingles in sets.values() for shingle in line_shingles
    )
    prefix_index = defaultdict(list)
    for line, line_shingles in sets.items():
        prefix = sorted(sorted(line_shingles), key=frequency.get)[
            : len(line_shingles) // 5 + 1
        ]
        for candidate in {
            candidate for shingle in prefix for candidate in prefix_index[shingle]
        }:
            sizes = sorted([len(line_shingles), len(sets[candidate])])
            if (
                sizes[0] / sizes[1] >= 0.8
                and jaccard(line_shingles, sets[candidate]) >= 0.8
            ):
                yield line, candidate
        for shingle in prefix:
            prefix_index[shingle].append(line)


def deduplicate_lines(rows: list[tuple]) -> list[tuple]:
    """Remove near-duplicate lines across rows, keeping the first of each connected component."""
    lines = {
        line for _, text in rows for line in (text or "").split("\n") if words(line)
    }
    component_by_line = components(lines, _find_similar_line_pairs(lines))
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        kept_lines = []
        for line in (text or "").split("\n"):
            if line not in seen:
                kept_lines.append(line)
                seen |= component_by_line.get(line, set())
        deduplicated[doc_id, text] = text and "\n".join(kept_lines)
    return [(doc_id, deduplicated[doc_id, text]) for doc_id, text in rows]


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    spans = sliding_windows(tokens, 5)
    counts = Counter(spans)
    repeats = {
        start + i
        for start, span in enumerate(spans)
        if counts[span] > 1
        for i in range(5)
    }
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the maximum-sum positive segment (shortest on ties), then recurse on both sides."""
    spans = combinations(range(start, end + 1), 2)
    best = max(((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,))
    if best[0] <= 0:
        return []
    total, _, a, b = best
    before = maximal_segments(scores, start, a)
    after = maximal_segments(scores, b, end)
    return [*before, (a, b - 1, total), *after]
