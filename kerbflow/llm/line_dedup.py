"""Corpus-wide removal of exact and near-duplicate lines.

Line hashes and MinHash bands identify candidate duplicates. Only candidates are fetched as text,
collapsed to one node per distinct text, verified by exact Jaccard similarity and grouped into
connected components. A line is never removed on a hash match alone.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.banding import find_candidate_buckets
from kerbflow.llm.buckets import find_bucket_components
from kerbflow.llm.documents import document_key, pack_rows_with_key, evaluate_once
from kerbflow.llm.minhash import LineSimilarity
from kerbflow.llm.prefix_filter import rare_shingles
from kerbflow.llm.steps import stored_steps
from kerbflow.operators.partitioning import ensure_parallelism
from kerbflow.sources.storage import Store, materialize

LINES_PER_TILE = 256

# A line occupies one tile slot per this many bytes, rounded up.
_BYTES_PER_TILE_SLOT = 4096


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return ``place``, ``line_hash`` and ``line`` for every non-blank line."""
    texts = ensure_parallelism(docs.select(document_key(), "text"))
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    # The first-byte comparison short-circuits the regex for nearly all lines.
    is_non_blank = (F.col("line") >= "!") | F.col("line").rlike(r"\S")
    return lines.filter(is_non_blank).select(
        F.struct("document", "number").alias("place"),
        F.xxhash64("line").alias("line_hash"),
        "line",
    )


def _find_duplicate_positions(
    lines: DataFrame, similarity: LineSimilarity, tile_size: int, store: Store
) -> DataFrame:
    """Return the ``place`` of every line except the first in each connected component."""
    hash_counts = store(lines.groupBy("line_hash").count())
    buckets = store(
        find_candidate_buckets(lines, hash_counts.count(), similarity, store)
    )
    duplicate_hashes = hash_counts.filter(F.col("count") > 1).select("line_hash")
    candidate_hashes = duplicate_hashes.union(buckets.select("line_hash"))
    candidates = store(lines.join(candidate_hashes, "line_hash", "left_semi"))

    nodes = candidates.groupBy("line_hash", "line").agg(F.min("place").alias("place"))
    weight = F.ceil(F.octet_length("line") / _BYTES_PER_TILE_SLOT)
    nodes = store(
        nodes.withColumns({"node": F.monotonically_increasing_id(), "weight": weight})
    )
    members = buckets.join(nodes, "line_hash").selectExpr(
        "bucket", "node", "weight", "line"
    )
    members = members.withColumnRenamed("line", "value")
    prefix_keys_fn = partial(rare_shingles, similarity=similarity, store=store)
    components = find_bucket_components(
        members, similarity.similar_pairs, tile_size, store, finer_keys=prefix_keys_fn
    )

    by_component = nodes.join(components, "node", "left").groupBy(
        F.coalesce("component", "node")
    )
    first_occurrences = by_component.agg(F.min("place").alias("place"))
    return candidates.select("place").join(first_occurrences, "place", "left_anti")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    return evaluate_once(F.split(text, "\n"), join_remaining_lines)


def _build_cleaned_rows(
    docs: DataFrame, similarity: LineSimilarity, tile_size: int
) -> DataFrame:
    """Return each input ``row`` with its ``removed_lines`` and deduplicated ``text``."""
    with stored_steps(docs.sparkSession) as store:
        duplicates = _find_duplicate_positions(
            _explode_lines(docs), similarity, tile_size, store
        ).select("place.*")
        line_numbers = F.sort_array(F.collect_set("number")).alias("numbers")
        removals = materialize(duplicates.groupBy("document").agg(line_numbers))

    text = F.col("row.text")
    line_numbers = F.col("numbers")
    # Force a sort-merge join: line number arrays compress so well that their stored size could
    # wrongly trigger a broadcast.
    rows = pack_rows_with_key(docs).join(removals.hint("merge"), "document", "left")
    return rows.select(
        "row",
        F.coalesce(line_numbers, F.array().cast("array<int>")).alias("removed_lines"),
        F.when(line_numbers.isNull(), text)
        .otherwise(_remove_lines(text, line_numbers))
        .alias("text"),
    )


def dedupe_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    tile_size: int = LINES_PER_TILE,
) -> DataFrame:
    """Remove exact and near-duplicate lines within and across documents.

    Lines are split on line feeds and compared without normalization. The first line of each
    connected component is kept, ordered by ``doc_id`` (nulls first) and line number. Documents
    that share an id are ordered by a hash of their text.

    Returns one row per input row: ``doc_id``, ``removed_lines`` (zero-based) and the remaining
    ``text``, which is empty if every line was removed.

    Blank lines are always kept, and null and empty texts are unchanged. A line shorter than a
    shingle matches only exact duplicates. Rows with the same id and text count as one document and
    get the same result. ``tile_size`` limits how many lines are compared at once and does not
    affect the result.
    """
    return _build_cleaned_rows(docs, similarity, tile_size).select(
        "row.doc_id", "removed_lines", "text"
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines as in ``dedupe_lines``, preserving all rows and columns of ``docs``."""
    rows = _build_cleaned_rows(docs, similarity, LINES_PER_TILE)
    return rows.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
