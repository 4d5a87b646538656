"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.documents import exclude_documents
from kerbflow.llm.phrase_search import find_passages
from kerbflow.llm.positional_index import PositionalIndex, build_index

WINDOW_WORDS = 13
SLOP = 2
CONTAMINATED_PERCENT = 5

_DOCUMENT_KEY_COLUMNS = ["segment", "slot"]


def _aggregate_matches(passages: DataFrame) -> DataFrame:
    """Count exactly matched words per document, and collect item ids for exact and all matches."""
    is_exact = F.col("is_exact")
    first = F.col("first_word")
    last = F.col("last_word")
    preceding_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy(first, last)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    covered_end = F.greatest(
        first - 1, F.max(F.when(is_exact, last)).over(preceding_window)
    )
    new_words = F.when(is_exact, F.greatest(last - covered_end, F.lit(0)))
    by_document = passages.withColumn("new_words", new_words).groupBy(
        *_DOCUMENT_KEY_COLUMNS
    )
    return by_document.agg(
        F.sum("new_words").alias("n_hit"),
        F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
            "exact_items"
        ),
        F.sort_array(F.collect_set("item_id")).alias("all_items"),
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
    min_percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Returns one row per indexed row: ``doc_id``, ``document``, ``n_words``, ``n_hit`` (words covered
    by an exact match), ``item_ids`` (items with an exact match), ``near_item_ids`` (items that only
    match with up to ``slop`` inserted words) and ``contaminated`` (``n_hit`` is positive and at
    least ``min_percent`` percent of ``n_words``).

    Null or empty texts have no words and are never flagged. Duplicate rows get the same result.
    Items with the same id count as one; items with a null id contribute to ``n_hit`` but are not
    listed. An empty benchmark flags no documents.
    """
    matches = _aggregate_matches(find_passages(index, benchmark, window_words, slop))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return index.documents.join(matches, _DOCUMENT_KEY_COLUMNS, "left").select(
        "document.doc_id",
        "document",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("exact_items", F.array()).alias("item_ids"),
        F.coalesce(F.array_except("all_items", "exact_items"), F.array()).alias(
            "near_item_ids"
        ),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: float = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``measure_contamination``, preserving all columns."""
    report = measure_contamination(
        build_index(docs), benchmark, window_words, 0, min_percent
    )
    return exclude_documents(docs, report.filter("contaminated"))
