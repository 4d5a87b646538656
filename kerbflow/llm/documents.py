"""Build document keys and filter document tables by operator results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.sources.storage import materialize


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Build the ``document`` key, which identifies a document even with duplicate or null ids.

    Rows with the same id and text count as one document. Keys sort by id, nulls first.
    """
    # Match the nullability of stored keys, or joining to them would need a cast and extra shuffle.
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash")).alias("document")


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and nest all columns under ``row`` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def select_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``document`` key in ``selected``."""
    deduplicated = pack_rows_with_key(docs).dropDuplicates(["document"])
    return deduplicated.join(
        selected.select("document"), "document", "left_semi"
    ).select("row.*")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``document`` key is not in ``excluded``."""
    # Materialised keys have a known size, so Spark can broadcast a small set and not shuffle texts.
    keys = materialize(excluded.select("document").distinct())
    return pack_rows_with_key(docs).join(keys, "document", "left_anti").select("row.*")
