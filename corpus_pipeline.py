"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory holding the other tables. All stages but the last preserve the
input columns. The first stage drops null and empty texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.bpe import encode
from kerbflow.llm.decontamination import drop_contaminated
from kerbflow.llm.line_dedup import drop_duplicate_lines
from kerbflow.llm.quality_rules import drop_low_quality
from kerbflow.llm.queries import load_vocabulary, read_table
from kerbflow.llm.simhash import drop_near_duplicates
from kerbflow.sources.storage import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones. Keeps duplicates."""
    return drop_low_quality(docs)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars``.

    No rows are dropped, and null texts remain null. A document with only duplicate lines becomes
    empty; the next stage treats all empty documents as one duplicate group.
    """
    cleaned = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null texts are treated as empty."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5% of their words. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, packed ``ids`` and the ``decoded`` text for each document.

    Null and empty texts produce no tokens.
    """
    return encode(docs, load_vocabulary(), with_decoded=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_duplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
