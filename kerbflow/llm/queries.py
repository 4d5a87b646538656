"""Predefined corpus reports. Each ``report(spark, data_dir)`` returns one row per document.

``data_dir`` contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``), ``labels``
(``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``, ``text``). Long outputs are
returned as SHA-256 digests, so reports from two runs can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.bpe import encode
from kerbflow.llm.decontamination import measure_contamination
from kerbflow.llm.language_id import fit_languages, identify_languages
from kerbflow.llm.licenses import find_notices
from kerbflow.llm.line_dedup import dedupe_lines
from kerbflow.llm.positional_index import build_index
from kerbflow.llm.quality_classifier import fit_quality, score_quality
from kerbflow.llm.quality_rules import BASE_RULES, check_quality
from kerbflow.llm.simhash import near_duplicate_groups
from kerbflow.llm.token_counts import count_tokens
from kerbflow.llm.toxicity import fit_toxicity, score_toxicity
from kerbflow.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7

# License names whose exact matches are reported with counts and positions.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Vocabulary.load(Path(directory, TOKENIZER_FILE))


def is_held_out() -> Column:
    """Flag the 25% of documents held out from training for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _read_training_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name).filter(~is_held_out())


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )


def _to_comma_separated(values: Column) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap, in words, and the matching items."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_to_comma_separated(F.col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected."""
    model = fit_languages(_read_training_rows(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("similarity").alias("score"),
        (F.col("language") != F.col("nearest_language")).alias("rejected"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions; ``score`` is the best match's similarity."""
    notices = F.col("notices")
    base_matches = F.filter(
        notices,
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    similarities = F.transform(
        notices, lambda notice: 1 - notice["edits"] / F.length(notice["phrase"])
    )
    return find_notices(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        _to_comma_separated(base_matches["label"]).alias("base_labels"),
        _to_comma_separated(notices["label"]).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        "notices",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus."""
    return dedupe_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, _read_training_rows(spark, data_dir, "labels"))
    return _select_predictions(
        score_toxicity(docs, model), TOXICITY_THRESHOLD, "passages"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality rule results per document; ``base_failed`` flags short or repetitive text."""
    base_rules = F.lit([rule.name for rule in BASE_RULES])
    return check_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels and report the probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, _read_training_rows(spark, data_dir, "labels"))
    return _select_predictions(score_quality(docs, model), QUALITY_THRESHOLD, "margin")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report digests of each document's token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode(docs, load_vocabulary(tokenizer_dir), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
