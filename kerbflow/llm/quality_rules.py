"""Rule-based quality filtering: a table of thresholds compiled into one Spark expression.

All metrics use built-in functions of the text, so rows are independent and no Python UDF is needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.naming import alias_columns
from kerbflow.llm.documents import evaluate_once, sanitized_text
from kerbflow.operators.partitioning import ensure_parallelism

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was with be have".split(),
    *"der die das und den von zu mit ist nicht ein sich".split(),
    *"de la le les et des un une du que est pour".split(),
    *"el en y los las del se por con una no para".split(),
)


class Rule(NamedTuple):
    """A text of at least ``from_words`` words fails if ``measure`` is outside ``low``..``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repetitive", "repeat_word_ratio", high=0.2),
)

RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "mean_word_length", low=2, high=15),
    Rule("many_symbols", "symbols_per_word", high=0.25),
    Rule("stuttering", "stutter_ratio", high=0.3),
    Rule("few_letters", "letterless_word_ratio", high=0.4, from_words=20),
    Rule("few_stop_words", "stop_word_ratio", low=0.02, from_words=50),
    Rule("repeated_lines", "dup_line_ratio", high=0.5, from_words=50),
    Rule("mostly_bullets", "bullet_line_ratio", high=0.9, from_words=50),
    Rule("cut_off_lines", "ellipsis_line_ratio", high=0.5, from_words=50),
)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts`` positions."""
    width = F.lit(REPEAT_WINDOW)
    # The last start has no successor; ``least`` ignores the resulting null.
    covered = F.transform(
        starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
    )
    return F.aggregate(covered, F.lit(0), lambda acc, x: acc + x)


def _duplicate_ngram_starts(ordered: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            *(F.get(ordered, i + offset)["window"] for offset in (-1, 1))
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur at least twice.

    A cheap hash check rules out most texts, so only the rest need their n-grams sorted.
    """
    n_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def build_entry(start: Column) -> Column:
        return F.struct(
            *alias_columns(window=F.concat_ws(" ", *ngram_at(start)), start=start)
        )

    hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
    )
    duplicate_starts = evaluate_once(
        F.sort_array(F.transform(starts, build_entry)), _duplicate_ngram_starts
    )
    may_repeat = F.when(n_ngrams > 1, F.size(hashes) < n_ngrams)
    return F.when(
        may_repeat, evaluate_once(duplicate_starts, _count_covered_words)
    ).otherwise(0)


def _text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.title(), word.upper())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i + 1))
            ),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_letterless_words": F.regexp_count(
                text, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•]\s"),
            "n_ellipsis_lines": count_matching_lines(r"(?:\.\.\.|…)\s*+\z"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _quality_metrics(counts: Column) -> dict[str, Column]:
    """Return the metrics rules can test. A ratio with a zero denominator is null and passes."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "letterless_word_ratio": ("n_letterless_words", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "stutter_ratio": ("n_stutters", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    lengths = {name: counts[name] for name in ("n_words", "word_chars", "n_lines")}
    return lengths | {
        name: F.try_divide(counts[a], counts[b]) for name, (a, b) in ratios.items()
    }


def _failed_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    metrics = _quality_metrics(counts)
    if unknown := {rule.measure for rule in rules} - metrics.keys():
        raise ValueError(
            f"unknown measures {sorted(unknown)}; choose from {sorted(metrics)}"
        )

    def name_if_failed(rule: Rule) -> Column:
        value = metrics[rule.measure]
        is_out_of_range = (value < F.lit(rule.low)) | (value > F.lit(rule.high))
        return F.when(
            is_out_of_range & (counts["n_words"] >= rule.from_words), rule.name
        )

    return F.array_compact(F.array(*map(name_if_failed, rules)).cast("array<string>"))


def _quality_report(rules: Sequence[Rule], stop_words: Sequence[str]) -> Column:
    counts_expr = evaluate_once(
        sanitized_text(), lambda text: _text_counts(text, stop_words)
    )
    return evaluate_once(
        counts_expr,
        lambda counts: counts.withField("failed_rules", _failed_rules(counts, rules)),
    )


def check_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics for each text and check them against ``rules``.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. For
    languages not covered by ``STOP_WORDS``, pass custom ``stop_words`` or omit the stop word rule.

    Returns one row per input row, including duplicates: ``doc_id``, the underlying counts,
    ``failed_rules`` and ``kept``. A value exactly at a threshold passes. Null text is treated as
    empty: all counts are 0, so it fails ``too_short``. There is no maximum text length.
    """
    texts = ensure_parallelism(docs.select("doc_id", "text"))
    # Unpacking with a generator computes the report once, however many of its fields are used.
    reports = texts.select(
        "doc_id", F.inline(F.array(_quality_report(rules, stop_words)))
    )
    return reports.withColumn("kept", F.size("failed_rules") == 0)


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``check_quality``, preserving all columns."""
    return docs.filter(F.size(_quality_report(rules, stop_words)["failed_rules"]) == 0)
