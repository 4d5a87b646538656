"""Detect toxic passages as maximal scoring segments of token log-odds.

Each word is scored by its log-odds of occurring in toxic versus clean text, under Dirichlet priors.
The Ruzzo-Tompa algorithm finds all maximal segments in linear time. Under Karlin-Altschul
statistics, ``n`` clean words are expected to contain ``K n exp(-lambda s)`` segments scoring at
least ``s``. This extreme value distribution, fitted on clean texts, determines which passages are
significant, so a long text neither dilutes a toxic passage nor gets flagged by chance.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import list_lengths, lengths_to_offsets
from kerbflow.llm.batches import map_texts
from kerbflow.llm.steps import stored_steps
from kerbflow.llm.training import Sigmoid, labelled_sample
from kerbflow.llm.words import PUNCTUATION_TRANSLATION, normalize_texts, split_words
from kerbflow.operators.combine import union_by_name
from kerbflow.session import run_concurrently

MAX_TRAINING_ROWS = 30_000
MAX_TERMS = 100_000
PRIOR_COUNT = 2.0
SIGNIFICANCE = 0.01

_FOLDS = 4
_STEM_CHARS = 5
_STEM_MARK = "*"
# Minimum log-odds and G statistic (p = 0.0001) for a term to enter the lexicon.
_MIN_LOG_ODDS = 1.0
_MIN_G_STATISTIC = 15.1
# The background score must be negative, or a passage would never end.
_BACKGROUND_RANGE = (-1.0, -0.001)

_DEFAULT_CURVE = Sigmoid(slope=3.0, intercept=-6.0)
_SEGMENT_COLUMNS = "n_words long, segments array<struct<first_word: long, last_word: long, log_odds: double>>"


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower ``total_before``; keeps the scan linear.
    lower: int


def maximal_segments(
    positive_scores: Iterable[tuple[int, float]], background: float
) -> list[tuple[int, int, float]]:
    """Return the first index, last index and score of each maximal scoring segment of a sequence.

    ``positive_scores`` holds the (index, score) pairs of the positive elements, in index order.
    Every other element scores ``background``, which is negative.
    """
    candidates: list[_Candidate] = []
    total, prev_pos = 0.0, -1
    for pos, score in positive_scores:
        total_before = total + background * (pos - prev_pos - 1)
        total = total_before + score
        prev_pos = pos
        first = pos
        lower = len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].total_before >= total_before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].total_after >= total:
                break
            extended = candidates[lower]
            del candidates[lower:]
            first = extended.first
            total_before = extended.total_before
            lower = extended.lower
        candidates.append(_Candidate(first, pos, total_before, total, lower))
    return [(c.first, c.last, c.total_after - c.total_before) for c in candidates]


def _tokenize(texts: pa.Array) -> pa.ListArray:
    return split_words(normalize_texts(pc.utf8_lower(texts), PUNCTUATION_TRANSLATION))


def _stem_words(words: pa.Array) -> pa.Array:
    prefixes = pc.utf8_slice_codeunits(words, 0, _STEM_CHARS)
    return pc.binary_join_element_wise(prefixes, _STEM_MARK, "")


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of words and stems. Stems are the fallback for inflections too rare to learn.

    Log-odds of 0 mean a term is not in the lexicon. Unmatched words share the ``background`` score.
    """

    terms: pa.Array
    log_odds: np.ndarray
    background: float

    def _look_up(self, terms: pa.Array) -> np.ndarray:
        indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        return np.append(self.log_odds, 0.0)[indices]

    def segments(self, texts: pa.Array) -> list:
        words = _tokenize(texts)
        encoded = pc.dictionary_encode(words.flatten())
        n_words = list_lengths(words)
        word_scores = self._look_up(encoded.dictionary)
        stem_scores = self._look_up(_stem_words(encoded.dictionary))
        scores = np.where(word_scores > 0, word_scores, stem_scores)[
            encoded.indices.to_numpy()
        ]

        positions = np.flatnonzero(scores)
        starts = lengths_to_offsets(n_words)
        segments = []
        for start, (low, high) in zip(
            starts, pairwise(np.searchsorted(positions, starts))
        ):
            positive_scores = zip(
                (positions[low:high] - start).tolist(),
                scores[positions[low:high]].tolist(),
            )
            segments.append(maximal_segments(positive_scores, self.background))
        return [n_words, segments]


class ExtremeValueDistribution(NamedTuple):
    """Karlin-Altschul parameters ``ln K`` and ``lambda`` for segment scores in clean text."""

    log_rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return the negative log E-value (expected count in a clean text of ``n_words`` words)."""
        return self.decay * segment["log_odds"] - self.log_rate - F.log("n_words")

    def p_value(self, segment: Column) -> Column:
        return -F.expm1(-F.exp(-self.surprise(segment)))

    def evidence(self) -> Column:
        """Return ``log1p`` of the sum of positive ``surprise`` values over ``segments``."""
        surprises = F.transform(
            "segments", lambda segment: F.greatest(self.surprise(segment), F.lit(0.0))
        )
        return F.log1p(F.aggregate(surprises, F.lit(0.0), lambda acc, x: acc + x))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    law: ExtremeValueDistribution
    probability: Sigmoid


def _fold_id() -> Column:
    return F.pmod(F.hash("family"), F.lit(_FOLDS))


def _term_counts(sample: DataFrame) -> DataFrame:
    """Count each ``term`` in ``toxic`` and ``clean`` texts, overall and with each fold held out.

    Each distinct word in a text counts once for itself and once for its stem.
    """
    passthrough_columns = ["label", _fold_id().alias("fold")]
    tokenized = map_texts(
        sample,
        lambda texts: [_tokenize(texts)],
        "words array<string>",
        passthrough_columns,
    )
    words = tokenized.withColumn("word", F.explode(F.array_distinct("words")))
    stem = F.concat(F.left("word", F.lit(_STEM_CHARS)), F.lit(_STEM_MARK))
    terms = words.withColumn("term", F.explode(F.array("word", stem)))

    def count_per_split(condition: Column) -> Column:
        return F.array(
            *(
                F.count_if(condition & (F.col("fold") != held_out))
                for held_out in range(-1, _FOLDS)
            )
        )

    label = F.col("label")
    return terms.groupBy("term").agg(
        count_per_split(label).alias("toxic"), count_per_split(~label).alias("clean")
    )


def _log_odds(
    toxic: Column, clean: Column, toxic_share: float, prior_count: float
) -> Column:
    """Return a term's log-odds if significant, otherwise 0.

    Each class has a symmetric Dirichlet prior proportional to its share of all counts, which
    shrinks rare terms towards 0.
    """

    def deviance(observed: Column, expected_share: float) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed / (expected_share * (toxic + clean))),
        ).otherwise(0.0)

    log_odds = F.log(
        (toxic / toxic_share + prior_count) / (clean / (1 - toxic_share) + prior_count)
    )
    g_statistic = deviance(toxic, toxic_share) + deviance(clean, 1 - toxic_share)
    return F.when(
        (log_odds >= _MIN_LOG_ODDS) & (g_statistic >= _MIN_G_STATISTIC), log_odds
    ).otherwise(0.0)


def _build_lexicon(counts: DataFrame, prior_count: float, max_terms: int) -> Lexicon:
    toxic, clean = F.col("toxic"), F.col("clean")
    totals = [
        1 + (total or 0) for total in counts.agg(F.sum(toxic), F.sum(clean)).first()
    ]
    log_odds = _log_odds(toxic, clean, totals[0] / sum(totals), prior_count)
    scored = counts.withColumn("log_odds", log_odds).filter(F.col("log_odds") > 0)
    top_terms = (
        scored.orderBy(-toxic * F.col("log_odds"), "term").limit(max_terms).toArrow()
    )

    toxic_background_rate = 1 - top_terms["toxic"].to_numpy().sum() / totals[0]
    clean_background_rate = 1 - top_terms["clean"].to_numpy().sum() / totals[1]
    background = float(
        np.clip(
            math.log(toxic_background_rate / clean_background_rate), *_BACKGROUND_RANGE
        )
    )
    terms = top_terms["term"].combine_chunks().cast(pa.string())
    return Lexicon(terms, top_terms["log_odds"].to_numpy(), background)


def _build_lexicons(
    counts: DataFrame, prior_count: float, max_terms: int
) -> list[Lexicon]:
    """Build a lexicon from all texts, followed by one with each fold held out."""
    splits = (
        counts.withColumns({name: F.col(name)[i] for name in ("toxic", "clean")})
        for i in range(1 + _FOLDS)
    )
    jobs = [partial(_build_lexicon, split, prior_count, max_terms) for split in splits]
    return run_concurrently(counts.sparkSession, jobs)


def _fit_extreme_value_distribution(
    clean_segments: DataFrame,
) -> ExtremeValueDistribution:
    """Fit the exponential tail of clean segment scores, with a theoretical decay prior of 1."""
    excess = F.aggregate(
        "segments",
        F.lit(0.0),
        lambda acc, segment: acc + segment["log_odds"] - _MIN_LOG_ODDS,
    )
    # Sum as decimals so the result does not depend on aggregation order.
    totals = clean_segments.agg(
        F.sum(F.size("segments")),
        F.sum(excess.cast("decimal(28, 9)")),
        F.sum("n_words"),
    )
    n_segments, total_excess, n_words = (
        1 + float(total or 0) for total in totals.first()
    )
    decay = n_segments / total_excess
    return ExtremeValueDistribution(
        math.log(n_segments / n_words) + decay * _MIN_LOG_ODDS, decay
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
    prior_count: float = PRIOR_COUNT,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on at most ``max_rows`` documents labelled 1 or 0 in ``label_column``.

    Rows with a null id or label are dropped. Training texts are scored out of fold, so the fitted
    distribution and probabilities generalize to unseen texts. The lexicon has at most ``max_terms``
    terms. If either class is missing, the lexicon is empty and every text scores near 0.
    """
    with stored_steps(docs.sparkSession) as store:
        sample = store(labelled_sample(docs, labels, label_column, max_rows))
        lexicon, *fold_lexicons = _build_lexicons(
            store(_term_counts(sample)), prior_count, max_terms
        )
        folds = (
            map_texts(
                sample.filter(_fold_id() == fold),
                fold_lexicon.segments,
                _SEGMENT_COLUMNS,
                ["label"],
            )
            for fold, fold_lexicon in enumerate(fold_lexicons)
        )
        segmented = store(union_by_name(folds))
        distribution = _fit_extreme_value_distribution(
            segmented.filter(~F.col("label"))
        )
        calibration_set = segmented.select(
            distribution.evidence().alias("evidence"), "label"
        ).toArrow()
    calibration_set = calibration_set.sort_by(
        [("evidence", "ascending"), ("label", "ascending")]
    )
    return ToxicityModel(
        lexicon,
        distribution,
        _DEFAULT_CURVE.refit(calibration_set["evidence"], calibration_set["label"]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Find each text's toxic passages and estimate the probability that the text is toxic.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_words``, ``score`` (0 to 1)
    and ``passages`` (all maximal segments with a ``p_value`` of at most ``significance``). Each
    passage has ``first_word``, ``last_word`` (both zero-based) and ``log_odds``. Segments are not
    merged if the combined score would only tie with one of them. Null or empty text gets no
    passages and the lowest score.
    """
    distribution = model.law
    with_p_values = F.transform(
        "segments",
        lambda segment: segment.withField("p_value", distribution.p_value(segment)),
    )
    return map_texts(docs, model.lexicon.segments, _SEGMENT_COLUMNS).select(
        "doc_id",
        "n_words",
        model.probability(distribution.evidence()).alias("score"),
        F.filter(
            with_p_values, lambda segment: segment["p_value"] <= significance
        ).alias("passages"),
    )
