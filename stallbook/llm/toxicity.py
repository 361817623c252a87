"""Toxic passage detection using maximum-scoring segment search.

Each word is scored by its toxic-to-clean log-odds, estimated with Dirichlet priors (Monroe,
Colaresi and Quinn, 2008). A single linear scan finds all maximal scoring segments (Ruzzo and Tompa,
1999). A clean text of n words is expected to have about K n exp(-s) segments scoring at least s
(Karlin and Altschul, 1990), which gives each passage a p-value adjusted for text length.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.batches import ColumnBatch, map_slices, with_text_columns
from stallbook.llm.corpus import labelled_sample
from stallbook.llm.shingles import minhashes, word_shingles
from stallbook.llm.text import Words, tokenise_words, lengths_to_row_indices
from stallbook.session import scratch_tables

# Words are matched in full and by prefixes of these lengths, which inflected forms share.
STEM_LENGTHS = (4, 5, 6, 7)
# Dirichlet prior weight per term, split between the classes in proportion to their word counts.
PRIOR_COUNT = 1.0
# Minimum absolute log-odds for a term to get its own score. It must also be significant.
MIN_LOG_ODDS = 2.0
# Upper bound on the default score for all other words, so segment scores decay over clean text.
MAX_DRIFT = -0.02
# Minimum score of the clean segments used to fit K.
TAIL_SCORE = 2.0

_DEDUP_PERMUTATIONS = 4
_SCORE_COLUMNS = ("log_odds", "without_clean", "without_toxic")
_PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)

Segment = tuple[int, int, float]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity lexicon. ``log_odds`` rows follow ``_SCORE_COLUMNS``; columns follow ``terms``."""

    terms: pa.Array
    log_odds: np.ndarray
    drift: float
    significance: float
    tail_rate: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def predict(self, texts: pa.Array) -> ColumnBatch:
        words = tokenise_words(texts)
        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for row, segments in self.segments(words):
            n_words = words.offsets[row + 1] - words.offsets[row]
            surprisals = self.surprises([score for _, _, score in segments], n_words)
            evidence[row] = surprisals.sum()
            passages[row] = [
                (words.starts[first], words.ends[last], score, np.exp(-surprisal))
                for (first, last, score), surprisal in zip(segments, surprisals)
                if surprisal
            ]
        score = _logistic(self.slope * np.log1p(evidence) + self.intercept)
        return {"score": score, "passages": passages}

    def segments(
        self, words: Words, labels: np.ndarray | None = None
    ) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the row index and (first word, last word, score) segments of each text with any.

        Pass ``labels`` for training texts to score them with leave-one-out estimates.
        """
        encoded = words.flat.dictionary_encode()
        term_idx = (
            pc.index_in(_extract_terms(encoded.dictionary), self.terms)
            .fill_null(-1)
            .to_numpy()
        )
        term_idx = term_idx.reshape(len(STEM_LENGTHS) + 1, len(encoded.dictionary))
        term_scores = np.pad(self.log_odds, ((0, 0), (0, 1)))[
            : 1 if labels is None else None, term_idx
        ]
        strongest = np.take_along_axis(
            term_scores, abs(term_scores).argmax(axis=1)[:, None], axis=1
        )[:, 0]
        variant = 0 if labels is None else np.repeat(1 + labels, np.diff(words.offsets))
        scores = np.where(strongest == 0, self.drift, strongest)
        scores = scores[variant, encoded.indices.to_numpy()]

        positive_idx = np.flatnonzero(scores > 0)
        for row, (start, end) in enumerate(
            pairwise(np.searchsorted(positive_idx, words.offsets))
        ):
            if start < end:
                positions = positive_idx[start:end]
                prefix_sums = scores[positions[0] : positions[-1] + 1].cumsum()[
                    positions - positions[0]
                ]
                steps = zip(
                    positions.tolist(),
                    (prefix_sums - scores[positions]).tolist(),
                    prefix_sums.tolist(),
                )
                yield row, maximal_segments(steps)

    def surprises(self, scores: Sequence[float], n_words: int) -> np.ndarray:
        """Return each segment's negative log p-value, or 0 if it is not significant."""
        log_expected = np.log(self.tail_rate * max(n_words, 1)) - np.array(
            scores, float
        )
        # In the far tail, approximate the p-value by the expected count to avoid underflow.
        clipped = np.maximum(log_expected, -30)
        surprisals = clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))
        return np.where(surprisals >= -np.log(self.significance), surprisals, 0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 50_000,
    max_terms: int = 50_000,
    significance: float = 0.05,
) -> ToxicityModel:
    """Train on up to ``sample_documents`` rows of ``labels`` (``doc_id`` and a binary ``label``).

    Near duplicates are counted once, and each word once per document, so repetition cannot make a
    word toxic. The model keeps the ``max_terms`` most informative terms. Label rows containing
    nulls are ignored, and conflicting labels for an id resolve to 1. If either class is missing,
    the model never detects a passage.
    """
    with scratch_tables(docs.sparkSession) as materialise:
        sample = materialise(labelled_sample(docs, labels, sample_documents))
        sample = sample.join(
            F.broadcast(materialise(_deduplicate_sample(sample))), "doc_id", "left_semi"
        )
        counts = map_slices(sample, _count_terms, "term string, toxic long, clean long")
        sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
        model = _fit_lexicon(
            materialise(counts.groupBy("term").agg(*sums)), max_terms, significance
        )
        return _calibrate_model(model, sample)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic) and its significant ``passages``.

    Each passage has zero-based ``start`` and ``end`` character offsets, ``log_odds`` and a
    ``p_value``. The score increases with the sum of the passages' negative log p-values. Ties
    between nested segments are broken in favour of the shorter ones.

    Null or empty text has no passages and gets the lowest score. Long texts are never truncated.
    Rows are scored on text alone, so ids may be null or duplicated. Empty input returns an empty
    DataFrame. Existing columns are preserved unless they share a name with an output column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"score double, passages {_PASSAGES_SCHEMA}"
    return with_text_columns(
        docs, lambda texts: broadcast_model.value.predict(texts), schema
    )


def maximal_segments(steps: Iterable[tuple[int, float, float]]) -> list[Segment]:
    """Find all maximal scoring segments with the Ruzzo-Tompa algorithm.

    Each step holds the position of a positive score and the prefix sums before and after it. A new
    segment merges with the nearest earlier one that starts at a lower sum, unless that one ends at
    least as high. Each segment stores a back-pointer to that predecessor to avoid rescanning.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    for position, low, high in steps:
        first, prev_idx = position, len(stack) - 1
        while prev_idx >= 0:
            prev_first, _, prev_low, prev_high, back_pointer = stack[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                first, low = prev_first, prev_low
                del stack[prev_idx:]
            prev_idx = back_pointer
        stack.append((first, position, low, high, prev_idx))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return all full words, marked by a trailing space, followed by their stems of each length."""
    full_words = pc.binary_join_element_wise(words, "", " ")
    return pa.concat_arrays(
        [full_words, *(pc.utf8_slice_codeunits(full_words, 0, n) for n in STEM_LENGTHS)]
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Return the document ids that are the lowest of their class in all their MinHash buckets."""

    def compute_sketches(batch: pa.RecordBatch) -> ColumnBatch:
        minima = minhashes(
            word_shingles(batch["text"], 5), _DEDUP_PERMUTATIONS
        ).tolist()
        return {"doc_id": batch["doc_id"], "label": batch["label"], "minima": minima}

    sketches = map_slices(
        sample, compute_sketches, "doc_id long, label boolean, minima array<long>"
    )
    exploded = sketches.select(
        "doc_id", "label", F.posexplode("minima").alias("place", "value")
    )
    min_ids = exploded.groupBy("label", "place", "value").agg(
        F.min("doc_id").alias("doc_id")
    )
    return (
        min_ids.groupBy("doc_id").count().filter(F.col("count") == _DEDUP_PERMUTATIONS)
    )


def _count_terms(batch: pa.RecordBatch) -> ColumnBatch:
    """Count each word's document frequency per class. A stem's count is the sum over its words."""
    words = tokenise_words(batch["text"])
    encoded = words.flat.dictionary_encode()
    postings = np.sort(
        lengths_to_row_indices(np.diff(words.offsets)) << 32
        | encoded.indices.to_numpy()
    )
    postings = postings[np.diff(postings, prepend=-1) != 0]
    is_toxic = batch["label"].to_numpy(zero_copy_only=False)[postings >> 32]

    terms = _extract_terms(encoded.dictionary).dictionary_encode()
    terms_by_word = terms.indices.to_numpy().reshape(
        len(STEM_LENGTHS) + 1, len(encoded.dictionary)
    )
    term_idx = terms_by_word[:, postings & 0xFFFFFFFF]
    # The longer stems of a short word equal the word itself, so skip them to avoid double counting.
    should_count = np.vstack(
        [np.ones(len(postings), bool), term_idx[1:] != term_idx[0]]
    )
    return {
        "term": terms.dictionary,
        "toxic": np.bincount(
            term_idx[should_count & is_toxic], minlength=len(terms.dictionary)
        ),
        "clean": np.bincount(
            term_idx[should_count & ~is_toxic], minlength=len(terms.dictionary)
        ),
    }


def _fit_lexicon(
    counts: DataFrame, max_terms: int, significance: float
) -> ToxicityModel:
    totals = (
        counts.filter(F.col("term").endswith(" "))
        .agg(F.sum("toxic"), F.sum("clean"))
        .first()
    )
    if not all(totals):
        return ToxicityModel(
            pa.array([], pa.string()), np.zeros((3, 0)), -1.0, significance
        )
    toxic_prior, clean_prior = (PRIOR_COUNT * total / sum(totals) for total in totals)
    # Under the null hypothesis, the largest log-likelihood ratio among n terms is about log n.
    min_llr = math.log(counts.count())

    def log_odds(toxic: Column, clean: Column) -> Column:
        toxic = F.greatest(toxic, F.lit(0))
        clean = F.greatest(clean, F.lit(0))
        score = F.log1p(toxic / toxic_prior) - F.log1p(clean / clean_prior)
        unpooled_ll = _log_likelihood(toxic, toxic_prior) + _log_likelihood(
            clean, clean_prior
        )
        llr = unpooled_ll - _log_likelihood(toxic + clean, PRIOR_COUNT)
        is_informative = (F.abs(score) >= MIN_LOG_ODDS) & (llr >= min_llr)
        return F.when(is_informative, score).otherwise(0.0)

    toxic, clean = F.col("toxic"), F.col("clean")
    variants = (
        log_odds(toxic, clean),
        log_odds(toxic, clean - 1),
        log_odds(toxic - 1, clean),
    )
    scored = counts.withColumns(dict(zip(_SCORE_COLUMNS, variants)))
    weight = F.greatest(*map(F.abs, _SCORE_COLUMNS)) * (toxic + clean)
    terms = (
        scored.filter(weight > 0)
        .orderBy(weight.desc(), "term")
        .limit(max_terms)
        .collect()
    )

    words = [row for row in terms if row.term.endswith(" ")]
    toxic_oov_rate = 1 - sum(row.toxic for row in words) / (totals[0] + toxic_prior)
    clean_oov_rate = 1 - sum(row.clean for row in words) / (totals[1] + clean_prior)
    return ToxicityModel(
        terms=pa.array([row.term for row in terms], pa.string()),
        log_odds=np.array(
            [[row[name] for row in terms] for name in _SCORE_COLUMNS], float
        ),
        drift=min(np.log(toxic_oov_rate / clean_oov_rate), MAX_DRIFT),
        significance=significance,
    )


def _log_likelihood(count: Column, exposure: float) -> Column:
    """Return the maximised Poisson log-likelihood, omitting terms that cancel in a ratio."""
    return count * F.log(F.greatest(count, F.lit(1)) / exposure)


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit K on the clean documents, then fit Platt scaling on the evidence from all documents."""

    def score_segments(batch: pa.RecordBatch) -> ColumnBatch:
        words = tokenise_words(batch["text"])
        segments = dict(
            model.segments(words, batch["label"].to_numpy(zero_copy_only=False))
        )
        scores = [
            [score for _, _, score in segments.get(row, [])]
            for row in range(len(batch))
        ]
        return {
            "label": batch["label"],
            "n_words": np.diff(words.offsets),
            "scores": scores,
        }

    scored = map_slices(
        sample, score_segments, "label boolean, n_words long, scores array<double>"
    )
    rows = sorted(scored.collect())
    clean_rows = [row for row in rows if not row.label]
    tail_count = sum(score >= TAIL_SCORE for row in clean_rows for score in row.scores)
    tail_rate = (
        (tail_count + 1)
        * np.exp(TAIL_SCORE)
        / (sum(row.n_words for row in clean_rows) + 1)
    )
    fitted = replace(model, tail_rate=tail_rate)
    evidence = [fitted.surprises(row.scores, row.n_words).sum() for row in rows]
    slope, intercept = _fit_platt_scaling(
        np.log1p(evidence), np.array([row.label for row in rows], bool)
    )
    return replace(fitted, slope=slope, intercept=intercept)


def _fit_platt_scaling(evidence: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept with damped Newton steps on smoothed labels (Platt, 1999).

    One clean example with zero evidence is added so that an empty training set gives a low score.
    """
    inputs = np.column_stack([np.append(evidence, 0), np.ones(len(evidence) + 1)])
    is_toxic = np.append(is_toxic, False)
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    weights, ridge = np.zeros(2), 1e-3
    for _ in range(200):
        probs = _logistic(inputs @ weights)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets) + ridge * weights)
        weights -= step / max(1, abs(step).max())
    return weights


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
