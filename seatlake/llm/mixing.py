"""Resample a corpus to match target domain weights, using soft domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains. At
sampling rate r, a document is expected to contribute r * tokens * posterior to each domain. The
per-document rates are fitted by projected gradient descent so that these totals meet the targets.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    col,
    element_at,
    explode,
    expr,
    floor,
    from_json,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from seatlake.llm.arrays import TokenizedTexts, chunks
from seatlake.llm.corpus import compute_text_metrics, store, utf8_bytes

log = logging.getLogger(__name__)

# A model has at most 64 * 2 ** 17 weights, or 32 MB.
MAX_DOMAINS, FEATURES = 64, 1 << 17
# Interpolation weight of the all-domain average in each domain's word distribution.
SMOOTHING = 0.1
# Words are far from independent, so cap a text's effective word count to keep the posteriors of mixed texts soft.
EVIDENCE_WORDS = 4
STEPS_PER_STORE = 20
UNKNOWN_DOMAIN = "unknown"


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes model on hashed words, with uniform priors and one row of log-likelihood ratios per domain."""

    domains: Sequence[str]
    weights: np.ndarray


def _hash_words(chunk: pa.RecordBatch) -> tuple[TokenizedTexts, np.ndarray]:
    words = TokenizedTexts(chunk["text"].to_pylist())
    return words, words.hashes().view(np.int64) & (FEATURES - 1)


def fit_domain_model(examples: DataFrame) -> DomainModel:
    """Fit a model from the word counts of `text` per `domain`. With no labels, the only domain is `unknown`."""
    labelled = store(
        examples.select(
            col("domain").cast("string"), utf8_bytes().alias("text")
        ).filter("domain IS NOT NULL")
    )
    domains = sorted(
        row.domain for row in labelled.select("domain").distinct().take(MAX_DOMAINS + 1)
    ) or [UNKNOWN_DOMAIN]
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"The examples name more than {MAX_DOMAINS} domains.")

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(len(domains) * FEATURES, np.int64)
        for chunk in chunks(batches):
            words, features = _hash_words(chunk)
            domain_indices = np.array(
                [domains.index(name) for name in chunk["domain"].to_pylist()]
            )
            np.add.at(
                partial_counts, domain_indices[words.owners] * FEATURES + features, 1
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_counts),
                "n": partial_counts[partial_counts > 0],
            }
        )

    cells = (
        labelled.mapInArrow(count_features, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(domains), FEATURES))
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    word_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    ratios = np.divide(
        word_probs,
        word_probs.mean(axis=0),
        out=np.ones_like(word_probs),
        where=counts.any(axis=0),
    )
    return DomainModel(
        domains, np.log((1 - SMOOTHING) * ratios + SMOOTHING).astype(np.float32)
    )


def domain_posteriors(
    documents: DataFrame, model: DomainModel, with_rows: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_tokens` (word count) and the domain `posterior` for every document, even one with no words."""
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)

    def classify(chunk: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        words, features = _hash_words(chunk)
        scores = np.column_stack(
            [
                np.bincount(words.owners, row[features], chunk.num_rows)
                for row in broadcast_weights.value
            ]
        )
        logits = (
            scores * EVIDENCE_WORDS / np.maximum(words.counts, EVIDENCE_WORDS)[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        offsets = np.arange(0, exp_logits.size + 1, exp_logits.shape[1], dtype=np.int32)
        posterior = pa.ListArray.from_arrays(
            offsets, (exp_logits / exp_logits.sum(axis=1, keepdims=True)).ravel()
        )
        return {"n_tokens": words.counts, "posterior": posterior}

    return compute_text_metrics(
        documents, classify, "n_tokens long, posterior array<double>", with_rows
    )


def expected_tokens(
    posteriors: DataFrame, rate: Column, num_domains: int
) -> np.ndarray:
    """Return the expected token count per domain at the given sampling rates."""
    weighted = posteriors.select("posterior", (rate * col("n_tokens")).alias("drawn"))
    sums = [
        expr(f"coalesce(sum(drawn * posterior[{domain}]), 0D)")
        for domain in range(num_domains)
    ]
    return np.array(weighted.agg(*sums).first())


def compute_token_targets(
    domains: Sequence[str],
    available_tokens: np.ndarray,
    weights: Mapping[str, float],
    budget: float | None,
    max_rate: float,
) -> np.ndarray:
    """Allocate a token budget across domains. A domain missing from `weights` uses its current share as its weight."""
    shares = np.array(
        [
            weights.get(name, tokens / max(available_tokens.sum(), 1))
            for name, tokens in zip(domains, available_tokens)
        ],
        float,
    )
    is_active = (shares > 0) & (available_tokens > 0)
    if not is_active.any():
        return np.zeros(len(domains))
    shares = shares * is_active / shares[is_active].sum()
    if budget is None:
        budget = min(
            available_tokens.sum(),
            max_rate * (available_tokens[is_active] / shares[is_active]).min(),
        )
    return shares * budget


def _apply_gradient_steps(
    state: Column, steps: Sequence[Sequence[float]], max_rate: float
) -> Column:
    """Update a document's `state` (its last two rates). Each step holds a per-domain gradient, then a momentum."""

    def apply_step(state: Column, step: Column) -> Column:
        terms = transform("posterior", lambda prob, domain: prob * step[domain])
        gradient = aggregate(terms, lit(0.0), lambda total, term: total + term)
        unclipped_rate = (
            state["rate"]
            + element_at(step, -1) * (state["rate"] - state["before"])
            - gradient
        )
        rate = least(greatest(unclipped_rate, lit(0.0)), lit(float(max_rate)))
        return struct(rate.alias("rate"), state["rate"].alias("before"))

    return aggregate(
        from_json(lit(str(list(steps))), "array<array<double>>"), state, apply_step
    )


def fit_sampling_rate(
    df: DataFrame,
    available_tokens: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> Column:
    """Fit the rate in [0, `max_rate`] that minimises the sum of (expected - target) ** 2 / available over domains.

    Gradient descent starts from a uniform rate and uses Nesterov momentum. Weighting each rate by its
    document's token count bounds the curvature by 1, so the step size is 1. A document's gradient is
    the dot product of its posterior and a per-domain vector, so each step needs one scan and shuffles
    no rows. Rates are materialized periodically and recomputed from those vectors in between. The
    returned expression replays all steps, so it depends only on the `posterior` column.
    """
    initial_rate = float(min(targets.sum() / max(available_tokens.sum(), 1), max_rate))
    initial_state = struct(
        lit(initial_rate).alias("rate"), lit(initial_rate).alias("before")
    )
    stored_state = col("state")
    df = df.withColumn("state", initial_state)
    totals = prev_totals = initial_rate * available_tokens
    stored_steps = []
    pending_steps = []
    abs_tolerance = tolerance * targets.sum()
    for iteration in range(max_steps):
        if np.abs(totals - targets).max() <= abs_tolerance or (
            iteration and np.abs(totals - prev_totals).max() <= abs_tolerance / 100
        ):
            break
        momentum = iteration / (iteration + 3)
        gradient = (totals + momentum * (totals - prev_totals) - targets) / np.maximum(
            available_tokens, 1
        )
        pending_steps.append([*gradient.tolist(), momentum])
        prev_totals = totals
        totals = expected_tokens(
            df,
            _apply_gradient_steps(stored_state, pending_steps, max_rate)["rate"],
            len(available_tokens),
        )
        if len(pending_steps) == STEPS_PER_STORE:
            df = store(
                df.withColumn(
                    "state",
                    _apply_gradient_steps(stored_state, pending_steps, max_rate),
                )
            )
            stored_steps = stored_steps + pending_steps
            pending_steps = []
    if np.abs(totals - targets).max() > abs_tolerance:
        log.warning(
            "The closest mixture found has %s tokens where %s are wanted.",
            totals.round(),
            targets.round(),
        )
    return F.round(
        _apply_gradient_steps(initial_state, stored_steps + pending_steps, max_rate)[
            "rate"
        ],
        9,
    )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: the corpus's materialized `posteriors` and a sampling `rate` expression over them."""

    model: DomainModel
    posteriors: DataFrame
    rate: Column
    seed: int

    def _copies(self, rate: Column) -> Column:
        uniform_draw = shiftrightunsigned(
            xxhash64("doc_id", lit(self.seed)), 11
        ) / float(1 << 53)
        return floor(rate + uniform_draw)

    def report(self) -> DataFrame:
        """Return each document's sampling `rate` and number of `copies` (the stochastically rounded rate).

        Also includes `doc_id`, `n_tokens`, `posterior` and the most likely `domain`. Ties go to the first domain.
        """
        argmax_position = array_position("posterior", array_max("posterior")).cast(
            "int"
        )
        domain = element_at(lit(list(self.model.domains)), argmax_position).alias(
            "domain"
        )
        rates_df = self.posteriors.select(
            "doc_id", "n_tokens", domain, "posterior", self.rate.alias("rate")
        )
        return rates_df.withColumn("copies", self._copies(col("rate")))

    def resample(self, documents: DataFrame) -> DataFrame:
        """Return each document's full row once per sampled copy.

        Texts are reclassified instead of joined to the report. This avoids shuffling text and
        applies the same sampling rule to documents added after the fit.
        """
        classified = domain_posteriors(documents, self.model, with_rows=True)
        copies = array_repeat(lit(True), self._copies(self.rate).cast("int"))
        return classified.select("row", explode(copies)).select("row.*")


def fit_mixture(
    documents: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mixture:
    """Fit per-document sampling rates that split a token `budget` across domains according to `weights`.

    The budget defaults to the corpus size, reduced if a domain would otherwise need more than
    `max_rate` times its available tokens. Weights for domains missing from the model are ignored.
    If the targets cannot be met within `tolerance` (a fraction of the budget), a warning is logged
    and the closest mixture is returned. A text with no words has a uniform posterior and does not
    affect the fit. Ids and null texts follow the rules in `corpus`, and empty input yields no rows.
    Sampling is deterministic given the id, rate and `seed`.
    """
    if min([*weights.values(), budget or 0]) < 0 or max_rate <= 0:
        raise ValueError(
            "Weights and budget must not be negative, and the greatest rate must be positive."
        )
    posteriors = store(domain_posteriors(documents, model))
    available_tokens = expected_tokens(posteriors, lit(1.0), len(model.domains))
    targets = compute_token_targets(
        model.domains, available_tokens, weights, budget, max_rate
    )
    return Mixture(
        model,
        posteriors,
        fit_sampling_rate(
            posteriors, available_tokens, targets, max_rate, tolerance, max_steps
        ),
        seed,
    )
