"""Resample a corpus to target domain weights using probabilistic domain assignments.

Document ``i`` has ``t[i]`` tokens and posterior ``p[i, d]`` for domain ``d``. With sampling rates ``r[i]``,
the mixture contains ``sum(r[i] * t[i] * p[i, d])`` expected tokens from that domain. The rates are fitted
to the target totals by least squares, weighting each domain's error by the inverse of its size.

The solver is accelerated projected gradient descent (Beck and Teboulle, 2009). Each step adjusts a document's
rate to reduce the errors of its domains, then clips it to its bounds; with this weighting, a step size of 1
is safe. Each step aggregates the domain totals in one distributed pass. Rates are never collected or
rewritten: tasks recompute them from the small gradient history, which also recovers them after a failure.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.functions import draws
from solvara.functions.arrays import to_matrix
from solvara.llm.corpus import materialize_text_pass, select_texts
from solvara.llm.domain_classifier import DomainClassifier
from solvara.operators.sums import sum_over_batches

# Stay just below the limiting domain's capacity: reaching it would also pull in every low-probability document.
_HEADROOM = 0.95

Weights = Mapping[str, float]


def tempered_weights(
    exponent: float, excluded: Collection[str] = ()
) -> Callable[[Weights], Weights]:
    """Return a function that weights domains by ``size**exponent``: 1 keeps the original mixture, 0 is uniform."""
    return lambda sizes: {
        domain: size**exponent
        for domain, size in sizes.items()
        if domain not in excluded
    }


def mix_to_targets(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Weights | Callable[[Weights], Weights],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 50,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, most likely ``domain``, ``posteriors``, ``rate`` and ``copies`` per input row.

    ``weights`` holds the relative domain weights, or is a function that derives them from the expected
    domain sizes. Omitted domains get a target of zero; domains absent from the corpus are ignored.
    Tokens are words. ``total_tokens`` defaults to the total size of the included domains, capped at what
    rates up to ``max_rate`` can supply. Infeasible targets are approximated as closely as possible.

    ``copies`` is the rate after unbiased stochastic rounding based on a hash of the id. A text with no
    words has rate 0. Duplicate rows are each counted and get the same result.
    """
    predicted = select_texts(docs).select(
        "doc_id", classifier.predict("text").alias("predicted")
    )
    classified_docs = materialize_text_pass(predicted.select("doc_id", "predicted.*"))
    domains = classifier.domains
    sizes = _expected_tokens(classified_docs, len(domains), lambda posteriors: 1.0)
    domain_weights = (
        weights(dict(zip(domains, sizes, strict=True)))
        if callable(weights)
        else weights
    )
    shares = np.array([domain_weights.get(domain, 0.0) for domain in domains]) * (
        sizes > 0
    )
    included = shares > 0
    shares = shares / (shares.sum() or 1.0)
    if total_tokens is None:
        total_tokens = min(
            sizes[included].sum(),
            *(_HEADROOM * max_rate * sizes[included] / shares[included]),
            np.inf
        )
    rate_fn = fit_sampling_rates(
        classified_docs, sizes, shares * total_tokens, max_rate, tolerance, max_steps
    )

    def compute_batch_rates(posteriors: pa.Array) -> pa.Array:
        return pa.array(rate_fn(to_matrix(posteriors)))

    top_domain_position = F.array_position(
        "posteriors", F.array_max("posteriors")
    ).cast("int")
    return classified_docs.select(
        "doc_id",
        "n_tokens",
        F.element_at(F.lit(list(domains)), top_domain_position).alias("domain"),
        "posteriors",
        (
            F.arrow_udf(compute_batch_rates, "DOUBLE")("posteriors")
            * F.sign("n_tokens")
        ).alias("rate"),
    ).withColumn("copies", F.floor(F.col("rate") + draws.uniform("mixing", "doc_id")))


def fit_sampling_rates(
    classified_docs: DataFrame,
    sizes: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps rows of posteriors to fitted sampling rates.

    Fitting stops early when every domain total is within ``tolerance * targets.sum()`` of its target, or
    when the totals converge.
    """
    initial_rate = min(max_rate, targets.sum() / (sizes.sum() or 1.0))
    gradients = []

    def compute_rates(posteriors: np.ndarray) -> np.ndarray:
        return _replay_gradient_steps(posteriors, initial_rate, gradients, max_rate)

    totals = lookahead = initial_rate * sizes
    abs_tolerance = tolerance * targets.sum()
    while len(gradients) < max_steps and np.abs(totals - targets).max() > abs_tolerance:
        gradients.append(
            np.divide(
                lookahead - targets, sizes, out=np.zeros(len(sizes)), where=sizes > 0
            )
        )
        prev_totals = totals
        totals = _expected_tokens(classified_docs, len(sizes), compute_rates)
        if (
            max(np.abs(totals - prev_totals).max(), np.abs(totals - lookahead).max())
            <= abs_tolerance / 10
        ):
            break
        lookahead = totals + _momentum(len(gradients)) * (totals - prev_totals)
    return compute_rates


def _replay_gradient_steps(
    posteriors: np.ndarray,
    initial_rate: float,
    gradients: Sequence[np.ndarray],
    max_rate: float,
) -> np.ndarray:
    rates = lookahead = np.full(len(posteriors), initial_rate)
    for step, gradient in enumerate(gradients, start=1):
        prev_rates = rates
        rates = np.clip(lookahead - posteriors @ gradient, 0.0, max_rate)
        lookahead = rates + _momentum(step) * (rates - prev_rates)
    return rates


def _momentum(step: int) -> float:
    return (step - 1) / (step + 2)


def _expected_tokens(
    classified_docs: DataFrame,
    n_domains: int,
    rate_fn: Callable[[np.ndarray], np.ndarray | float],
) -> np.ndarray:
    def accumulate_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        posteriors = to_matrix(batch["posteriors"])
        total += (rate_fn(posteriors) * batch["n_tokens"].to_numpy()) @ posteriors

    return sum_over_batches(
        classified_docs.select("n_tokens", "posteriors"), (n_domains,), accumulate_batch
    )
