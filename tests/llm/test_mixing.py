"""Test domain mixing: held-out classifier accuracy, and fitted sampling rates against their targets."""

import random
from collections import Counter

import numpy as np
import pytest

from solvara.llm import queries
from solvara.llm.domain_classifier import train_classifier
from solvara.llm.mixing import fit_sampling_rates, mix_to_targets
from solvara.sources.tables import create_small_dataframe
from tests.llm import made_up


@pytest.fixture(scope="module")
def soft_members(spark):
    rng = np.random.default_rng(0)
    n_tokens = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.6, 0.3, 0.2], 400)
    return (
        create_small_dataframe(
            spark,
            zip(n_tokens, posteriors),
            "n_tokens BIGINT, posteriors ARRAY<DOUBLE>",
        ),
        n_tokens,
        posteriors,
    )


def test_soft_membership_rates_meet_feasible_targets(soft_members):
    memberships_df, n_tokens, posteriors = soft_members
    targets = np.array([0.2, 0.3, 0.5]) * n_tokens.sum() / 2
    rates = fit_sampling_rates(
        memberships_df, n_tokens @ posteriors, targets, 10.0, 1e-3, 50
    )(posteriors)
    assert rates.min() == 0 and (rates * n_tokens) @ posteriors == pytest.approx(
        targets, abs=1e-3 * targets.sum()
    )


def test_infeasible_targets_yield_least_squares_solution(soft_members):
    memberships_df, n_tokens, posteriors = soft_members
    sizes = n_tokens @ posteriors
    targets = np.array([0.0, 0.1, 0.9]) * n_tokens.sum()

    def residuals(rates):
        return (rates * n_tokens) @ posteriors - targets

    optimum = np.zeros(len(n_tokens))
    for _ in range(20_000):
        optimum = np.clip(optimum - posteriors @ (residuals(optimum) / sizes), 0, 1)
    rates = fit_sampling_rates(memberships_df, sizes, targets, 1.0, 1e-2, 50)(
        posteriors
    )
    assert rates.max() == 1 and sum(residuals(rates) ** 2 / sizes) == pytest.approx(
        sum(residuals(optimum) ** 2 / sizes), 1e-3
    )


def test_downsamples_dominant_source_to_target_weight(spark):
    rng = random.Random(0)
    sources = rng.choices(list(made_up.SYLLABLES), [7, 2, 1], k=1500)
    rows = [
        {"doc_id": i, "text": made_up.generate_prose(rng, 40, source), "source": source}
        for i, source in enumerate(sources)
    ]
    docs_df = made_up.documents(spark, [*rows, {"doc_id": -1}])
    labels_df = docs_df.filter("doc_id % 2 = 0").selectExpr(
        "doc_id", "source AS domain"
    )
    weights = {"en": 2, "de": 5, "ru": 3, "absent": 9}
    empty_doc, *actual = sorted(
        mix_to_targets(
            docs_df, train_classifier(docs_df, labels_df, max_examples=200), weights
        ).collect()
    )
    assert (empty_doc.n_tokens, empty_doc.rate, empty_doc.copies) == (0, 0, 0)
    assert [row.domain for row in actual] == sources
    expected_tokens = sum(
        row.rate * row.n_tokens * np.array(row.posteriors) for row in actual
    )
    assert expected_tokens / 60_000 == pytest.approx([0.5, 0.2, 0.3], abs=1e-3)
    sampled_counts = Counter(row.domain for row in actual for _ in range(row.copies))
    assert [
        sampled_counts[domain] / 1500 for domain in ("de", "en", "ru")
    ] == pytest.approx([0.5, 0.2, 0.3], abs=0.03)


def test_default_mix_drops_toxic_and_low_quality_text_and_upsamples_rare_languages(
    spark, sample_dir
):
    rates = dict(
        queries.domain_mixing(spark, sample_dir).select("doc_id", "rate").collect()
    )
    docs, labels = (
        made_up.read_rows(sample_dir, table) for table in ("documents", "labels")
    )
    clean_ids = [
        key for key, row in labels.items() if row["quality"] and not row["toxic"]
    ]
    en_rate, es_rate = (
        np.mean([rates[key] for key in clean_ids if docs[key]["lang"] == lang])
        for lang in ("en", "es")
    )
    assert rates.keys() == docs.keys() and 0.5 < en_rate < 1 < es_rate
    assert np.mean([rates[key] for key in labels.keys() - clean_ids]) < 0.02
