"""Test that held-out rows with few features are scored using codegen without changing the results."""

import numpy as np

from solvara.models import held_out
from solvara.models.classifiers import LogisticRegression, Trial
from solvara.sources.tables import create_small_dataframe
from tests.comparing import get_physical_plan


def test_unrolled_log_odds_match_higher_order_function(spark, monkeypatch):
    rows = [
        (key % 2, key % 3 // 2, np.random.default_rng(key).normal(size=10))
        for key in range(60)
    ]
    df = create_small_dataframe(
        spark, rows, "fold INT, label INT, features ARRAY<DOUBLE>"
    )
    trials = [Trial({"penalty": 0.1}, fold) for fold in range(2)]
    unrolled_df = LogisticRegression().validation_scores(df, trials)
    assert "lambdafunction" not in get_physical_plan(unrolled_df)
    monkeypatch.setattr(held_out, "_WRITTEN_OUT_TERMS", 0)
    assert (
        unrolled_df.collect()
        == LogisticRegression().validation_scores(df, trials).collect()
    )
