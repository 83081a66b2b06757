"""Decision tree rules match the data exactly, and feature importances identify the predictive ratios."""

import numpy as np
import pytest

from solvara.plans import explanation
from solvara.schema import RATIOS
from tests import made_up, plain


def test_applying_rules_reproduces_node_counts(spark, data_dir):
    statements = plain.statements(data_dir)
    imputed = plain.filled(statements.ratios)
    labels = statements["class"]
    node_ids = np.ones(len(labels), dtype=int)
    bankruptcy_rates = np.zeros(len(labels))
    nodes = sorted(explanation.decision_tree_rules(spark, data_dir).collect())
    for node in nodes:
        in_node = node_ids == node.node
        assert (node.n_statements, node.n_bankrupt) == (
            in_node.sum(),
            labels[in_node].sum(),
        )
        bankruptcy_rates[in_node] = node.n_bankrupt / node.n_statements
        if node.attr is not None:
            node_ids[in_node] = 2 * node.node + (
                imputed[in_node, RATIOS.index(node.attr)] > node.threshold
            )
    assert (
        set(node_ids) == {node.node for node in nodes if node.attr is None}
        and node_ids.max() < 64
    )
    assert plain.auc(bankruptcy_rates, labels) > 0.6


def test_predictive_ratio_has_highest_importance(spark, tmp_path):
    rows = [
        row | {"attr20": str(1 + row["class"] + row["id"] / 500)}
        for row in made_up.statements(300, bankrupt=60)
    ]
    actual = explanation.tree_feature_importance(
        spark, made_up.write_tables(tmp_path, yearly_ratios=rows)
    ).collect()
    for model in ("decision_tree", "random_forest", "boosted_trees"):
        model_rows = sorted(
            (row for row in actual if row.model == model), key=lambda row: row.rank
        )
        assert [row.rank for row in model_rows] == list(range(1, 65))
        assert model_rows == sorted(
            model_rows, key=lambda row: (-row.importance, RATIOS.index(row.attr))
        )
        assert model_rows[0].attr == "attr20" and model_rows[-1].importance >= 0
        assert sum(row.importance for row in model_rows) == pytest.approx(1)
    assert {row.importance for row in actual if row.attr == "attr5"} == {0}


def test_single_class_produces_no_splits(spark, one_class_dir):
    assert explanation.decision_tree_rules(spark, one_class_dir).collect() == [
        (1, None, None, 30, 0)
    ]
    assert {
        row.importance
        for row in explanation.tree_feature_importance(spark, one_class_dir).collect()
    } == {0}
