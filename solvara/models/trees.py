"""Shallow trees on the original ratios, intended for interpretation rather than prediction.

They are trained as regression trees on the 0/1 label. Its variance is half its Gini impurity, so the
splits match those of a classification tree. Spark ML prunes a classification tree wherever both children
predict the same class, which would remove most splits because bankruptcies are rare.
"""

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from solvara.functions.arrays import map_matrix
from solvara.functions.draws import SEED
from solvara.models.history import History
from solvara.models.tree_nodes import read_nodes
from solvara.operators.layout import (
    repartition_deterministically,
    get_training_partitions,
)
from solvara.operators.selection import rank_features
from solvara.schema import N_RATIOS, RATIOS, STATEMENT_KEY
from solvara.session import run_concurrently
from solvara.sources.tables import create_small_dataframe

DEPTH = 5


def _build_imputed_vectors(history: History) -> DataFrame:
    features_col = array_to_vector(
        map_matrix("ratios", history.scaling.fill_matrix)
    ).alias("features")
    df = history.statements.select(*STATEMENT_KEY, "label", features_col)
    return repartition_deterministically(
        df, STATEMENT_KEY, get_training_partitions(history.moments.n_rows, N_RATIOS)
    )


def compute_ratio_importances(history: History) -> DataFrame:
    """Compute each ratio's impurity-based importance and rank in a decision tree, random forest and GBT model."""
    spark = history.statements.sparkSession
    train_df = _build_imputed_vectors(history)
    estimators = {
        "decision_tree": DecisionTreeRegressor(maxDepth=DEPTH, seed=SEED),
        "random_forest": RandomForestRegressor(
            numTrees=30, maxDepth=DEPTH, featureSubsetStrategy="sqrt", seed=SEED
        ),
        "boosted_trees": GBTClassifier(maxIter=10, maxDepth=DEPTH, seed=SEED),
    }

    def compute_importances(estimator: Estimator) -> np.ndarray:
        if min(history.class_sizes.values()) == 0:
            return np.zeros(N_RATIOS)
        return estimator.fit(train_df).featureImportances.toArray()

    records = [
        (name, *entry)
        for name, importances in zip(
            estimators,
            run_concurrently(spark, compute_importances, estimators.values()),
        )
        for entry in zip(RATIOS, importances, rank_features(importances))
    ]
    return create_small_dataframe(
        spark, records, "model STRING, attr STRING, importance DOUBLE, rank INT"
    )


def tree_rules(history: History, depth: int = DEPTH, bins: int = 32) -> DataFrame:
    """Fit a decision tree and return each node's split rule and statement counts.

    The root is node 1. Node k routes statements whose ``attr`` is at most ``threshold`` to node 2k and
    the rest to 2k + 1. Both columns are null for leaves.
    """
    spark = history.statements.sparkSession
    schema = "node INT, attr STRING, threshold DOUBLE, n_statements BIGINT, n_bankrupt BIGINT"
    if history.moments.n_rows == 0:
        return create_small_dataframe(spark, [], schema)
    model = DecisionTreeRegressor(maxDepth=depth, maxBins=bins, seed=SEED).fit(
        _build_imputed_vectors(history)
    )
    nodes = read_nodes(spark, model)
    rules, stack = [], [(1, nodes.roots[0])]
    while stack:
        node_id, node_index = stack.pop()
        n_statements, n_bankrupt = nodes.totals[node_index, :2].astype(int)
        attr = threshold = None
        if not nodes.is_leaf[node_index]:
            attr = RATIOS[nodes.feature[node_index]]
            threshold = nodes.threshold[node_index]
            stack += zip((2 * node_id, 2 * node_id + 1), nodes.children[node_index])
        rules.append((node_id, attr, threshold, n_statements, n_bankrupt))
    return create_small_dataframe(spark, sorted(rules), schema)
