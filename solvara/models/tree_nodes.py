"""Array representation of fitted trees, used for scoring, rule extraction and pruning."""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from solvara.functions.arrays import to_list_array, to_matrix
from solvara.sources.scratch import new_run_dir

_SCALAR_FIELDS = ("feature", "threshold", "prediction")
_LIST_FIELDS = ("children", "totals")


@dataclass(frozen=True)
class TreeNodes:
    """The nodes of one or more trees, indexed globally across trees.

    A row goes to the second of a node's ``children`` if its ``feature`` exceeds the ``threshold``. Both
    children of a leaf point to the leaf itself. ``totals`` holds each node's training impurity statistics:
    per-class row counts for a classification tree, or the row count and label sums for a regression tree.
    """

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    prediction: np.ndarray
    totals: np.ndarray

    @property
    def is_leaf(self) -> np.ndarray:
        """Whether each node is a leaf."""
        return self.children[:, 0] == self.children[:, 1]

    @cached_property
    def depth(self) -> int:
        """The maximum number of splits from a root to a leaf."""
        return len(self.levels()) - 1

    @cached_property
    def shares(self) -> np.ndarray:
        """The fraction of class 1 rows at each node. Applies to classification trees only."""
        return self.totals[:, 1] / np.maximum(self.totals.sum(axis=1), 1)

    def levels(self) -> list[np.ndarray]:
        """Return the node indices at each depth, starting from the roots."""
        levels, is_internal = [self.roots], ~self.is_leaf
        while len(parents := levels[-1][is_internal[levels[-1]]]):
            levels.append(self.children[parents].ravel())
        return levels

    def pruned(self, max_depth: int) -> "TreeNodes":
        """Return the classification trees pruned as if they had been trained with ``max_depth``.

        Sibling leaves that predict the same class are merged, matching Spark ML's behaviour.
        """
        levels, is_leaf = self.levels(), self.is_leaf
        for level in levels[max_depth:]:
            is_leaf[level] = True
        for level in reversed(levels[:max_depth]):
            left, right = self.children[level].T
            is_leaf[level] = (
                is_leaf[left]
                & is_leaf[right]
                & (self.prediction[left] == self.prediction[right])
            )
        return replace(
            self,
            children=np.where(
                is_leaf[:, None], np.arange(len(is_leaf))[:, None], self.children
            ),
        )

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row, with one column per tree."""
        values = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        children, leaf_indices = self.children.ravel(), []
        # Traverse one tree at a time to keep its nodes in the CPU cache.
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in range(self.depth):
                goes_right = values.take(
                    row_offsets + self.feature.take(node)
                ) > self.threshold.take(node)
                node = children.take(node + node + goes_right)
            leaf_indices.append(node)
        return np.transpose(leaf_indices)

    def votes(self, features: np.ndarray) -> np.ndarray:
        """Return each row's class 1 probability, with one column per classification tree."""
        return self.shares[self.leaves(features)]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the nodes as Parquet to ``model_dir``, which must not already exist."""
        node_ids = np.arange(len(self.feature))
        columns = {"node": node_ids, "is_root": np.isin(node_ids, self.roots)}
        columns |= {name: getattr(self, name) for name in _SCALAR_FIELDS}
        columns |= {name: to_list_array(getattr(self, name)) for name in _LIST_FIELDS}
        # Broadcast the Arrow table to keep it columnar; a local DataFrame would create one object per node.
        table = spark.sparkContext.broadcast(pa.table(columns))
        schema = from_arrow_schema(table.value.schema)
        spark.range(1, numPartitions=1).mapInArrow(
            lambda _: table.value.to_batches(), schema
        ).write.parquet(model_dir)
        table.destroy()

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "TreeNodes":
        """Load nodes written by ``save``."""
        table = spark.read.parquet(model_dir).toArrow().sort_by("node")
        return cls(
            roots=np.flatnonzero(table["is_root"].to_numpy()),
            **{name: table[name].to_numpy() for name in _SCALAR_FIELDS},
            **{name: to_matrix(table[name]) for name in _LIST_FIELDS},
        )


def read_nodes(spark: SparkSession, model: Model) -> TreeNodes:
    """Save a fitted tree or ensemble and read its nodes back, since the Python API does not expose them."""
    model_dir = new_run_dir(spark, "trees")
    model.write().session(spark).save(model_dir)
    model_df = spark.read.parquet(f"{model_dir}/data")
    model_df = model_df.selectExpr(
        ["treeID", "nodeData.*"]
        if "treeID" in model_df.columns
        else ["0 AS treeID", "*"]
    )
    nodes_df = model_df.selectExpr(
        "treeID",
        "id",
        "if(leftChild < 0, array(id, id), array(leftChild, rightChild)) AS children",
        "split.featureIndex AS feature",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "prediction",
        "impurityStats AS totals",
    )
    table = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    root_indices = np.arange(table.num_rows) - table["id"].to_numpy()
    return TreeNodes(
        roots=np.unique(root_indices),
        children=root_indices[:, None] + to_matrix(table["children"]),
        feature=table["feature"].to_numpy(),
        threshold=table["threshold"].to_numpy(),
        prediction=table["prediction"].to_numpy(),
        totals=to_matrix(table["totals"]),
    )
