"""Binary class balancing by synthetic minority oversampling (SMOTE; Chawla et al., JAIR 16, 2002)."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solvara.functions import draws
from solvara.functions.arrays import is_packed, to_matrix, to_packed
from solvara.operators.layout import repeat_rows
from solvara.operators.neighbours import (
    N_NEIGHBOURS,
    nearest_neighbours,
    neighbour_keys,
)
from solvara.operators.ordered import with_random_positions
from solvara.schema import STATEMENT_KEY
from solvara.sources.scratch import materialize

NEIGHBOUR_KEY = neighbour_keys(STATEMENT_KEY)
ROWS_PER_TASK = 500_000


def get_minority_class(class_sizes: Mapping[int, int]) -> int:
    """Return the less frequent label (0 or 1), or 1 on a tie."""
    return 0 if class_sizes[0] < class_sizes[1] else 1


def generate_synthetic_rows(
    df: DataFrame,
    class_sizes: Mapping[int, int],
    k: int = N_NEIGHBOURS,
    recall: float | None = None,
    seed: int = draws.SEED,
) -> DataFrame:
    """Generate enough synthetic minority rows to balance the classes in ``df`` (key, ``label``, ``features``).

    Each row is interpolated at a random fraction ``gap`` between a base statement, whose key it inherits,
    and one of that statement's ``k`` nearest minority neighbours. Rows are allocated evenly across base
    statements, with the remainder assigned at random; ``copy_no`` distinguishes rows with the same base.
    No rows are generated if the minority class has fewer than two statements. Set ``recall`` to use
    approximate neighbour search.
    """
    minority_label = get_minority_class(class_sizes)
    n_minority = class_sizes[minority_label]
    n_synthetic = abs(class_sizes[0] - class_sizes[1])
    minority_df = materialize(
        df.filter(F.col("label") == minority_label).select(
            *STATEMENT_KEY, "label", "features"
        )
    )
    neighbour_pairs = nearest_neighbours(
        minority_df, STATEMENT_KEY, n_minority, k, recall
    )
    copies_per_base, remainder = divmod(n_synthetic, max(n_minority, 1))
    copy_counts = with_random_positions(
        minority_df.select(*STATEMENT_KEY), STATEMENT_KEY, "base", seed=seed
    ).select(
        *STATEMENT_KEY,
        (copies_per_base + (F.col("position") < remainder).cast("bigint")).alias(
            "n_copies"
        ),
    )
    base_df = materialize(
        minority_df.join(
            _collect_neighbours(neighbour_pairs, minority_df).hint("merge"),
            list(STATEMENT_KEY),
        ).join(copy_counts.hint("merge"), list(STATEMENT_KEY))
    )
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, n_synthetic // ROWS_PER_TASK
    )
    row_key = (*STATEMENT_KEY, "copy_no")
    sampled_df = repeat_rows(base_df, STATEMENT_KEY, "n_copies", n_tasks).withColumns(
        {
            "neighbour": F.get(
                "neighbours",
                draws.choice(F.size("neighbours"), "neighbour", *row_key, seed=seed),
            ),
            "gap": draws.uniform("gap", *row_key, seed=seed),
        }
    )
    interpolated = _interpolate(
        "features", "neighbour.features", is_packed(df, "features")
    )
    return sampled_df.select(
        *row_key,
        "label",
        *(f"neighbour.{key}" for key in NEIGHBOUR_KEY),
        "gap",
        interpolated.alias("features"),
    )


def balance_classes(
    df: DataFrame, class_sizes: Mapping[int, int], recall: float | None = None
) -> DataFrame:
    """Union the original rows with those from ``generate_synthetic_rows``, flagged by ``is_synthetic``."""
    synthetic_df = generate_synthetic_rows(df, class_sizes, recall=recall).withColumn(
        "is_synthetic", F.lit(True)
    )
    original_df = df.select(
        *STATEMENT_KEY, "label", "features", F.lit(False).alias("is_synthetic")
    )
    return synthetic_df.unionByName(original_df, allowMissingColumns=True)


def _interpolate(start_col: str, end_col: str, packed: bool) -> Column:
    """Linearly interpolate between two vectors at fraction ``gap``, preserving their array or packed format."""
    if not packed:
        return F.zip_with(
            start_col,
            end_col,
            lambda base, neighbour: base + F.col("gap") * (neighbour - base),
        )

    def interpolate(bases: pa.Array, neighbours: pa.Array, gaps: pa.Array) -> pa.Array:
        base_matrix = to_matrix(bases)
        return to_packed(
            base_matrix
            + gaps.to_numpy()[:, None] * (to_matrix(neighbours) - base_matrix)
        )

    return F.arrow_udf(interpolate, "BINARY")(start_col, end_col, "gap")


def _collect_neighbours(
    neighbour_pairs: DataFrame, minority_df: DataFrame
) -> DataFrame:
    """Collect each statement's neighbour keys and features into a small ``neighbours`` array, nearest first."""
    # Arbitrarily many identical statements can share the same few neighbours, creating hot join keys. At
    # distance 0 the features are equal, so join on the statement's own key instead to avoid skew.
    join_keys = [f"source_{key}" for key in STATEMENT_KEY]
    keyed_pairs = neighbour_pairs.withColumns(
        {
            join_key: F.when(F.col("distance") == 0, F.col(base_key)).otherwise(
                F.col(neighbour_key)
            )
            for join_key, base_key, neighbour_key in zip(
                join_keys, STATEMENT_KEY, NEIGHBOUR_KEY
            )
        }
    )
    features = minority_df.select(*STATEMENT_KEY, "features").toDF(
        *join_keys, "features"
    )
    return (
        keyed_pairs.join(features.hint("merge"), join_keys)
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", *NEIGHBOUR_KEY, "features"))
            ).alias("neighbours")
        )
    )
