"""Salted joins and aggregations for skewed keys.

The salt is derived from a second column, and each key is replicated only to the salts that occur with it.
A rare key therefore costs one row and a hot key one row per salt, so hot keys need not be known in advance.
All functions scan their input twice, so pass DataFrames that are materialized or cheap to recompute.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvara.operators.layout import LookupTable, get_shuffle_partitions

ROWS_PER_SHARE = 2_048
_SALT = "_salt"


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    return rows.withColumn(
        _SALT,
        F.pmod(F.hash(F.xxhash64(spread_by)), F.lit(2 * get_shuffle_partitions(rows))),
    )


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to ``table``, salting by ``spread_by``. ``table`` must be unique on ``key``."""
    salted = _with_salt(rows, spread_by)
    salted_lookup = salted.select(key, _SALT).distinct().join(table, key)
    return salted.join(salted_lookup, [key, _SALT], "left").drop(_SALT)


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    figures: Mapping[str, tuple[Column, Callable[[str], Column]]],
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``.

    ``figures`` maps each output column to a partial aggregate and a function that merges the partial results.
    Rows with the same ``spread_by`` value share a salt, so distinct counts of that column can be summed.
    """
    salted = _with_salt(rows, spread_by)
    partials = salted.groupBy(key, _SALT).agg(
        *(partial.alias(name) for name, (partial, _) in figures.items())
    )
    window = Window.partitionBy(key)
    aggregates = partials.withColumns(
        {name: combine(name).over(window) for name, (_, combine) in figures.items()}
    )
    return salted.join(
        aggregates if having is None else aggregates.filter(having), [key, _SALT]
    ).drop(_SALT)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: tuple[str, str]
) -> DataFrame:
    """Inner-join two DataFrames whose join keys may be skewed on either side.

    Rows are first counted per key. A side with more than ``ROWS_PER_SHARE`` rows for a key is hashed by its
    ``spread_by`` column into salt buckets of about that size, and each pair of buckets is joined separately.
    Only rows with hot keys are replicated.
    """
    sides = {"left": left, "right": right}
    tagged_keys = [
        df.select(*keys, F.lit(side).alias("side")) for side, df in sides.items()
    ]
    n_buckets = [
        F.ceil(F.count_if(F.col("side") == side) / ROWS_PER_SHARE).alias(
            f"{side}_shares"
        )
        for side in sides
    ]
    buckets_per_key = DataFrame.union(*tagged_keys).groupBy(*keys).agg(*n_buckets)
    hot_keys = LookupTable(
        buckets_per_key.filter("left_shares > 1 OR right_shares > 1"), keys
    )

    def add_salts(side: str, other_side: str, hash_col: str) -> DataFrame:
        own_salt = F.expr(
            f"pmod(xxhash64({hash_col}), coalesce({side}_shares, 1)) AS {side}_share"
        )
        other_salts = F.expr(
            f"explode(sequence(0, coalesce({other_side}_shares, 1) - 1)) AS {other_side}_share"
        )
        candidates = hot_keys.join(sides[side], "left").filter(
            f"{other_side}_shares IS DISTINCT FROM 0"
        )
        return candidates.select(*sides[side].columns, own_salt, other_salts)

    left = add_salts("left", "right", spread_by[0])
    right = add_salts("right", "left", spread_by[1])
    return left.join(right.hint("merge"), [*keys, "left_share", "right_share"]).drop(
        "left_share", "right_share"
    )
