"""Missing-value profiling, screening and imputation for ratios."""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solvara.functions.cells import (
    count_missing,
    parse_decimal,
    is_blank,
    is_finite,
    ratio_cells,
    ratio_name,
    trim_whitespace,
)
from solvara.operators.layout import use_all_cores
from solvara.operators.moments import Moments, fill_missing
from solvara.operators.statements import (
    build_ratio_positions,
    name_ratios,
    explode_ratios,
)
from solvara.schema import RATIOS, STATEMENT_KEY

log = logging.getLogger(__name__)

_CAUSE_COLUMNS = ("n_present", "n_blank", "n_question", "n_zero", "n_unreadable")
_PRESENT, _BLANK, _QUESTION, _ZERO, _UNREADABLE = range(len(_CAUSE_COLUMNS))


def count_missing_by_cause(extracts: DataFrame) -> DataFrame:
    """Return one row per ratio with counts of its present, blank, question mark, zero and unparseable raw cells."""
    text, value = F.col("text"), F.col("value")
    cause = (
        F.when(value == 0, _ZERO)
        .when(is_finite(value), _PRESENT)
        .when(is_blank(text), _BLANK)
        .when(trim_whitespace(text) == "?", _QUESTION)
        .otherwise(_UNREADABLE)
    )
    cause_counts = (
        use_all_cores(extracts, STATEMENT_KEY)
        .select(F.posexplode(ratio_cells()).alias("position", "text"))
        .withColumn("value", parse_decimal(text))
        .groupBy("position", cause.alias("cause"))
        .agg(F.count("*").alias("n"))
    )
    return (
        cause_counts.unionByName(
            build_ratio_positions(extracts.sparkSession), allowMissingColumns=True
        )
        .groupBy("position")
        .agg(
            *(
                F.expr(f"sum(if(cause = {code}, n, 0)) AS {name}")
                for code, name in enumerate(_CAUSE_COLUMNS)
            ),
            F.expr(f"sum(if(cause != {_PRESENT}, n, 0)) AS n_missing"),
        )
        .withColumn(
            "missing_share", F.expr("try_divide(n_missing, n_missing + n_present)")
        )
        .transform(name_ratios)
    )


def count_missing_by_group(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_rows``, ``n_missing`` and ``missing_share`` per group and ratio from cleaned rows."""
    counts = (
        explode_ratios(df, *group_cols)
        .groupBy(*group_cols, "position")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
        )
    )
    missing_share = (F.col("n_missing") / F.col("n_rows")).alias("missing_share")
    return counts.select(
        *group_cols,
        ratio_name("position").alias("attr"),
        "n_rows",
        "n_missing",
        missing_share,
    )


def screen_ratios(moments: Moments) -> dict[str, str]:
    """Classify each ratio as ``empty``, ``constant``, ``sparse`` (over a third missing) or ``keep``."""
    drop_conditions = {
        "empty": moments.n_values == 0,
        "constant": moments.lowest == moments.highest,
        "sparse": 3 * moments.n_missing > moments.n_rows,
    }
    return dict(
        zip(
            RATIOS,
            np.select(
                list(drop_conditions.values()), list(drop_conditions), "keep"
            ).tolist(),
        )
    )


def impute_with_means(df: DataFrame, moments: Moments) -> DataFrame:
    """Impute nulls in ``ratios`` with the means and add ``n_filled``, the number of imputed values per row.

    An all-null ratio has no mean, so it stays null and is reported in a warning.
    """
    empty_ratios = [
        name for name, n_values in zip(RATIOS, moments.n_values) if n_values == 0
    ]
    if empty_ratios:
        log.warning(
            "No mean exists for %s; these ratios stay null.", ", ".join(empty_ratios)
        )
    return df.withColumns(
        {
            "n_filled": count_missing("ratios") - len(empty_ratios),
            "ratios": fill_missing("ratios", moments.known_means),
        }
    )
