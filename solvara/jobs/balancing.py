"""Write scaled, class-balanced statements for external model training."""

from pyspark.sql import DataFrame

from solvara.models.history import History
from solvara.operators.oversampling import balance_classes
from solvara.sources.versions import publish


def write_balanced_statements(
    extracts_df: DataFrame, output_dir: str, recall: float | None = None
) -> DataFrame:
    """Publish and return the ``balanced`` table: imputed and scaled statements, plus rows flagged ``is_synthetic``.

    Set ``recall`` to use approximate nearest neighbours when the minority class has millions of rows.
    """
    history = History.of(extracts_df)
    return publish(
        balance_classes(history.scaled(), history.class_sizes, recall),
        f"{output_dir}/balanced",
    )
