"""Feature screening: drop ratios that are unusable for modelling."""

from pyspark.sql import DataFrame

from solvara.operators.missing import screen_ratios
from solvara.operators.moments import compute_moments
from solvara.operators.statements import clean_extracts, ratio_columns
from solvara.schema import STATEMENT_KEY
from solvara.sources.scratch import materialize
from solvara.sources.tables import create_small_dataframe
from solvara.sources.versions import publish


def screen(extracts: DataFrame, output_dir: str) -> DataFrame:
    """Publish the cleaned rows with only the usable ratios as ``screened``, and return a per-ratio report."""
    cleaned = materialize(clean_extracts(extracts.drop("sector_id")))
    moments = compute_moments(cleaned)
    verdicts = screen_ratios(moments)
    selected_ratios = [name for name, verdict in verdicts.items() if verdict == "keep"]
    publish(
        cleaned.select(
            *STATEMENT_KEY,
            *ratio_columns(selected_ratios),
            cleaned.label.alias("class"),
        ),
        f"{output_dir}/screened",
    )
    ratio_stats = zip(
        verdicts.items(),
        moments.n_values,
        moments.n_missing,
        moments.lowest,
        moments.highest,
    )
    report = [
        (
            name,
            n_present,
            n_missing,
            *((min_value, max_value) if n_present else (None, None)),
            verdict,
        )
        for (name, verdict), n_present, n_missing, min_value, max_value in ratio_stats
    ]
    schema = "attr STRING, n_present BIGINT, n_missing BIGINT, lowest DOUBLE, highest DOUBLE, verdict STRING"
    return create_small_dataframe(extracts.sparkSession, report, schema)
