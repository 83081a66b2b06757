"""DuckDB SQL equivalents of the analyses in ``solvara.plans.evaluation``."""

from solvara.plans.shared_sql import (
    CONFUSION_COUNTS,
    PRECISION_AND_RECALL,
    LABELLED_SCORES,
    VALID_SCORES,
)


def with_midranks(relation: str, group_cols: str) -> str:
    """Build a subquery that ranks scores within each group as ``midrank``, assigning ties their average rank."""
    return f"""(
    SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score NULLS LAST)
        + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS midrank
    FROM {relation}
)"""


# ROC AUC from the Mann-Whitney U statistic. Requires a midrank column.
AUC = "(sum(midrank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)"

_F1 = "2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_positive"

_COUNTS_BY_THRESHOLD = f"""(
    SELECT model_name, score AS threshold,
        (sum(sum(label)) OVER falling)::BIGINT AS tp,
        (sum(sum(1 - label)) OVER falling)::BIGINT AS fp,
        (sum(sum(label)) OVER model)::BIGINT - tp AS fn,
        (sum(sum(1 - label)) OVER model)::BIGINT - fp AS tn
    FROM {LABELLED_SCORES} GROUP BY model_name, score
    WINDOW model AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY score DESC)
)"""

_DATED_SCORES = f"""(
    SELECT *, date_trunc('month', scored_at)::DATE AS month FROM {LABELLED_SCORES} WHERE scored_at IS NOT NULL
)"""

CONFUSION_TABLE = f"SELECT model_name, label, prediction, count(*) AS n_rows FROM {LABELLED_SCORES} GROUP BY ALL"

METRICS = f"""
SELECT model_name, {CONFUSION_COUNTS}, avg((label = prediction)::INT) AS accuracy,
    {PRECISION_AND_RECALL}, {_F1},
    avg(label) * coalesce(f1_positive, 0)
        + avg(1 - label) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS f1_weighted,
    sqrt(avg(pow(label - prediction, 2))) AS rmse
FROM {LABELLED_SCORES} GROUP BY model_name
"""

AUC_BY_MODEL = f"""
SELECT model_name, count(*) FILTER (label = 1) AS n_bankrupt, count(*) FILTER (label = 0) AS n_surviving,
    count(DISTINCT score) AS n_scores, {AUC} AS auc
FROM {with_midranks(LABELLED_SCORES, "model_name")} GROUP BY model_name
"""

AUC_CONFIDENCE_INTERVALS = f"""
WITH overall AS (SELECT model_name, label, score, midrank AS overall_rank FROM {with_midranks(LABELLED_SCORES, "model_name")}),
placed AS (
    SELECT *, (overall_rank - midrank) / nullif(
        count(*) OVER (PARTITION BY model_name) - count(*) OVER (PARTITION BY model_name, label), 0
    ) AS placement
    FROM {with_midranks("overall", "model_name, label")}
)
SELECT model_name, count(*) FILTER (label = 1) AS n_bankrupt, count(*) FILTER (label = 0) AS n_surviving,
    avg(placement) FILTER (label = 1) AS auc,
    sqrt(
        var_samp(placement) FILTER (label = 1) / n_bankrupt + var_samp(placement) FILTER (label = 0) / n_surviving
    ) AS standard_error,
    if(standard_error IS NULL, NULL, greatest(auc - 1.96 * standard_error, 0)) AS auc_low,
    if(standard_error IS NULL, NULL, least(auc + 1.96 * standard_error, 1)) AS auc_high
FROM placed GROUP BY model_name
"""

CALIBRATION = f"""
SELECT model_name, least(floor(score * 10), 9)::INT AS band, count(*) AS n_rows, avg(score) AS mean_score,
    avg(label) AS bankruptcy_rate, avg(pow(score - label, 2)) AS brier
FROM {LABELLED_SCORES} GROUP BY ALL
"""

ROC_CURVES = f"""
SELECT model_name, threshold, tp, fp, tp / nullif(tp + fn, 0) AS tpr, fp / nullif(fp + tn, 0) AS fpr,
    tp / (tp + fp) AS precision
FROM {_COUNTS_BY_THRESHOLD}
"""

THRESHOLD_SWEEP = f"""
SELECT model_name, step, {CONFUSION_COUNTS}, {PRECISION_AND_RECALL}, {_F1}
FROM (
    SELECT model_name, label, step::INT AS step, (score > step / 100)::INT AS prediction
    FROM {LABELLED_SCORES}, range(101) AS steps(step)
)
GROUP BY model_name, step
"""

BEST_THRESHOLDS = f"""
SELECT *, {PRECISION_AND_RECALL}, {_F1} FROM {_COUNTS_BY_THRESHOLD} WHERE tp + fn > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1_positive DESC, threshold DESC) = 1
"""

MONTHLY_RANKING = f"""
SELECT *, row_number() OVER (PARTITION BY month ORDER BY auc DESC NULLS LAST, model_name)::INT AS rank
FROM (
    SELECT month, model_name, count(*) AS n_rows, avg((label = prediction)::INT) AS accuracy, {AUC} AS auc
    FROM {with_midranks(_DATED_SCORES, "month, model_name")} GROUP BY month, model_name
)
"""

SECTOR_METRICS = f"""
SELECT model_name, sector_id, sector_name, {CONFUSION_COUNTS}, {PRECISION_AND_RECALL}, {AUC} AS auc
FROM {with_midranks(LABELLED_SCORES, "model_name, sector_id")} LEFT JOIN sectors USING (sector_id)
GROUP BY model_name, sector_id, sector_name
"""

MODEL_PAIRS = f"""
WITH kept AS (
    SELECT *, label = prediction AS correct FROM {LABELLED_SCORES}
    QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, case_id)
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
    count(*) FILTER (a.correct AND b.correct) AS both_right,
    count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
    count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
    count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
    avg(abs(a.score - b.score)) AS mean_score_gap
FROM kept a JOIN kept b USING (case_id) WHERE a.model_name < b.model_name GROUP BY ALL
"""

WATCHLISTS = f"""
SELECT model_name, sector_id, sector_name,
    row_number() OVER (PARTITION BY model_name, sector_id ORDER BY score DESC, case_id)::INT AS rank,
    case_id, score
FROM (
    FROM {VALID_SCORES} QUALIFY 1 = row_number() OVER (
        PARTITION BY model_name, case_id ORDER BY scored_at DESC NULLS LAST, score_id DESC
    )
)
LEFT JOIN sectors USING (sector_id) QUALIFY rank <= 20
"""
