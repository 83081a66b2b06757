"""Test every SQL-expressible analysis against its reference query, on typical and edge-case tables."""

import pytest

from solvara.plans import (
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    profiling,
    profiling_sql,
)
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    ingest.load_yearly_extracts: ingest_sql.LOADED_ROWS,
    ingest.quarantine_extract_lines: ingest_sql.QUARANTINED_LINES,
    ingest.infer_extract_schemas: ingest_sql.COLUMN_TYPES,
    ingest.check_extract_headers: ingest_sql.HEADER_CHECKS,
    ingest.stack_and_number_rows: ingest_sql.NUMBERED_ROWS,
    ingest.clean_ratios: ingest_sql.CLEAN_ROWS,
    ingest.clean_ratios_literal: ingest_sql.EXACT_SENTINEL_CLEAN_ROWS,
    ingest.merge_filings: ingest_sql.MERGED_STATEMENTS,
    ingest.attach_outcomes: ingest_sql.LABELLED_FILINGS,
    profiling.missing_profile: profiling_sql.MISSING_BY_CAUSE,
    profiling.missing_by_year_and_class: profiling_sql.MISSING_BY_YEAR_AND_CLASS,
    profiling.screen_columns: profiling_sql.RATIO_SCREENING,
    profiling.class_balance: profiling_sql.CLASS_SHARES,
    profiling.class_balance_by_sector: profiling_sql.SECTOR_RATES,
    profiling.ratio_summary_by_class: profiling_sql.RATIO_SUMMARIES,
    profiling.bankrupt_histograms: profiling_sql.BANKRUPT_HISTOGRAMS,
    profiling.class_histograms: profiling_sql.CLASS_HISTOGRAMS,
    profiling.class_density_curves: profiling_sql.DENSITY_CURVES,
    features.mean_impute: features_sql.MEAN_IMPUTED,
    features.assemble_complete_vectors: features_sql.COMPLETE_VECTORS,
    features.unit_deviation_scale: features_sql.SCALED_BY_EARLIER_YEARS,
    features.minority_neighbours: features_sql.NEAREST_MINORITY_NEIGHBOURS,
    features.covariance_matrix: features_sql.COVARIANCES,
    explanation.feature_ranking_anova: explanation_sql.ANOVA_RANKING,
    explanation.single_ratio_auc: explanation_sql.AUC_PER_RATIO,
    evaluation.confusion_table: evaluation_sql.CONFUSION_TABLE,
    evaluation.classification_metrics: evaluation_sql.METRICS,
    evaluation.roc_auc: evaluation_sql.AUC_BY_MODEL,
    evaluation.roc_auc_interval: evaluation_sql.AUC_CONFIDENCE_INTERVALS,
    evaluation.score_calibration: evaluation_sql.CALIBRATION,
    evaluation.roc_curve: evaluation_sql.ROC_CURVES,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.best_f1_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.monthly_leaderboard: evaluation_sql.MONTHLY_RANKING,
    evaluation.sector_model_quality: evaluation_sql.SECTOR_METRICS,
    evaluation.model_disagreement: evaluation_sql.MODEL_PAIRS,
    evaluation.sector_watchlist: evaluation_sql.WATCHLISTS,
}

EMPTY_INPUT_ROW_COUNTS = {
    profiling.missing_profile: 64,
    profiling.screen_columns: 64,
    features.covariance_matrix: 2080,
    explanation.feature_ranking_anova: 64,
    explanation.single_ratio_auc: 64,
}


@pytest.mark.parametrize("analysis", REFERENCE_SQL)
def test_result_matches_reference_sql(spark, data_dir, analysis):
    assert_matches_sql(analysis(spark, data_dir), REFERENCE_SQL[analysis], data_dir)


@pytest.mark.parametrize("analysis", REFERENCE_SQL)
def test_empty_input_returns_expected_row_count(spark, empty_dir, analysis):
    assert len(analysis(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        analysis, 0
    )
