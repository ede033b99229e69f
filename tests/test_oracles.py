"""Each job against the DuckDB statement of what it returns, over the same tables."""

import math
import os

import duckdb
import pytest

from creditspark.plans import applicants, explanations, portfolio
from creditspark.plans.oracles import oracle_statements

JOBS = {
    "roc_auc": portfolio.roc_auc_report,
    "roc_curve": portfolio.roc_curve_report,
    "pr_curve": portfolio.pr_curve_report,
    "average_precision": portfolio.average_precision_report,
    "ks_statistic": portfolio.ks_statistic_report,
    "ks_curve": portfolio.ks_curve_report,
    "brier_score": portfolio.brier_score_report,
    "log_loss": portfolio.log_loss_report,
    "calibration_error": portfolio.calibration_error_report,
    "calibration_table": portfolio.calibration_table_report,
    "classification_metrics": portfolio.classification_metrics_report,
    "metric_comparison": portfolio.metric_comparison_report,
    "business_readout": portfolio.business_readout_report,
    "dataset_profile": applicants.dataset_profile_job,
    "top_decile_lift": portfolio.top_decile_lift_report,
    "confusion_matrix": portfolio.confusion_matrix_report,
    "confusion_metrics": portfolio.confusion_metrics_report,
    "precision_recall_f1": portfolio.precision_recall_f1_report,
    "threshold_cost_curve": portfolio.threshold_cost_curve_report,
    "optimal_threshold": portfolio.optimal_threshold_report,
    "rank_models": portfolio.rank_models_report,
    "policy_frontier": portfolio.policy_frontier_report,
    "dual_threshold_policy": portfolio.dual_threshold_policy_report,
    "fair_dual_threshold_policy": portfolio.fair_dual_threshold_policy_report,
    "fairness_tradeoff": portfolio.fairness_tradeoff_report,
    "lgd_sensitivity": portfolio.lgd_sensitivity_report,
    "policy_bands": portfolio.policy_bands_report,
    "expected_loss": portfolio.expected_loss_report,
    "decision_tier": portfolio.decision_tier_report,
    "ensemble_pd": portfolio.ensemble_pd_report,
    "reason_code_frequency": portfolio.reason_code_frequency_report,
    "validate_decision_log": portfolio.validate_decision_log_report,
    "population_stability": portfolio.population_stability_report,
    "monthly_score_drift": portfolio.monthly_score_drift_report,
    "segment_report": portfolio.segment_report_job,
    "business_features": applicants.business_features_job,
    "installment_behavior": applicants.installment_behavior_job,
    "bureau_features": applicants.bureau_features_job,
    "previous_application_features": applicants.previous_application_features_job,
    "pos_cash_features": applicants.pos_cash_features_job,
    "installment_features": applicants.installment_features_job,
    "credit_card_features": applicants.credit_card_features_job,
    "point_in_time_history": applicants.point_in_time_history,
    "policy_backtest": portfolio.monthly_policy_backtest,
    "union_train_test": applicants.union_train_test_job,
    "balanced_class_weights": applicants.balanced_class_weights_job,
    "oot_split": applicants.oot_split_job,
    "split_summary": applicants.split_summary_job,
    "drift_bins": applicants.drift_bins_job,
    "drift_report": applicants.drift_report_job,
    "normalize_intake": applicants.normalize_intake_job,
    "parse_decision_requests": applicants.parse_decision_requests_job,
    "reason_by_keyword": applicants.reason_by_keyword_job,
    "reason_by_mapper": applicants.reason_by_mapper_job,
    "impute_median": explanations.impute_median_job,
    "impute_mode": explanations.impute_mode_job,
    "one_hot_encode": explanations.one_hot_encode_job,
    "predict_pd": explanations.predict_pd_job,
    "tree_attributions": explanations.tree_attributions_job,
    "global_attribution": explanations.global_attribution_job,
    "reason_codes": explanations.reason_codes_job,
    "riskiest_explanation": explanations.riskiest_explanation_job,
}
STATEMENTS = oracle_statements()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def test_every_statement_has_a_job():
    assert set(STATEMENTS) <= set(JOBS)
