"""Map each job whose result can be expressed in SQL to its reference query."""

from tidefit.plans import (
    cleaning,
    cleaning_sql,
    diagnostics,
    diagnostics_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    splits,
    splits_sql,
    steps,
    steps_sql,
    submissions,
    submissions_sql,
    workflows,
    workflows_sql,
)
from tidefit.streaming import manifests, metrics, monitoring, predictions, results_sql

BATCH_STATEMENTS = {
    workflows.feature_table_job: workflows_sql.FEATURE_TABLE,
    ingest.manifest_csv_load: ingest_sql.ACCEPTED_RECORDS,
    ingest.manifest_rejects: ingest_sql.REJECTED_RECORDS,
    ingest.manifest_schema_inference: ingest_sql.INFERRED_SCHEMAS,
    ingest.passenger_csv_export: ingest_sql.EXPORTED_PASSENGERS,
    profiling.title_survival_summary: profiling_sql.TITLE_SURVIVAL_SUMMARY,
    profiling.passenger_preview: profiling_sql.FIRST_PASSENGERS,
    profiling.missing_profile: profiling_sql.MISSING_PROFILE,
    profiling.survival_by_category: profiling_sql.SURVIVAL_BY_CATEGORY,
    profiling.title_age_means: profiling_sql.TITLE_AGE_MEANS,
    profiling.category_shift_report: profiling_sql.CATEGORY_SHIFTS,
    cleaning.cleaned_passengers: cleaning_sql.CLEANED_PASSENGERS,
    cleaning.drop_sparse_columns: cleaning_sql.SPARSE_COLUMN_DECISIONS,
    cleaning.impute_age_by_title: cleaning_sql.AGES_IMPUTED_BY_TITLE,
    cleaning.impute_fare_by_ticket: cleaning_sql.FARES_IMPUTED_BY_TICKET,
    cleaning.impute_mode: cleaning_sql.MODES_IMPUTED,
    cleaning.unusable_training_rows: cleaning_sql.UNUSABLE_VALUES,
    features.category_dictionaries: features_sql.CATEGORY_DICTIONARIES,
    features.ticket_index: features_sql.TICKET_INDEXES,
    features.category_decode: features_sql.MODEL_CATEGORY_INDEXES,
    features.fitted_features: features_sql.FITTED_FEATURES,
    features.holdout_features: features_sql.HOLDOUT_FEATURES,
    features.feature_statistics: features_sql.FEATURE_STATISTICS,
    features.travel_group_features: features_sql.TRAVEL_GROUPS,
    features.fare_quantile_bins: features_sql.FARE_BINS,
    splits.keyed_split: splits_sql.KEYED_SPLIT,
    scoring.saved_model_scores: scoring_sql.LATEST_MODEL_SCORES,
    scoring.saved_model_comparison: scoring_sql.MODEL_COMPARISON,
    scoring.model_change_flips: scoring_sql.FLIPPED_PREDICTIONS,
    scoring.top_scored_passengers: scoring_sql.TOP_SCORED_PASSENGERS,
    scoring.passenger_merge: scoring_sql.MERGED_PASSENGERS,
    scoring.daily_scoring_backfill: scoring_sql.SCORES_BY_DAY,
    diagnostics.prediction_explanations: diagnostics_sql.FEATURE_CONTRIBUTIONS,
    diagnostics.distribution_drift: diagnostics_sql.DISTRIBUTION_DISTANCES,
    submissions.sex_baseline_export: submissions_sql.SEX_BASELINE,
    submissions.submission_validation: submissions_sql.SUBMISSION_ERRORS,
    submissions.submission_grading: submissions_sql.SUBMISSION_GRADES,
    evaluation.score_label_pairs: evaluation_sql.SCORE_LABEL_PAIRS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.class_metrics: evaluation_sql.CLASS_METRICS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.roc_curve_thinned: evaluation_sql.DOWNSAMPLED_ROC_CURVE,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.roc_report: evaluation_sql.ROC_PLOT,
    evaluation.precision_recall_curve: evaluation_sql.PRECISION_RECALL_CURVE,
    evaluation.binary_metrics: evaluation_sql.ROC_AND_PR_AUC,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.segment_metrics: evaluation_sql.SEGMENT_METRICS,
    evaluation.score_calibration: evaluation_sql.CALIBRATION,
    steps.numeric_inputs: steps_sql.NUMERIC_INPUTS,
    steps.without_free_text: steps_sql.WITHOUT_FREE_TEXT,
    steps.missing_flags: steps_sql.MISSING_FLAGS,
    steps.nobody_survives: steps_sql.ALL_NEGATIVE_BASELINE,
    steps.raw_titles: steps_sql.RAW_TITLES,
    steps.recoded_titles: steps_sql.RECODED_TITLES,
    steps.mean_age_by_title: steps_sql.MEAN_AGE_BY_TITLE,
    steps.ages_filled_by_title: steps_sql.AGES_FILLED_BY_TITLE,
    steps.ages_filled_by_class: steps_sql.AGES_FILLED_BY_CLASS,
    steps.port_counts_around_fill: steps_sql.PORT_COUNTS,
    steps.ports_filled: steps_sql.PORTS_FILLED,
    steps.family_sizes: steps_sql.FAMILY_SIZES,
    steps.alone_flags: steps_sql.ALONE_FLAGS,
    steps.cabin_codes: steps_sql.CABIN_CODES,
    steps.age_quartiles: steps_sql.AGE_QUARTILES,
    steps.indexed_categories: steps_sql.INDEXED_CATEGORIES,
    steps.decoded_categories: steps_sql.DECODED_CATEGORIES,
    steps.encoded_new_passengers: steps_sql.ENCODED_NEW_PASSENGERS,
    steps.assembled_features: steps_sql.EXAMPLE_FEATURES,
    steps.feature_sample: steps_sql.FEATURE_SAMPLE,
    steps.first_scores: steps_sql.FIRST_SCORES,
    steps.saved_model_export: steps_sql.LATEST_MODEL_PREDICTIONS,
    steps.accuracy_by_scorer: steps_sql.ACCURACY,
    steps.weighted_precision_by_scorer: steps_sql.WEIGHTED_PRECISION,
    steps.weighted_f1_by_scorer: steps_sql.WEIGHTED_F1,
}

STREAMING_STATEMENTS = {
    manifests.stream_manifest_load: results_sql.RECORDS_BY_FILE,
    predictions.stream_scoring: results_sql.MESSAGE_SCORES,
    predictions.stream_prediction_upsert: results_sql.CURRENT_PREDICTIONS,
    predictions.stream_outcome_match: results_sql.OUTCOME_MATCHES,
    monitoring.stream_missing_profile: results_sql.MISSING_BY_DAY,
    monitoring.stream_title_age_means: results_sql.AGE_IMPUTATION_STATS,
    monitoring.stream_unseen_categories: results_sql.UNSEEN_VALUES,
    metrics.stream_daily_metrics: results_sql.DAILY_METRICS,
    metrics.stream_roc_curve: results_sql.ROC_AT_FIXED_THRESHOLDS,
}
