"""Compare each query that has a SQL equivalent against that SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from voxmood.queries import (
    catalog,
    corpus,
    evaluation,
    feature_store,
    features,
    inputs,
    sampling,
    serving,
    sweeps,
)

SQL_BY_QUERY = {
    corpus.parse_clip_names: corpus.CLIP_NAMES_SQL,
    corpus.clip_metadata: corpus.CLIP_METADATA_SQL,
    corpus.attach_labels: corpus.LABELLED_FEATURES_SQL,
    inputs.examples: inputs.EXAMPLES_SQL,
    features.preview_features: features.FIRST_ROWS_SQL,
    features.export_stamped_features: features.TIMESTAMPED_FEATURES_SQL,
    features.scaler_statistics: features.SCALER_STATISTICS_SQL,
    features.standard_scale: features.STANDARD_SCALED_SQL,
    features.minmax_scale: features.MINMAX_SCALED_SQL,
    sampling.class_distribution: sampling.CLASS_DISTRIBUTION_SQL,
    sampling.train_test_split: sampling.SPLIT_SQL,
    sampling.stratified_folds: sampling.SHUFFLED_FOLDS_SQL,
    sampling.stratified_folds_unshuffled: sampling.UNSHUFFLED_FOLDS_SQL,
    sampling.training_subsets: sampling.TRAINING_SUBSETS_SQL,
    feature_store.conform_to_spec: feature_store.COMPLETENESS_REPORT_SQL,
    feature_store.select_features: feature_store.SELECTED_FEATURES_SQL,
    feature_store.derived_feature_set: feature_store.SPECTRUM_SUMMARY_SQL,
    feature_store.materialize_offline_features: feature_store.OFFLINE_STORE_SQL,
    feature_store.materialize_online_features: feature_store.ONLINE_STORE_SQL,
    feature_store.training_table_point_in_time: feature_store.POINT_IN_TIME_FEATURES_SQL,
    feature_store.retrieve_model_features: feature_store.RETRIEVED_FEATURES_SQL,
    feature_store.past_month_customer_features: feature_store.PAST_MONTH_ORDERS_SQL,
    feature_store.recent_activity_stream: feature_store.RECENT_ACTIVITY_SQL,
    catalog.latest_versions: catalog.LATEST_VERSIONS_SQL,
    catalog.next_versions: catalog.NEXT_VERSIONS_SQL,
    catalog.first_free_versions: catalog.FIRST_FREE_VERSIONS_SQL,
    catalog.list_feature_sets: catalog.FEATURE_SET_ENTITIES_SQL,
    catalog.register_audio_corpus: catalog.REGISTERED_CORPUS_SQL,
    catalog.publish_feature_versions: catalog.WEEKLY_VERSIONS_SQL,
    catalog.read_feature_version: catalog.LOADED_VERSIONS_SQL,
    catalog.register_and_reload_models: catalog.MODEL_DESCRIPTIONS_SQL,
    evaluation.run_accuracy: evaluation.RUN_ACCURACY_SQL,
    evaluation.per_class_scores: evaluation.PER_CLASS_SCORES_SQL,
    evaluation.macro_scores: evaluation.MACRO_SCORES_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.confusion_normalized: evaluation.CONFUSION_NORMALIZED_SQL,
    evaluation.confusion_table: evaluation.CONFUSION_TABLE_SQL,
    evaluation.confusion_counts_stream: evaluation.CONFUSION_COUNTS_SQL,
    evaluation.accuracy_by_speaker: evaluation.SPEAKER_ACCURACY_SQL,
    evaluation.fold_summary: evaluation.FOLD_SUMMARY_SQL,
    evaluation.curve_bands: evaluation.CURVE_BANDS_SQL,
    sweeps.log_runs: sweeps.RUN_RECORDS_SQL,
    sweeps.best_trial: sweeps.BEST_TRIALS_SQL,
    sweeps.pending_grid_trials: sweeps.PENDING_CANDIDATES_SQL,
    sweeps.bandit_stopping: sweeps.BANDIT_STOPS_SQL,
    sweeps.median_stopping: sweeps.MEDIAN_STOPS_SQL,
    sweeps.sweep_leaders_stream: sweeps.SWEEP_LEADERS_SQL,
    serving.route_traffic: serving.ROUTES_SQL,
}


@pytest.fixture(scope="module")
def started(spark, any_dir):
    """Yield a future per query, run concurrently because a single query leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(query, spark, any_dir) for query in SQL_BY_QUERY}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_without_cartesian_product(started, any_dir, query):
    result = started[query].result()
    assert_matches_sql(result, SQL_BY_QUERY[query], any_dir)
    assert "CartesianProduct" not in get_physical_plan(result)
    assert "NestedLoopJoin" not in get_physical_plan(result)
