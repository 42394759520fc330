"""Tests that every job expressible in SQL returns the same rows, column names and types as DuckDB."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fitloom.plans import (
    agents,
    agents_sql,
    blackjack,
    blackjack_sql,
    boards,
    boards_sql,
    hashing,
    hashing_sql,
    landmarks,
    landmarks_sql,
    photos,
    photos_sql,
    plates,
    plates_sql,
    regression,
    regression_sql,
    searches,
    searches_sql,
    series,
    series_sql,
    training,
    training_sql,
)
from fitloom.streaming import jobs as streams
from fitloom.streaming import jobs_sql as streams_sql
from tests.support import LARGE_TABLE_CONFIG, assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    regression.linreg_train_and_score: regression_sql.PREDICTIONS,
    regression.linreg_fit_weights: regression_sql.WEIGHTS,
    regression.linreg_loss_curve: regression_sql.LOSS_CURVE,
    regression.linreg_intercept_forms: regression_sql.LOSS_CURVES_BY_FORM,
    regression.linreg_scaled_holdout: regression_sql.HOLDOUT_ERRORS,
    regression.linreg_fit_per_dataset: regression_sql.WEIGHTS_PER_DATASET,
    training.epoch_losses: training_sql.EPOCH_LOSSES,
    training.best_epoch: training_sql.BEST_EPOCHS,
    hashing.lsh_fit_and_hash: hashing_sql.HASHES,
    hashing.lsh_sparse_hash: hashing_sql.BASKET_HASHES,
    hashing.lsh_nearest_to_key: hashing_sql.NEAREST_TO_KEY,
    hashing.vector_key_distances: hashing_sql.KEY_DISTANCES,
    hashing.lsh_bucket_profile: hashing_sql.BUCKET_PROFILE,
    hashing.lsh_recall_report: hashing_sql.RECALL,
    hashing.embedding_bucket_neighbours: hashing_sql.EMBEDDING_NEIGHBOURS,
    series.series_csv_load: series_sql.VALIDATED_ROWS,
    series.series_forecast_report: series_sql.FORECASTS,
    series.series_long_standardized: series_sql.STANDARDIZED,
    series.series_fitted_history: series_sql.FITTED_HISTORY,
    series.series_milestones: series_sql.MILESTONES,
    series.series_latest_rows: series_sql.LATEST_ROWS,
    photos.image_normalize: photos_sql.NORMALIZED_PIXELS,
    photos.image_folder_counts: photos_sql.FOLDER_COUNTS,
    photos.photo_prefix_lookup: photos_sql.PREFIX_MATCHES,
    landmarks.landmark_annotations_load: landmarks_sql.ANNOTATION_STATUSES,
    landmarks.point_requests_load: landmarks_sql.REQUEST_STATUSES,
    landmarks.landmark_dataset_build: landmarks_sql.CROPPED_POINTS,
    landmarks.landmark_subset_export: landmarks_sql.FIRST_LINES,
    landmarks.landmark_submission: landmarks_sql.SUBMISSIONS,
    landmarks.landmark_blend_submission: landmarks_sql.BLENDED_SUBMISSION,
    landmarks.landmark_validation_loss: landmarks_sql.VALIDATION_LOSSES,
    landmarks.landmark_blend_gain: landmarks_sql.BLEND_ERRORS,
    landmarks.landmark_batch_inference: landmarks_sql.PROBE_PREDICTIONS,
    plates.plate_marks_load: plates_sql.RECORD_STATUSES,
    plates.plate_marks_export: plates_sql.RECORDS_PER_PHOTO,
    plates.ocr_dataset_build: plates_sql.TEXT_SAMPLES,
    plates.detection_targets_build: plates_sql.DETECTOR_TARGETS,
    plates.plate_quad_rectify: plates_sql.RECTIFIED_PLATES,
    plates.detection_crop_geometry: plates_sql.CROP_GEOMETRY,
    plates.detection_threshold_fallback: plates_sql.FILTERED_DETECTIONS,
    plates.detection_threshold_sweep: plates_sql.THRESHOLD_SWEEP,
    plates.detections_in_plates: plates_sql.CENTRES_IN_PLATES,
    plates.ctc_decode_crops: plates_sql.DECODED_TEXTS,
    plates.plate_reading: plates_sql.PHOTO_READINGS,
    plates.plate_reading_errors: plates_sql.RECOGNITION_ERRORS,
    plates.plate_character_confusions: plates_sql.CHARACTER_CONFUSIONS,
    plates.plate_format_check: plates_sql.FORMAT_CHECKS,
    blackjack.blackjack_settlement: blackjack_sql.SETTLEMENTS,
    blackjack.blackjack_strategy_value: blackjack_sql.STRATEGY_VALUES,
    blackjack.blackjack_running_count: blackjack_sql.RUNNING_COUNTS,
    blackjack.blackjack_transitions: blackjack_sql.DECISIONS,
    blackjack.blackjack_count_edge: blackjack_sql.COUNT_EDGES,
    blackjack.blackjack_counting_strategy: blackjack_sql.COUNTING_STRATEGY,
    agents.threshold_policy_audit: agents_sql.THRESHOLD_AGREEMENT,
    agents.reward_curve: agents_sql.REWARD_CURVES,
    agents.grid_best_config: agents_sql.GRID_RESULTS,
    agents.replay_buffer: agents_sql.REPLAY_BUFFERS,
    agents.q_iteration: agents_sql.SWEPT_VALUES,
    agents.greedy_policy: agents_sql.GREEDY_POLICIES,
    boards.board_game_outcomes: boards_sql.OUTCOMES,
    boards.board_positions: boards_sql.POSITIONS,
    boards.board_planes: boards_sql.PLANES,
    boards.board_own_transitions: boards_sql.PLAYER_TRANSITIONS,
    boards.board_win_shares: boards_sql.WIN_RATES,
    boards.board_signed_curve: boards_sql.SIGNED_RATES,
    boards.board_winning_cells: boards_sql.WINNING_CELLS,
    boards.board_value_iteration: boards_sql.CONVERGED_Q_VALUES,
    boards.dueling_q_values: boards_sql.DUELING_VALUES,
    boards.td_targets: boards_sql.TD_TARGETS,
    searches.rollout_node_stats: searches_sql.NODE_STATISTICS,
    searches.ucb_child_ranking: searches_sql.CHILD_RANKING,
    searches.search_move_choice: searches_sql.MOVE_CHOICES,
    streams.stream_mean_reward: streams_sql.MEAN_REWARDS,
    streams.stream_replay_buffer: streams_sql.BUFFERED_STEPS,
    streams.stream_card_count: streams_sql.LAST_SHOES,
    streams.stream_rollout_stats: streams_sql.NODE_STATISTICS,
    streams.stream_best_epoch: streams_sql.BEST_EPOCHS,
    streams.stream_plate_reading: streams_sql.DECODED_PHOTOS,
    streams.stream_linreg_scoring: streams_sql.PREDICTIONS,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark) -> Iterator[dict[Callable, Future]]:
    """Yield a comparison future per selected job on one dataset. Jobs run concurrently since planning uses one core."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for name, value in LARGE_TABLE_CONFIG.items() if request.param == "awkward" else ():
        session.conf.set(name, value)

    def check_job(job: Callable) -> None:
        result = job(session, data_dir)
        plan = result._jdf.queryExecution().sparkPlan().toString()
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )
        assert_matches_sql(result, EXPECTED_SQL_BY_JOB[job], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case["job"]: pool.submit(check_job, case["job"])
        for case in cases
        if case["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
