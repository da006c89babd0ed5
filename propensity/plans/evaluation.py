"""Jobs that evaluate models from their logged scores or saved weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.functions.decisions import (
    DASHBOARD_THRESHOLD,
    DEFAULT_THRESHOLD,
    OUTREACH_THRESHOLD,
)
from propensity.functions.metrics import CONFUSION_COLUMNS
from propensity.models.store import CURRENT_MODEL, load_logistic
from propensity.operators import curves, evaluation, thresholds
from propensity.operators.split import TEST
from propensity.operators.thresholds import (
    COMPARISON_THRESHOLDS,
    DASHBOARD_GRID,
    REPORT_GRID,
    SEARCH_GRID,
)
from propensity.plans import reports
from propensity.plans.inputs import load_labelled_table, load_score_log, load_holdout
from propensity.sources.tables import read_table

_MODEL_KEYS = ["model_name"]
_MODEL_SPLIT_KEYS = ["model_name", "split_name"]


def classification_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per logged model and split."""
    scores_df = evaluation.normalise_score_log(
        read_table(spark, data_dir, "logged_scores")
    )
    return evaluation.classification_metrics(scores_df, _MODEL_SPLIT_KEYS, threshold)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean binary cross-entropy per logged model and split."""
    return evaluation.log_loss(load_score_log(spark, data_dir), _MODEL_SPLIT_KEYS)


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, grid: Sequence[float] = DASHBOARD_GRID
) -> DataFrame:
    """Evaluate each logged model and split over a regular grid of thresholds."""
    return thresholds.sweep_thresholds(
        load_score_log(spark, data_dir), grid, _MODEL_SPLIT_KEYS
    )


def threshold_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    compared: Sequence[float] = COMPARISON_THRESHOLDS,
) -> DataFrame:
    """Compare each logged model's test metrics at a few thresholds around the default."""
    return thresholds.sweep_thresholds(
        _load_test_scores(spark, data_dir), compared, _MODEL_KEYS
    ).drop(*CONFUSION_COLUMNS)


def best_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Sequence[float] = REPORT_GRID,
    decimals: int | None = None,
) -> DataFrame:
    """Find the thresholds that maximise test F1 and test recall for each logged model."""
    sweep_df = thresholds.sweep_thresholds(
        _load_test_scores(spark, data_dir), grid, _MODEL_KEYS
    )
    return thresholds.best_thresholds(sweep_df, _MODEL_KEYS, decimals)


def threshold_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    high: float = DEFAULT_THRESHOLD,
    low: float = OUTREACH_THRESHOLD,
) -> DataFrame:
    """Count the extra true and false positives from lowering each logged model's threshold."""
    sweep_df = thresholds.sweep_thresholds(
        _load_test_scores(spark, data_dir), [low, high], _MODEL_KEYS
    )
    return thresholds.tradeoff(sweep_df, _MODEL_KEYS, high, low)


def validated_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each logged model's threshold on train and report the optimism of tuning on test."""
    sweep_df = thresholds.sweep_thresholds(
        load_score_log(spark, data_dir), SEARCH_GRID, _MODEL_SPLIT_KEYS
    )
    return thresholds.validate_on_test(sweep_df, _MODEL_KEYS)


def full_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged model and split at every distinct score, without binning."""
    return curves.threshold_curve(load_score_log(spark, data_dir), _MODEL_SPLIT_KEYS)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision per logged model and split."""
    return curves.ranking_quality(load_score_log(spark, data_dir), _MODEL_SPLIT_KEYS)


def approx_best_threshold(
    spark: SparkSession, data_dir: str, *, slack: float = 0.005
) -> DataFrame:
    """Find a threshold whose F1 is within ``slack`` of the optimum, without sorting the scores."""
    best_df = curves.near_best_threshold(
        load_score_log(spark, data_dir), _MODEL_SPLIT_KEYS, slack
    )
    return _select_threshold_columns(best_df, _MODEL_SPLIT_KEYS)


def best_threshold_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each logged model's threshold per branch, using the test scores."""
    contacts_df, _ = load_labelled_table(spark, data_dir)
    sweep_df = thresholds.sweep_by_attribute(
        _load_test_scores(spark, data_dir),
        contacts_df,
        "branch_id",
        DASHBOARD_GRID,
        _MODEL_KEYS,
    )
    group_cols = [*_MODEL_KEYS, "branch_id"]
    return _select_threshold_columns(
        thresholds.best_rows(sweep_df, group_cols), group_cols
    )


def segment_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = OUTREACH_THRESHOLD
) -> DataFrame:
    """Compute test metrics per logged model and categorical level to identify weak segments."""
    contacts_df, features = load_labelled_table(spark, data_dir)
    scores_df = _load_test_scores(spark, data_dir)
    return evaluation.segment_metrics(
        scores_df, contacts_df, features, _MODEL_KEYS, threshold
    )


def budget_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains by score decile for each logged model and split."""
    return curves.budget_gains(
        load_score_log(spark, data_dir), _MODEL_SPLIT_KEYS, "score_id"
    )


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    chosen: Sequence[float] = (
        DEFAULT_THRESHOLD,
        OUTREACH_THRESHOLD,
        DASHBOARD_THRESHOLD,
    ),
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare a saved model's train and test metrics at the ``chosen`` thresholds.

    Also publishes both confusion matrices, the test class counts and sample predictions.
    """
    model = load_logistic(spark, model_dir or data_dir, model_name)
    holdout = load_holdout(spark, data_dir)
    sweep_df = reports.sweep_splits(model.score(holdout.labelled), chosen)
    tables = reports.evaluation_tables(holdout, model, sweep_df, chosen)
    return reports.publish(spark, "evaluation", tables, output_dir)["evaluation"]


def threshold_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report a saved model's test metrics and TP/FP tradeoff per threshold, flagging the best.

    Also publishes the standard comparison and the tradeoff between 0.5 and 0.3.
    """
    model = load_logistic(spark, model_dir or data_dir, model_name)
    sweep_df = reports.sweep_splits(
        model.score(load_holdout(spark, data_dir).test), REPORT_GRID
    )
    tables = reports.threshold_tables(sweep_df, REPORT_GRID)
    return reports.publish(spark, "thresholds", tables, output_dir)["thresholds"]


def prediction_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = evaluation.SAMPLE_SIZE,
    model_name: str = CURRENT_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Return a saved model's predictions and the true labels for the first ``size`` test rows."""
    model = load_logistic(spark, model_dir or data_dir, model_name)
    test_df = load_holdout(spark, data_dir).test
    return evaluation.prediction_sample(test_df, model.score, size=size)


def _load_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_score_log(spark, data_dir).where(col("split_name") == TEST)


def _select_threshold_columns(
    best_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    n_rows = sum(map(col, CONFUSION_COLUMNS)).alias("n_rows")
    return best_df.select(*group_cols, n_rows, "threshold", "tp", "fp", "fn", "f1")
