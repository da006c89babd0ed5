"""Walk-forward backtesting: simulate monthly retraining and measure out-of-time performance.

A random holdout mixes past and future calls, which hides drift. Here each month is scored with
preprocessing, a model and a threshold fitted on earlier months only.
"""

from contextlib import AbstractContextManager, nullcontext
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, lit, make_date, year

from propensity.analysis.targeting import tune_threshold
from propensity.concurrency import map_concurrently
from propensity.functions.cells import column
from propensity.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_counts,
    metric_columns,
    row_log_loss,
)
from propensity.models.design import AnyDesignMatrix, cached_design
from propensity.models.logistic import LogisticModel, Schedule, fit_schedules
from propensity.models.preparation import Preparation, find_empty_numeric_features
from propensity.models.shared_rows import SharedRows
from propensity.models.summary import Summary, summary_from_statistics
from propensity.operators.features import Features
from propensity.operators.split import TRAIN
from propensity.operators.statistics import feature_statistics
from propensity.sources.small_tables import collect_small, create_small_table
from propensity.sources.storage import scratch_folder, stored

# Months are indexed from January of year 0.
_MONTH_COLUMN = "backtest_month"
_RESULT_SCHEMA = (
    f"{_MONTH_COLUMN} int, n_train bigint, n_test bigint, threshold double, "
    "tp bigint, fp bigint, tn bigint, fn bigint, test_loss double"
)


def backtest_monthly(
    labelled: DataFrame,
    features: Features,
    time_column: str,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Return metrics for each month after the first, given rows with a 0/1 ``label`` and a timestamp.

    The source is read once and staged, partitioned by month. One scan of the staged data computes
    monthly statistics, which are merged to fit each month's preprocessing. Unless a feature has high
    cardinality, the rows are also packed only once for all months. Models are fitted concurrently.
    """
    spark = labelled.sparkSession
    timestamp = column(time_column)
    month = col(_MONTH_COLUMN)
    month_index = (12 * year(timestamp) + F.month(timestamp) - 1).alias(_MONTH_COLUMN)
    with_month_df = labelled.select(*map(column, features.names), "label", month_index)
    with scratch_folder(spark, "backtest") as scratch_dir:
        with_month_df.write.partitionBy(_MONTH_COLUMN).parquet(f"{scratch_dir}/rows")
        rows = spark.read.schema(with_month_df.schema).parquet(f"{scratch_dir}/rows")
        stats_df = stored(
            feature_statistics(rows, features, [_MONTH_COLUMN]), scratch_dir
        )
        first_feature_df = stats_df.where(col("feature") == features.names[0])
        month_sizes = dict(
            sorted(
                collect_small(
                    first_feature_df.groupBy(_MONTH_COLUMN).sum("n_rows"), "months"
                )
            )
        )
        train_sizes = dict(zip([*month_sizes][1:], accumulate(month_sizes.values())))
        before_last_month, shared_rows = month < max(month_sizes, default=0), None
        layout = Preparation.unscaled(
            summary_from_statistics(stats_df.where(before_last_month), features),
            features,
        )
        if train_sizes and not layout.wide:
            shared_rows = SharedRows.write(
                rows.where(before_last_month),
                layout,
                _MONTH_COLUMN,
                f"{scratch_dir}/blocks",
            )

        def backtest_month(test_month: int) -> tuple:
            is_train = month < test_month
            preparation = _fit_preprocessing(
                summary_from_statistics(stats_df.where(is_train), features), features
            )
            if shared_rows:
                design_context = nullcontext(
                    shared_rows.where(is_train).design(preparation)
                )
            else:
                design_context = cached_design(rows.where(is_train), preparation)
            model = _retrain(rows.where(is_train), design_context, schedule)
            metrics = _evaluate_model(model, rows.where(month == test_month))
            return (
                test_month,
                train_sizes[test_month],
                month_sizes[test_month],
                model.threshold,
                *metrics,
            )

        results_df = create_small_table(
            spark, map_concurrently(spark, backtest_month, train_sizes), _RESULT_SCHEMA
        )
    return results_df.select(
        add_months(make_date(lit(0), lit(1), lit(1)), month).alias("month_start"),
        "n_train",
        "n_test",
        "threshold",
        *CONFUSION_COLUMNS,
        *(metric.alias(name) for name, metric in metric_columns().items()),
        "test_loss",
    )


def _fit_preprocessing(train_summary: Summary, features: Features) -> Preparation:
    """Fit preprocessing from a training summary, excluding numeric features with no values."""
    return Preparation.for_logistic(
        train_summary,
        features.without(*find_empty_numeric_features(train_summary, features)),
    )


def _retrain(
    rows: DataFrame,
    design_context: AbstractContextManager[AnyDesignMatrix],
    schedule: Schedule,
) -> LogisticModel:
    """Fit a model and tune its threshold on the training rows."""
    with design_context as design:
        model = fit_schedules(design, [schedule])[schedule]
    return tune_threshold(model, rows.withColumn("split_name", lit(TRAIN)))[0]


def _evaluate_model(model: LogisticModel, rows: DataFrame) -> Row:
    return (
        model.score(rows)
        .agg(*confusion_counts(model.threshold), avg(row_log_loss()))
        .first()
    )
