"""Model comparison across versions, classifier types and cross-validation folds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, map_from_arrays

from propensity.concurrency import map_concurrently
from propensity.functions.decisions import DEFAULT_THRESHOLD
from propensity.functions.literals import array_literal
from propensity.functions.metrics import class_counts, sum_where, value_where
from propensity.models import bayes_terms
from propensity.models.logistic import LogisticModel, score_side_by_side
from propensity.operators import split
from propensity.operators.evaluation import classification_metrics
from propensity.operators.features import Features
from propensity.operators.statistics import feature_statistics
from propensity.operators.thresholds import (
    SEARCH_GRID,
    best_rows,
    threshold_bucket,
    sweep_histogram,
)
from propensity.sources.small_tables import computed_once, create_small_table
from propensity.sources.storage import stored

N_FOLDS = 5


def score_with_models(
    df: DataFrame, models: Mapping[str, LogisticModel], id_column: str
) -> DataFrame:
    """Return the ``probability`` per record and ``model_name``, deduplicated by ``id_column``.

    Each record's scores are pivoted into a single row for the deduplication shuffle.
    """
    scored_df = score_side_by_side(df, list(models.values()))
    scores = [
        value_where(col("model_no") == i, "probability") for i in range(len(models))
    ]
    scores_by_model = map_from_arrays(array_literal(models, "string"), array(*scores))
    deduplicated_df = scored_df.groupBy(id_column).agg(scores_by_model.alias("scores"))
    return deduplicated_df.select(
        id_column, explode("scores").alias("model_name", "probability")
    )


def compare_at_best_thresholds(
    df: DataFrame,
    probabilities: Mapping[str, Column],
    thresholds: Sequence[float] = SEARCH_GRID,
) -> DataFrame:
    """Evaluate each model at its best threshold and count the true positives unique to it.

    The input is scanned once to build a joint histogram of the models' threshold buckets.
    """
    model_names = list(probabilities)
    grid = sorted({*thresholds, DEFAULT_THRESHOLD})
    scored_df = df.select(
        "label", *(score.alias(name) for name, score in probabilities.items())
    )
    buckets = [threshold_bucket(grid, name).alias(name) for name in model_names]
    joint_histogram_df = computed_once(scored_df.groupBy(*buckets).agg(*class_counts()))

    histogram_df = joint_histogram_df.unpivot(
        ["n_yes", "n_no"], model_names, "model_name", "reached"
    )
    default_f1 = value_where(col("threshold") == DEFAULT_THRESHOLD, "f1")
    candidates_df = (
        sweep_histogram(histogram_df, grid, ["model_name"])
        .withColumn("f1_at_05", default_f1.over(Window.partitionBy("model_name")))
        .where(col("threshold").isin(*thresholds))
    )
    best_df = computed_once(best_rows(candidates_df, ["model_name"]))

    predictions = {
        row.model_name: col(row.model_name) >= row.threshold
        for row in best_df.collect()
    }
    n_votes = sum(is_positive.cast("int") for is_positive in predictions.values())
    unique_tp_df = joint_histogram_df.agg(
        *(
            sum_where(is_positive & (n_votes == 1), "n_yes").alias(name)
            for name, is_positive in predictions.items()
        )
    ).unpivot([], list(predictions), "model_name", "n_found_alone")
    output_columns = [
        "f1_at_05",
        "threshold",
        "tp",
        "fp",
        "precision",
        "recall",
        "f1",
        "n_found_alone",
    ]
    return best_df.join(unique_tp_df, "model_name").select(
        "model_name", *output_columns
    )


def cross_validate_bayes(
    labelled_df: DataFrame,
    features: Features,
    n_folds: int = N_FOLDS,
    id_column: str = "row_id",
    seed: int = split.SEED,
) -> DataFrame:
    """Return naive Bayes metrics per fold, fitting preprocessing and the model on the other folds.

    This takes two scans regardless of the number of folds. The first computes statistics per fold
    and class, from which the models are fitted. The second scores each row with its fold's model.
    """
    folds_df = labelled_df.withColumn("fold", split.fold(n_folds, id_column, seed))
    stats_df = stored(feature_statistics(folds_df, features, ["fold", "label"]))

    def fit_excluding_fold(fold: int) -> DataFrame:
        return bayes_terms.fit_terms_from_statistics(
            stats_df.where(col("fold") != fold), features
        )

    models = map_concurrently(folds_df.sparkSession, fit_excluding_fold, range(n_folds))
    first_feature_df = stats_df.where(col("feature") == features.names[0])
    fold_sizes = dict(first_feature_df.groupBy("fold").agg(F.sum("n_rows")).collect())
    train_sizes = [
        sum(fold_sizes.values()) - fold_sizes.get(fold, 0) for fold in range(n_folds)
    ]

    # Add one unscored row per fold so that empty folds report zeros instead of being omitted.
    all_folds_df = create_small_table(
        folds_df.sparkSession, zip(range(n_folds)), "fold int"
    )
    scored_df = bayes_terms.score(folds_df, models, col("fold")).select(
        "fold", "label", "probability"
    )
    metrics_df = classification_metrics(
        scored_df.unionByName(all_folds_df, allowMissingColumns=True), ["fold"]
    ).drop("n_skipped")
    n_train = array_literal(train_sizes, "bigint")[col("fold")].alias("n_train")
    return metrics_df.select("fold", n_train, *metrics_df.columns[1:])
