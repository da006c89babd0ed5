"""Score calibration jobs, which make tiers comparable across models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensity.operators.calibration import calibrate, fit_calibration
from propensity.operators.split import TRAIN
from propensity.plans.inputs import load_score_log
from propensity.sources.tables import read_table
from propensity.sources.versions import OutputFolder


def calibrate_scores(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Fit and save a mapping from each logged model's scores to its training positive rates.

    Returns every valid score with its calibrated probability, which is null for a model that has
    no labelled training scores. The mapping is published to ``model_dir`` as ``calibration``.
    """
    train_df = load_score_log(spark, data_dir).where(col("split_name") == TRAIN)
    output_folder = OutputFolder.at(spark, model_dir, "calibration")
    output_folder.publish({"calibration": fit_calibration(train_df, "model_name")})
    return apply_calibration(spark, data_dir, model_dir=output_folder.path)


def apply_calibration(
    spark: SparkSession, data_dir: str, *, model_dir: str
) -> DataFrame:
    """Calibrate the logged scores with a previously saved mapping. No labels are needed."""
    score_log_df = read_table(spark, data_dir, "logged_scores").where(
        col("probability").between(0, 1)
    )
    scores_df = score_log_df.select(
        "score_id", "model_name", "split_name", "probability"
    )
    return calibrate(
        scores_df, read_table(spark, model_dir, "calibration"), "model_name"
    )
