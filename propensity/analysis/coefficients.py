"""Coefficient reports for explaining logistic models.

The input is a table of saved model terms. A window spans a whole model only if the table is small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, max_by, min_by, when

from propensity.functions.decisions import effect_direction
from propensity.operators.ranking import rank_within
from propensity.sources.small_tables import MAX_ROWS

TOP_N = 10
# Round coefficients before ranking so that floating-point summation order cannot affect ranks.
_RANKING_DECIMALS = 9


def coefficient_table(terms_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Rank each model's coefficients in descending order and flag the top and bottom ``top_n``.

    The flags ignore the sign, so a term in a small model can have both.
    """
    coefficients_df = _select_coefficients(terms_df)
    rank = col("rank")
    sort_keys = [F.round("coefficient", _RANKING_DECIMALS).desc(), "term_no"]
    if terms_df.count() > MAX_ROWS:
        ranked_df = rank_within(coefficients_df, ["model_name"], sort_keys)
    else:
        model_window = Window.partitionBy("model_name")
        row_number = F.row_number().over(model_window.orderBy(*sort_keys))
        ranked_df = coefficients_df.withColumns(
            {"rank": row_number, "group_size": count("*").over(model_window)}
        )
    return ranked_df.select(
        *coefficients_df.columns,
        rank.cast("int").alias("coefficient_rank"),
        (rank <= top_n).alias("top_positive"),
        (rank > col("group_size") - top_n).alias("top_negative"),
    )


def top_coefficients(ranked_df: DataFrame) -> DataFrame:
    """Return the highest and lowest terms of a :func:`coefficient_table`, ranked from each end."""
    rank = col("coefficient_rank")
    reverse_rank = F.max(rank).over(Window.partitionBy("model_name")) + 1 - rank
    rank_columns = [
        when(col("top_positive"), rank).alias("highest"),
        when(col("top_negative"), reverse_rank).alias("lowest"),
    ]
    id_columns = ["model_name", "term_name", "coefficient"]
    flagged_df = ranked_df.where("top_positive OR top_negative")
    unpivoted_df = flagged_df.select(*id_columns, *rank_columns).unpivot(
        id_columns, ["highest", "lowest"], "side", "place"
    )
    return unpivoted_df.dropna().select(
        "model_name", "side", "place", "term_name", "coefficient"
    )


def extreme_coefficients(ranked_df: DataFrame) -> DataFrame:
    """Return each model's highest and lowest ranked term from a :func:`coefficient_table`."""
    return ranked_df.groupBy("model_name").agg(
        min_by("term_name", "coefficient_rank").alias("most_positive"),
        min_by("coefficient", "coefficient_rank").alias("most_positive_coefficient"),
        max_by("term_name", "coefficient_rank").alias("most_negative"),
        max_by("coefficient", "coefficient_rank").alias("most_negative_coefficient"),
    )


def top_coefficients_by_sign(terms_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return up to ``top_n`` non-zero coefficients per model and sign, ranked by magnitude."""
    magnitude_window = Window.partitionBy("model_name", "direction").orderBy(
        desc("abs_coefficient"), "term_no"
    )
    return (
        _select_coefficients(terms_df)
        .where(col("coefficient") != 0)
        .withColumn("strength_rank", F.row_number().over(magnitude_window))
        .where(col("strength_rank") <= top_n)
        .select("model_name", "direction", "strength_rank", "term_name", "coefficient")
    )


def _select_coefficients(terms_df: DataFrame) -> DataFrame:
    level = when(col("term_kind") == "level", col("level_name"))
    return terms_df.select(
        "model_name",
        col("term_no").cast("int").alias("term_no"),
        concat_ws("_", "feature", level).alias("term_name"),
        col("weight").alias("coefficient"),
        F.abs("weight").alias("abs_coefficient"),
        effect_direction("weight").alias("direction"),
    )
