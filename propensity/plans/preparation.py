"""Train/test splitting and feature preprocessing jobs, fitted on the training split only."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from propensity.analysis import encoding
from propensity.functions.cells import column
from propensity.functions.vectors import sparse_vector
from propensity.models.preparation import PREPROCESSORS, Preparation
from propensity.models.store import load_preprocessor, preprocessor_tables
from propensity.models.summary import summarise
from propensity.operators import features, imputation, profiling
from propensity.operators.copies import deduplicate_by_key
from propensity.operators.split import SEED, TEST_SHARE, Holdout
from propensity.operators.statistics import level_counts, numeric_statistics
from propensity.plans import reports
from propensity.plans.inputs import (
    CONTACTS,
    EXTENDED_CONTACTS,
    load_labelled_table,
    load_holdout,
)
from propensity.plans.reports import BY_SPLIT
from propensity.sources.tables import LEAKING_FEATURE, read_table, resolve_table_path
from propensity.sources.versions import OutputFolder

_PREPARED_KEYS = ("row_id", "split_name", "label")


def select_features(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = EXTENDED_CONTACTS,
    exclude: Sequence[str] = (LEAKING_FEATURE, "balance"),
) -> DataFrame:
    """List the features of a table with any schema, with their type and non-missing count."""
    df, feature_set = load_labelled_table(spark, data_dir, table)
    return profiling.feature_inventory(df, feature_set.without(*exclude))


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = CONTACTS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign every row to train, test or unlabelled, reproducibly and in exact proportions."""
    df = load_holdout(spark, data_dir, table, test_share, seed).rows
    return df.select("row_id", "label", "split_key", "split_name")


def null_sentinels(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Normalise all missing feature values to null."""
    df, feature_set = load_labelled_table(spark, data_dir, table)
    return features.nullify_sentinels(df, feature_set).select(
        "row_id", *map(column, feature_set.names)
    )


def impute_features(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Impute missing values in both splits with the training mean or mode."""
    holdout = load_holdout(spark, data_dir, table)
    fill_values = _imputation_report(holdout.train, holdout)
    imputed = imputation.impute_missing(holdout.labelled, holdout.features, fill_values)
    return imputed.select("row_id", "split_name", *map(column, holdout.features.names))


def fit_vocabulary(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """List the encoded columns derived from the training split, in order."""
    holdout = load_holdout(spark, data_dir, table)
    return encoding.vocabulary_table(holdout.train, holdout.features)


def prepare_linear(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Scale and one-hot encode both splits for logistic regression."""
    holdout = load_holdout(spark, data_dir, table)
    preprocessor = Preparation.for_logistic(
        summarise(holdout.train, holdout.features), holdout.features
    )
    return preprocessor.transform(holdout.labelled, keep=_PREPARED_KEYS)


def prepare_bayes(
    spark: SparkSession, data_dir: str, *, table: str = EXTENDED_CONTACTS
) -> DataFrame:
    """Scale and one-hot encode both splits for naive Bayes."""
    holdout = load_holdout(spark, data_dir, table)
    preprocessor = Preparation.for_bayes(
        summarise(holdout.train, holdout.features), holdout.features
    )
    return preprocessor.transform(holdout.labelled, keep=_PREPARED_KEYS)


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode new requests with the training vocabulary and count unseen levels."""
    holdout = load_holdout(spark, data_dir)
    categorical = holdout.features.without(*holdout.features.numeric)
    encoder = Preparation.unscaled(summarise(holdout.train, categorical), categorical)
    requests = read_table(spark, data_dir, "score_requests")
    levels = requests.select("request_id", *map(column, categorical.names))
    n_unseen = sum(
        (encoder.is_unseen(name).cast("int") for name in categorical.names), lit(0)
    )
    return encoder.locate(deduplicate_by_key(levels, "request_id")).select(
        "request_id",
        encoder.indicators().alias("indicators"),
        n_unseen.alias("n_unseen"),
    )


def reuse_saved_preparation(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save both preprocessors without a model, then reload and apply them to requests."""
    holdout = load_holdout(spark, data_dir)
    train_summary = summarise(holdout.train, holdout.features)
    preprocessors = {
        name: fit(train_summary, holdout.features)
        for name, fit in PREPROCESSORS.items()
    }
    model_folder = OutputFolder.at(spark, model_dir, "preparations")
    model_folder.publish(preprocessor_tables(spark, preprocessors))
    return apply_saved_preparation(
        spark, data_dir, model_dir=model_folder.path, output_dir=output_dir
    )


def apply_saved_preparation(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str,
    names: Sequence[str] = tuple(PREPROCESSORS),
    table: str = "score_requests",
    id_column: str = "request_id",
    output_dir: str | None = None,
) -> DataFrame:
    """Transform new records into model input using previously saved preprocessors.

    Returns each record's scaled numeric features and level indices for every named preprocessor.
    Publishes them as ``prepared`` with an extra MLlib vector column, ``features``. Also publishes
    ``encoded_columns``, which names the vector's components, and the ``preparation_terms`` used.
    """
    folder = resolve_table_path(spark, model_dir, "preparation_terms")
    preprocessors = {name: load_preprocessor(spark, folder, name) for name in names}
    records = deduplicate_by_key(read_table(spark, data_dir, table), id_column)
    prepared_dfs, layouts = [], []
    for name, preprocessor in preprocessors.items():
        tagged = records.withColumn("preparation", lit(name))
        encoded = preprocessor.encode(tagged, [id_column, "preparation"])
        vector = sparse_vector(
            [*map(column, preprocessor.scales)], col("level_nos"), preprocessor.n_levels
        )
        prepared_dfs.append(encoded.withColumn("features", vector))
        layouts.append(
            preprocessor.layout(spark).select(lit(name).alias("preparation"), "*")
        )
    tables = {
        "prepared": reduce(DataFrame.unionByName, prepared_dfs),
        "encoded_columns": reduce(DataFrame.union, layouts),
        **preprocessor_tables(spark, preprocessors),
    }
    return reports.publish(spark, "prepared", tables, output_dir)["prepared"].drop(
        "features"
    )


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the features missing from form entries, using the labelled calls' median or mode."""
    entries = read_table(spark, data_dir, "form_entries").drop("submitted_at")
    deduplicated = deduplicate_by_key(entries, "entry_id")
    return imputation.add_missing_features(
        deduplicated, *load_labelled_table(spark, data_dir)
    )


def imputation_report(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Report each feature's fill value and the number of values imputed in train and test."""
    holdout = load_holdout(spark, data_dir, table)
    return _imputation_report(holdout.labelled, holdout)


def encoding_report(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Count each categorical feature's indicator columns and test rows with an unseen level."""
    holdout = load_holdout(spark, data_dir, table)
    level_stats = level_counts(holdout.labelled, holdout.features, BY_SPLIT)
    return encoding.encoding_report(level_stats, holdout.features)


def scaling_report(
    spark: SparkSession, data_dir: str, *, table: str = CONTACTS
) -> DataFrame:
    """Report each numeric feature's scaling parameters and check they yield mean 0 and stddev 1."""
    holdout = load_holdout(spark, data_dir, table)
    numeric = holdout.features.without(*holdout.features.categorical)
    return encoding.scaling_report(
        holdout.train, summarise(holdout.train, numeric), numeric
    )


def preparation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = CONTACTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarise preprocessing: split sizes and encoded columns.

    Also publishes the training sentinel counts, fill values, indicator counts and scaling check.
    The returned row lists all encoded column names; ``encoded_columns`` stores one per row, so it
    scales to any vocabulary size.
    """
    _, tables = reports.preparation(load_holdout(spark, data_dir, table))
    published = reports.publish(spark, "preparation", tables, output_dir)
    ordered_names = sort_array(collect_list(struct("term_no", "term_name")))[
        "term_name"
    ]
    names = (
        published["encoded_columns"].agg(ordered_names).scalar().alias("encoded_names")
    )
    *count_cols, has_unknowns_col = published["preparation_summary"].columns
    return published["preparation_summary"].select(*count_cols, names, has_unknowns_col)


def _imputation_report(rows: DataFrame, holdout: Holdout) -> DataFrame:
    numeric_stats = numeric_statistics(rows, holdout.features, BY_SPLIT)
    level_stats = level_counts(rows, holdout.features, BY_SPLIT)
    return imputation.imputation_report(numeric_stats, level_stats, holdout.features)
