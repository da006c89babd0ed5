"""End-to-end jobs that run from raw input to a saved model and every report about it."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from propensity.analysis import coefficients, experiments
from propensity.analysis.experiments import (
    GRID_SCHEDULES,
    GRID_THRESHOLDS,
    SENSITIVITY_SCHEDULES,
)
from propensity.analysis.targeting import add_recommendations
from propensity.concurrency import map_concurrently
from propensity.functions.cells import OUTCOME
from propensity.functions.decisions import (
    DASHBOARD_THRESHOLD,
    DEFAULT_THRESHOLD,
    OUTREACH_THRESHOLD,
)
from propensity.models.design import cached_design
from propensity.models.logistic import (
    LEARNING_RATE,
    N_STEPS,
    LogisticModel,
    Schedule,
    fit_schedules,
)
from propensity.models.preparation import Preparation
from propensity.operators import profiling
from propensity.operators.identity import with_row_ids
from propensity.operators.split import (
    SEED,
    TEST,
    TEST_SHARE,
    Holdout,
    take_split_sample,
)
from propensity.operators.thresholds import DASHBOARD_GRID, REPORT_GRID
from propensity.plans import reports
from propensity.plans.ingestion import parse_export_lines
from propensity.plans.inputs import CONTACTS, feature_dictionary, build_holdout
from propensity.plans.reports import TRAINED_MODEL, Tables
from propensity.sources.delimited import (
    DelimitedFiles,
    CatalogTable,
    load_first_available,
)
from propensity.sources.small_tables import computed_once, concat_report_columns
from propensity.sources.storage import scratch_folder, stored
from propensity.sources.tables import LEAKING_FEATURE, read_table, require_columns
from propensity.sources.versions import OutputFolder

# The dashboard trains longer and faster than the default, and so comes much closer to convergence.
DASHBOARD_SCHEDULE = Schedule(learning_rate=0.1, n_steps=3000)


def full_study(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = CONTACTS,
    learning_rate: float = LEARNING_RATE,
    n_steps: int = N_STEPS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    model_name: str = TRAINED_MODEL,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Profile, split, train, evaluate, tune and explain in one job, and return the headlines.

    Publishes the model and every table behind those findings, as one version.
    """
    contacts = read_table(spark, data_dir, table)
    chosen = Schedule(learning_rate, n_steps)
    require_columns(contacts, ["row_id", LEAKING_FEATURE, OUTCOME.name], table)
    with build_holdout(contacts, table, test_share, seed).stored() as holdout:
        tables = _build_study_tables(
            holdout, feature_dictionary(spark, data_dir), chosen, model_name
        )
        return _publish_study(spark, tables, output_dir, model_dir)


def study_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: Sequence[str] = ("*.csv",),
    schema: str | None = None,
    multiline: bool = False,
    learning_rate: float = LEARNING_RATE,
    n_steps: int = N_STEPS,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    model_name: str = TRAINED_MODEL,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the full study on the first of several semicolon-separated sources that exists.

    A ``schema`` such as ``age int, y string`` saves the pass that infers the types. ``multiline``
    is for quoted text with line breaks.
    """
    sources = [
        DelimitedFiles(name, f"{data_dir}/{name}", schema, multiline) for name in files
    ]
    return run_study_on_first_source(
        sources,
        feature_dictionary(spark, data_dir),
        chosen=Schedule(learning_rate, n_steps),
        test_share=test_share,
        seed=seed,
        model_name=model_name,
        output_dir=output_dir,
        model_dir=model_dir,
    )


def run_study_on_first_source(
    sources: Sequence[DelimitedFiles | CatalogTable],
    dictionary: DataFrame,
    *,
    chosen: Schedule = Schedule(),
    test_share: float = TEST_SHARE,
    seed: int = SEED,
    model_name: str = TRAINED_MODEL,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """The source's name and shape, and the headlines of :func:`full_study`, for any layout.

    The source is parsed once. Rows without a ``row_id`` are split by their content. Where there is
    no ``duration`` to leave out, the ablations find no change.
    """
    spark = dictionary.sparkSession
    name, rows = load_first_available(spark, sources)
    with scratch_folder(spark, "source") as folder:
        parsed = stored(with_row_ids(rows), folder)
        with build_holdout(parsed, name, test_share, seed).stored() as holdout:
            tables = _build_study_tables(holdout, dictionary, chosen, model_name)
            findings = _publish_study(spark, tables, output_dir, model_dir)
    return findings.select(
        lit(name).alias("source_name"),
        "n_rows",
        lit(len(holdout.features.names)).alias("n_features"),
        lit(len(holdout.features.numeric)).alias("n_numeric"),
        *findings.drop(
            "n_rows", "default_rank", "f1_gain", "top_rates", "top_steps"
        ).columns,
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    learning_rate: float = DASHBOARD_SCHEDULE.learning_rate,
    n_steps: int = DASHBOARD_SCHEDULE.n_steps,
    threshold: float = DASHBOARD_THRESHOLD,
    top_n: int = coefficients.TOP_N,
    model_name: str = "dashboard",
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rebuild every dashboard table from the raw export lines, and return the threshold table.

    One model, trained on a longer schedule than the default, stands behind all of them. They are
    published as one version, so the dashboard never shows a mix of two refreshes.
    """
    schedule = Schedule(learning_rate, n_steps)
    with OutputFolder.at(spark, output_dir, "dashboard").new_version() as version:
        contacts = version.write_all(parse_export_lines(spark, data_dir, files))[
            "contacts"
        ]
        holdout = build_holdout(contacts, "the export files")

        def train_and_assess() -> Tables:
            train, tables = reports.preparation(holdout)
            preparation = Preparation.for_logistic(train, holdout.features)
            with cached_design(holdout.train, preparation) as design:
                model = fit_schedules(design, [schedule])[schedule]
            return tables | _evaluate_model(
                holdout, model, model_name, DASHBOARD_GRID, [threshold]
            )

        dictionary = feature_dictionary(spark, data_dir)
        tables = _run_sections_concurrently(
            spark, train_and_assess, lambda: _profile_raw_data(holdout, dictionary)
        )
        tables["strongest_coefficients"] = coefficients.top_coefficients_by_sign(
            tables["model_terms"], top_n
        )
        written = version.write_all(tables)
    reports.publish_model(spark, tables, model_dir, output_dir)
    return written["thresholds"].drop("extra_tp", "extra_fp")


def _build_study_tables(
    holdout: Holdout, dictionary: DataFrame, chosen: Schedule, model_name: str
) -> Tables:
    """Every table of a full study."""
    return _run_sections_concurrently(
        dictionary.sparkSession,
        lambda: _profile_raw_data(holdout, dictionary),
        lambda: _build_modeling_tables(holdout, chosen, model_name),
    )


def _build_modeling_tables(
    holdout: Holdout, chosen: Schedule, model_name: str
) -> Tables:
    """The tables about the preparation, the chosen model and the experiments around it."""
    ablated = Schedule(without=LEAKING_FEATURE)
    studied = [
        *reports.ablation_schedules(ablated),
        *SENSITIVITY_SCHEDULES,
        *GRID_SCHEDULES,
    ]
    train, tables = reports.preparation(holdout)
    with cached_design(
        holdout.train, Preparation.for_logistic(train, holdout.features)
    ) as design:
        fits = fit_schedules(design, [chosen, *studied])
        model = fits[chosen]
        results = computed_once(
            experiments.evaluate_fits(holdout.test, fits, GRID_THRESHOLDS)
        )
        evaluated_at = [DEFAULT_THRESHOLD, OUTREACH_THRESHOLD]
        tables |= _run_sections_concurrently(
            holdout.rows.sparkSession,
            lambda: reports.tuning_tables(
                design, holdout.test, results, LEAKING_FEATURE
            ),
            lambda: _evaluate_model(
                holdout, model, model_name, REPORT_GRID, evaluated_at
            ),
        )
    tables |= reports.explanation_tables(
        tables["model_terms"], results, ablated, coefficients.TOP_N
    )
    return tables | {
        "example_score": add_recommendations(
            model.score(take_split_sample(holdout.test, 1))
        )
    }


def _publish_study(
    spark: SparkSession, tables: Tables, output_dir: str | None, model_dir: str | None
) -> DataFrame:
    with OutputFolder.at(spark, output_dir, "full-study").new_version() as version:
        findings = version.write(
            "findings", _summarise_study(version.write_all(tables))
        )
    reports.publish_model(spark, tables, model_dir, output_dir)
    return findings


def _run_sections_concurrently(
    spark: SparkSession, *sections: Callable[[], Tables]
) -> Tables:
    """The tables of several independent sections of a study, worked on at the same time."""
    built = map_concurrently(spark, lambda build: build(), sections)
    return {name: table for section in built for name, table in section.items()}


def _profile_raw_data(holdout: Holdout, dictionary: DataFrame) -> Tables:
    """The tables about the raw data."""
    catalog = profiling.feature_catalog(holdout.rows, holdout.features, dictionary)
    return reports.exploration_tables(holdout.rows, holdout.features) | {
        "feature_catalog": catalog
    }


def _evaluate_model(
    holdout: Holdout,
    model: LogisticModel,
    model_name: str,
    grid: Sequence[float],
    chosen: Sequence[float],
) -> Tables:
    """The tables about one model: its training, its evaluation and its thresholds."""
    swept = reports.sweep_splits(model.score(holdout.labelled), [*grid, *chosen])
    return (
        reports.training(holdout, model, swept, model_name)
        | reports.evaluation_tables(holdout, model, swept, chosen)
        | reports.threshold_tables(swept, grid)
    )


def _summarise_study(study: Tables) -> DataFrame:
    """The one-row digest of a full study's tables."""

    def f1_at(threshold: float, name: str) -> DataFrame:
        return (
            study["thresholds"]
            .where(col("threshold") == threshold)
            .select("f1")
            .toDF(name)
        )

    winner = (
        study["grid"]
        .where("best_f1")
        .select("learning_rate", "n_steps", "threshold", "f1")
    )
    is_ablated = col("setting") != experiments.FULL_SETTING
    return concat_report_columns(
        study["dataset_summary"].select("n_rows"),
        study["preparation_summary"].select("n_train", "n_test", "n_encoded"),
        study["training_metrics"].where(col("split_name") == TEST).select("final_loss"),
        f1_at(DEFAULT_THRESHOLD, "f1_at_05"),
        f1_at(OUTREACH_THRESHOLD, "f1_at_03"),
        study["best_thresholds"].select("best_f1_threshold").toDF("best_threshold"),
        study["extreme_coefficients"].select("most_positive", "most_negative"),
        study["ablation"].where(is_ablated).select("f1_change"),
        winner.toDF("grid_rate", "grid_steps", "grid_threshold", "grid_f1"),
        study["grid_default"].select("default_rank", "f1_gain"),
        study["grid_contenders"].select("top_rates", "top_steps"),
        study["tuned_ablation"]
        .where(is_ablated)
        .select("f1")
        .toDF("tuned_f1_without_duration"),
    )
