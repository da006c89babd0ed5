"""Tests for jobs whose vocabulary is too large for the library to collect to the driver."""

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from propensity.models import bayes_terms
from propensity.models.bayes import BayesModel
from propensity.models.stages import ScorecardModel
from propensity.models.store import load_logistic
from propensity.plans import bayes, preparation, preparation_sql, training
from propensity.plans.inputs import load_holdout
from propensity.sources.small_tables import MAX_ROWS
from propensity.sources.tables import CALL_FEATURES, read_table
from propensity.streaming import learning
from propensity.streaming.runner import Pace
from tests.brute_force import Study, mean_log_loss, compute_metrics
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql
from tests.sessions import session_with_embed_limit

N_ROWS = 330_000
MISSING_VALUES = (None, "unknown")


@pytest.fixture(scope="module")
def wide_dir(data_dir, tmp_path_factory):
    """Write replicated contacts and score requests, nearly all with unique synthetic job titles."""
    base_dir = tmp_path_factory.mktemp("wide")

    def with_column(table, name, values):
        return table.set_column(table.column_names.index(name), name, pa.array(values))

    def with_unique_jobs(table):
        jobs = table["job"].to_pylist()
        return with_column(
            table, "job", [f"j{i}" if i % 50 else job for i, job in enumerate(jobs)]
        )

    contacts = pq.read_table(f"{data_dir}/campaign_contacts.parquet")
    contacts = contacts.take(np.arange(N_ROWS) % len(contacts))
    contacts = with_unique_jobs(with_column(contacts, "row_id", np.arange(N_ROWS)))
    (landing_dir := base_dir / "campaign_contacts.parquet").mkdir()
    pq.write_table(contacts[: N_ROWS // 2], landing_dir / "part-0.parquet")
    pq.write_table(contacts[N_ROWS // 2 :], landing_dir / "part-1.parquet")
    requests = pq.read_table(f"{data_dir}/score_requests.parquet")
    requests = with_column(requests, "request_id", np.arange(len(requests)))
    pq.write_table(with_unique_jobs(requests), base_dir / "score_requests.parquet")
    return str(base_dir)


def test_vocabulary_includes_all_levels(spark, wide_dir):
    vocab = (
        preparation.fit_vocabulary(spark, wide_dir)
        .toArrow()
        .sort_by("term_no")
        .to_pydict()
    )
    expected = sorted(run_sql(wide_dir, preparation_sql.VOCABULARY).fetchall())
    assert len(expected) > 250_000 > MAX_ROWS
    assert all(
        left == right
        for left, right in zip(zip(*vocab.values()), expected, strict=True)
    )


def test_preparation_report_includes_all_levels(spark, wide_dir):
    report_df = preparation.preparation_report(spark, wide_dir)
    assert_matches_sql(report_df, wide_dir, preparation_sql.PREPARATION_SUMMARY)


def test_request_encoding_uses_all_levels(spark, wide_dir):
    terms = run_sql(wide_dir, preparation_sql.VOCABULARY).fetchall()
    positions = {(feature, level): term_no - 7 for term_no, feature, level, *_ in terms}
    modes = {feature: level for _, feature, level, _, _, is_mode in terms if is_mode}
    requests = pq.read_table(f"{wide_dir}/score_requests.parquet").to_pylist()
    actual = (
        preparation.encode_requests(spark, wide_dir).where("request_id < 60").toArrow()
    )
    assert len(actual) == 60
    for request_id, indicators, n_unseen in zip(*actual):
        request = requests[request_id.as_py()]
        imputed = modes | {
            name: request[name] for name in modes if request[name] not in MISSING_VALUES
        }
        active_positions = sorted(
            positions[level] for level in imputed.items() if level in positions
        )
        assert (np.flatnonzero(indicators.values) + 1).tolist() == active_positions
        assert (len(indicators), n_unseen.as_py()) == (
            len(terms) - 7,
            len(modes) - len(active_positions),
        )


def test_trains_saves_and_reloads_logistic_model_without_collecting_levels(
    spark, wide_dir, tmp_path, monkeypatch
):
    reference = Study(pd.read_parquet(f"{wide_dir}/campaign_contacts.parquet"))
    matrix = reference.matrix(reference.train, "job")
    labels = reference.train.label.to_numpy()
    jobs = reference.train.job.mask(reference.train.job == "unknown")
    job_codes, job_levels = pd.factorize(
        jobs.fillna(jobs.value_counts().idxmax()), sort=True
    )
    other_weights = np.zeros(matrix.shape[1])
    job_weights = np.zeros(len(job_levels))
    losses = []
    for _ in range(120):
        probs = 1 / (1 + np.exp(-matrix @ other_weights - job_weights[job_codes]))
        losses.append(mean_log_loss(labels, probs))
        other_weights += 0.02 * (labels - probs) @ matrix / len(labels)
        job_weights += 0.02 * np.bincount(job_codes, labels - probs) / len(labels)

    def forbid_collecting_job_levels(collect_fn):
        def wrapper(df):
            result = collect_fn(df)
            sequences = (
                result if isinstance(result, list) else result.to_pydict().values()
            )
            texts = (
                value
                for values in sequences
                for value in values
                if isinstance(value, str)
            )
            assert not any(re.fullmatch(r"(job_)?j\d+", text) for text in texts)
            return result

        return wrapper

    requests_df = read_table(spark, wide_dir, "score_requests")
    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow"):
            patch.setattr(
                type(requests_df),
                name,
                forbid_collecting_job_levels(getattr(type(requests_df), name)),
            )
        options = {
            "learning_rate": 0.02,
            "n_steps": 120,
            "output_dir": f"{tmp_path}/out",
        }
        metrics = training.train_logistic_model(spark, wide_dir, **options).first()
        model = load_logistic(spark, options["output_dir"], "logistic")
        ScorecardModel(model).save(f"{tmp_path}/stage")
        reloaded = ScorecardModel.load(f"{tmp_path}/stage")

    assert metrics.n_encoded == len(job_levels) + len(other_weights) - 1 > 250_000
    assert metrics.final_loss == pytest.approx(losses[-1], abs=1e-10)
    params = model.parameters(spark).toPandas().sort_values("term_no")
    job_params = params[params.feature == "job"]
    assert np.array_equal(job_params.level_name, job_levels)
    np.testing.assert_allclose(job_params.weight, job_weights, rtol=1e-6, atol=1e-13)
    np.testing.assert_allclose(
        params[params.feature != "job"].weight, other_weights, rtol=0, atol=1e-10
    )

    requests_pdf = requests_df.toPandas()
    imputed_jobs = requests_pdf.job.mask(requests_pdf.job == "unknown").fillna(
        jobs.value_counts().idxmax()
    )
    job_logits = imputed_jobs.map(pd.Series(job_weights, job_levels)).fillna(0)
    probs = 1 / (
        1
        + np.exp(
            -(reference.matrix(requests_pdf, "job") @ other_weights + job_logits).clip(
                -500, 500
            )
        )
    )
    original_scores, reloaded_scores = (
        sorted(scored_df.select("request_id", "probability").collect())
        for scored_df in (model.score(requests_df), reloaded.transform(requests_df))
    )
    assert original_scores == reloaded_scores
    np.testing.assert_allclose([prob for _, prob in reloaded_scores], probs, atol=1e-8)


def reference_posteriors(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """Compute naive Bayes posteriors in pandas; the SQL's row-by-level join is too large here."""
    log_odds = np.zeros(len(test))
    for sign, class_mask in ((1, train.y == "yes"), (-1, train.y == "no")):
        log_joint = np.log(class_mask.mean())
        for name in CALL_FEATURES:
            train_col, test_col = (
                pdf[name].mask(pdf[name] == "unknown") for pdf in (train, test)
            )
            if train_col.dtype.kind in "if":
                class_data = train_col[class_mask].fillna(train_col.mean())
                variance = class_data.var(ddof=0) + 1e-6 * train_col.var()
                z_squared = (
                    test_col.fillna(train_col.mean()) - class_data.mean()
                ) ** 2 / variance
                log_joint = log_joint - (z_squared + np.log(variance)) / 2
            else:
                counts = train_col.value_counts()
                class_data = (
                    train_col[class_mask].fillna(counts.idxmax()).value_counts()
                )
                rates = (class_data.reindex(counts.index, fill_value=0) + 1) / (
                    class_mask.sum() + 2
                )
                level_logits = test_col.fillna(counts.idxmax()).map(
                    np.log(rates / (1 - rates))
                )
                log_joint = log_joint + np.log1p(-rates).sum() + level_logits.fillna(0)
        log_odds += sign * log_joint.to_numpy()
    return np.exp(-np.logaddexp(0, -log_odds))


def test_cross_validation_uses_all_levels(spark, wide_dir):
    contacts = pd.read_parquet(f"{wide_dir}/campaign_contacts.parquet").query(
        "y in ['yes', 'no']"
    )
    keys = (
        hashlib.md5(f"42:{row_id}".encode()).hexdigest() for row_id in contacts.row_id
    )
    fold_ids = np.array([int(key[:8], 16) % 5 for key in keys])
    actual = sorted(bayes.bayes_cross_validation(spark, wide_dir).collect())
    for fold in (0, 3):
        train = contacts[fold_ids != fold]
        test = contacts[fold_ids == fold]
        expected = compute_metrics(
            (test.y == "yes").to_numpy(), reference_posteriors(train, test)
        )
        assert_same_rows([actual[fold]], [(fold, len(train), *expected)])


def test_saved_model_scores_with_all_levels(spark, wide_dir):
    train = Study(pd.read_parquet(f"{wide_dir}/campaign_contacts.parquet")).train
    requests = pd.read_parquet(f"{wide_dir}/score_requests.parquet")
    expected = zip(requests.request_id, reference_posteriors(train, requests).tolist())
    assert_same_rows(bayes.save_and_reload_model(spark, wide_dir), expected)


def test_log_likelihood_uses_all_levels(spark, wide_dir):
    reference = Study(pd.read_parquet(f"{wide_dir}/campaign_contacts.parquet"))
    actual = bayes.bayes_log_likelihood(spark, wide_dir).toArrow().to_pandas()
    log_joint = actual.set_index(["class_y", "row_id"]).sum(axis=1)
    log_odds = (log_joint["yes"] - log_joint["no"])[reference.test.row_id]
    assert len(actual) == 2 * len(reference.test)
    expected = reference_posteriors(reference.train, reference.test)
    np.testing.assert_allclose(
        np.exp(-np.logaddexp(0, -log_odds)), expected, 1e-6, 1e-12
    )


@pytest.mark.parametrize("labels", [(0, 1), (0,)])
def test_join_based_log_likelihood_matches_in_memory_model(spark, rough_dir, labels):
    holdout = load_holdout(session_with_embed_limit(spark, 20), rough_dir)
    train_df = holdout.train.where(col("label").isin(*labels))
    keep_cols = ["row_id", "job"]
    terms = bayes_terms.fit_terms(train_df, holdout.features)
    joined_df = bayes_terms.evidence(holdout.test, terms, keep_cols)
    expected_df = BayesModel.fit(train_df, holdout.features).evidence(
        holdout.test, keep_cols
    )
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(joined_df, expected_df.collect())


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_streaming_bayes_update_keeps_all_levels(spark, wide_dir, files_per_batch):
    params_df = learning.stream_bayes_update(
        spark, wide_dir, pace=Pace(files_per_batch)
    )
    actual = (
        params_df.where("feature = 'job' AND y = 'yes'").toArrow().sort_by("term_no")
    )

    contacts = pd.read_parquet(f"{wide_dir}/campaign_contacts.parquet").query(
        "y in ['yes', 'no']"
    )
    jobs = contacts.job.mask(contacts.job == "unknown")
    is_positive = contacts.y == "yes"
    positive_counts = is_positive.groupby(
        jobs.fillna(jobs.value_counts().idxmax())
    ).sum()
    assert np.array_equal(actual["level_name"].to_numpy(), positive_counts.index)
    np.testing.assert_allclose(
        actual["rate"].to_numpy(), (positive_counts + 1) / (is_positive.sum() + 2)
    )
