"""Test the jobs that train to convergence on ill-conditioned data."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from propensity.models.design import DesignMatrix
from propensity.plans import training
from tests.brute_force import Study, predict_proba, mean_log_loss

N_LEVELS = 200
TOLERANCE = 0.001


def with_column(table: pa.Table, name: str, values) -> pa.Table:
    return table.set_column(table.column_names.index(name), name, pa.array(values))


def write_tables(contacts: pa.Table, output_dir) -> str:
    """Write the contacts plus one score request each, so tests can read every contact's probability."""
    pq.write_table(contacts, output_dir / "campaign_contacts.parquet")
    column_mapping = {"row_id": "request_id", "contacted_at": "requested_at"}
    requests = contacts.drop_columns("y").rename_columns(column_mapping)
    requests = requests.append_column("received_at", requests["requested_at"])
    pq.write_table(requests, output_dir / "score_requests.parquet")
    return str(output_dir)


def compute_minimum_loss(matrix: np.ndarray, labels: np.ndarray) -> float:
    """Minimise log loss using Newton's method with the full Hessian and a decaying ridge term."""
    weights = np.zeros(matrix.shape[1])
    for ridge in np.geomspace(1, 1e-6, 30):
        probabilities = predict_proba(matrix, weights)
        hessian = (
            matrix.T * probabilities * (1 - probabilities)
        ) @ matrix + ridge * np.eye(len(weights))
        weights += np.linalg.solve(hessian, (labels - probabilities) @ matrix)
    return mean_log_loss(labels, predict_proba(matrix, weights))


def training_loss(scored_df, study: Study) -> float:
    probabilities = dict(
        scored_df.select(scored_df.columns[0], "probability").collect()
    )
    return mean_log_loss(
        study.train.label.to_numpy(), study.train.row_id.map(probabilities).to_numpy()
    )


@pytest.fixture
def contacts(data_dir) -> pa.Table:
    table = pq.read_table(f"{data_dir}/campaign_contacts.parquet")
    return with_column(
        pa.concat_tables([table] * 4), "row_id", np.arange(4 * len(table))
    )


@pytest.mark.parametrize(
    "job, without",
    [(training.logistic_converged, None), (training.pre_call_model, "duration")],
)
def test_converges_with_nearly_collinear_high_cardinality_features(
    spark, contacts, tmp_path, job, without
):
    # The levels are synthetic; 98% of the rows have the same level in both features.
    rng = np.random.default_rng(5)
    job_levels, noise_levels = rng.integers(N_LEVELS, size=(2, len(contacts)))
    education_levels = np.where(
        rng.random(len(contacts)) < 0.98, job_levels, noise_levels
    )
    for name, levels in (("job", job_levels), ("education", education_levels)):
        contacts = with_column(contacts, name, [f"level {level}" for level in levels])

    study = Study(contacts.to_pandas())
    min_loss = compute_minimum_loss(
        study.matrix(study.train, without), study.train.label.to_numpy()
    )
    with mock.patch.object(
        DesignMatrix, "measure", autospec=True, side_effect=DesignMatrix.measure
    ) as measure_spy:
        actual_loss = training_loss(job(spark, write_tables(contacts, tmp_path)), study)
    assert actual_loss == pytest.approx(min_loss, abs=TOLERANCE)
    assert measure_spy.call_count < 40


@pytest.mark.parametrize(
    "job, feature, without",
    [
        (training.logistic_converged, "duration", None),
        (training.pre_call_model, "campaign", "duration"),
    ],
)
def test_converges_with_extreme_outlier(
    spark, contacts, tmp_path, job, feature, without
):
    # Fill the feature with call durations, so ignoring it would raise the loss far beyond the tolerance.
    values = contacts["duration"].fill_null(200).to_numpy().copy()
    study = Study(with_column(contacts, feature, values.copy()).to_pandas())
    outlier_id = study.train.query("label == 1").row_id.iloc[0]
    values[outlier_id] = 999_999_999_999_999

    # A positive weight fits the positive-class outlier at zero loss, so the other rows set the optimum.
    inliers_df = study.train[study.train.row_id != outlier_id]
    min_loss = compute_minimum_loss(
        study.matrix(inliers_df, without), inliers_df.label.to_numpy()
    )
    tables_dir = write_tables(with_column(contacts, feature, values), tmp_path)
    assert training_loss(job(spark, tables_dir), study) == pytest.approx(
        min_loss, abs=TOLERANCE
    )
