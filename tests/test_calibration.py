"""Test isotonic calibration against the max-min formula for isotonic regression."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.errors import NotFoundError
from propensity.operators.calibration import (
    make_block_pooler,
    calibrate,
    fit_calibration,
)
from propensity.plans import calibration
from propensity.sources.small_tables import create_small_table
from tests.comparing import assert_same_rows


def reference_isotonic_fit(n_yes: np.ndarray, n_rows: np.ndarray) -> np.ndarray:
    """Fit each point i as the max over start <= i of the min over end >= i of the interval mean."""
    cum_yes, cum_rows = (np.append(0, np.cumsum(counts)) for counts in (n_yes, n_rows))
    fitted = np.zeros(len(n_yes))
    for start in range(len(fitted)):
        means = (cum_yes[start + 1 :] - cum_yes[start]) / (
            cum_rows[start + 1 :] - cum_rows[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted


def reference_calibrated_scores(train_df: pd.DataFrame, scores: pd.Series) -> list:
    if train_df.empty:
        return [None] * len(scores)
    counts = train_df.groupby("probability").label.agg(["sum", "count"])
    return np.interp(
        scores, counts.index, reference_isotonic_fit(*counts.to_numpy().T)
    ).tolist()


def test_calibrates_logged_scores_and_applies_saved_model_without_labels(
    spark, rough_dir, tmp_path
):
    scores_df = pd.read_parquet(f"{rough_dir}/logged_scores.parquet").query(
        "0 <= probability <= 1"
    )
    scores_df["label"], expected = scores_df.y.map({"yes": 1, "no": 0}), []
    columns = ["score_id", "model_name", "split_name", "probability"]
    for _, group_df in scores_df.groupby("model_name"):
        calibrated = reference_calibrated_scores(
            group_df.query("split_name == 'train' and label >= 0"), group_df.probability
        )
        expected += [
            (*row, score)
            for row, score in zip(group_df[columns].to_numpy().tolist(), calibrated)
        ]
    model_dir = str(tmp_path / "saved")
    assert_same_rows(
        calibration.calibrate_scores(spark, rough_dir, model_dir=model_dir), expected
    )
    assert None in (row[-1] for row in expected)

    scores_df[columns].to_parquet(tmp_path / "logged_scores.parquet", index=False)
    assert_same_rows(
        calibration.apply_calibration(spark, str(tmp_path), model_dir=model_dir),
        expected,
    )
    with pytest.raises(NotFoundError):
        calibration.apply_calibration(
            spark, rough_dir, model_dir=str(tmp_path / "absent")
        )


@pytest.mark.usefixtures("many_partitions")
def test_hot_key_is_pooled_across_tasks_and_preserves_positive_rate(spark):
    rng = random.Random(2)
    scores = [("hot", rng.random() ** 4) for _ in range(3000)]
    scores += [("falling", i / 50) for i in range(51)] + [(None, 0.5)] * 3
    rows = [
        (key, p, int((rng.random() < p) != (key == "falling"))) for key, p in scores
    ]
    train_df = create_small_table(
        spark, rows, "key string, probability double, label int"
    )
    input_rows = scores + [
        (key, p) for key in ("hot", None) for p in (0.0, 1e-300, 0.123, 1.0)
    ]
    input_df = create_small_table(spark, input_rows, "key string, probability double")
    actual = calibrate(input_df, fit_calibration(train_df, "key"), "key").collect()

    for key in ("hot", "falling", None):
        group_df = pd.DataFrame(
            [row for row in rows if row[0] == key], columns=train_df.columns
        )
        _, probabilities, calibrated = zip(*(row for row in actual if row.key == key))
        assert calibrated == pytest.approx(
            reference_calibrated_scores(group_df, probabilities), abs=1e-12
        )
        fitted = group_df.probability.map(dict(zip(probabilities, calibrated)))
        assert fitted.mean() == pytest.approx(group_df.label.mean())
    assert len(actual) == len(input_rows)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 3)), min_size=1),
    st.integers(1, 9),
)
def test_pooling_is_independent_of_batch_size(counts, batch_size):
    n_yes, n_no = np.array(counts * 2).T
    keys = np.repeat(["a", "b"], len(counts))
    positions = np.arange(2 * len(counts))
    columns = ["key", "low", "high", "n_yes", "n_rows"]
    blocks = pa.table([keys, positions, positions, n_yes, n_yes + n_no], columns)
    pooled = pa.Table.from_batches(
        make_block_pooler("key")(blocks.to_batches(batch_size))
    ).to_pandas()
    fitted = np.repeat(pooled.n_yes / pooled.n_rows, pooled.high - pooled.low + 1)
    expected_per_key = reference_isotonic_fit(
        n_yes[: len(counts)], (n_yes + n_no)[: len(counts)]
    )
    np.testing.assert_allclose(fitted, np.tile(expected_per_key, 2))
