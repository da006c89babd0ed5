"""Tests that streaming matches batch results regardless of arrival order, batching and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from propensity.errors import NotFoundError
from propensity.models.store import load_logistic
from propensity.plans.ingestion_sql import INGESTED_CONTACTS
from propensity.sources import storage
from propensity.sources.tables import read_table
from propensity.sources.versions import OutputFolder
from propensity.streaming import ingestion, learning, monitoring, results_sql, scoring
from propensity.streaming.runner import Pace
from tests.brute_force import Study, predict_proba, mean_log_loss
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.sessions import session_with_embed_limit

SQL_BY_STREAM_JOB = {
    ingestion.stream_ingest_files: results_sql.FILE_COUNTS,
    scoring.stream_score_requests: results_sql.REQUEST_SCORES,
    scoring.stream_tier_counts: results_sql.DAILY_TIER_COUNTS,
    scoring.stream_client_scores: results_sql.CLIENT_SCORES,
    monitoring.stream_model_metrics: results_sql.WEEKLY_MODEL_METRICS,
    monitoring.stream_outcome_match: results_sql.OUTCOME_MATCHES,
    learning.stream_bayes_update: results_sql.FULL_DATA_BAYES_PARAMETERS,
}
OUTCOMES_WITHOUT_REQUEST = """SELECT DISTINCT outcome_id FROM request_outcomes
    WHERE y IN ('yes', 'no') AND request_id NOT IN (SELECT request_id FROM score_requests)"""


def copy_to_landing(source_dir, landing_dir, part_numbers):
    """Copy the given part files of each table to the landing directory, plus all saved models."""
    for file in Path(source_dir).glob("*/part-*.parquet"):
        target = landing_dir / file.parent.name / file.name
        should_copy = (
            int(file.stem.removeprefix("part-")) in part_numbers
            or "model" in file.parent.name
        )
        if should_copy and not target.exists():
            target.parent.mkdir(parents=True, exist_ok=True)
            shutil.copyfile(file, target.with_name("_incoming")).rename(target)


def make_failing_publish(after_publishing):
    """Return a `storage.touch` stub that fails the stream before Spark commits the micro-batch."""
    original_touch = storage.touch

    def failing_touch(spark, path):
        if after_publishing:
            original_touch(spark, path)
        raise RuntimeError("power cut")

    return failing_touch


@pytest.mark.parametrize("job", SQL_BY_STREAM_JOB, ids=lambda job: job.__name__)
def test_stream_matches_sql_after_crashes_and_restarts(spark, rough_dir, tmp_path, job):
    landing_dir = tmp_path / "landing"
    output = OutputFolder(spark, str(tmp_path / "output"))

    def run():
        return job(
            spark,
            str(landing_dir),
            output_dir=output.path,
            pace=Pace(files_per_batch=1),
        )

    copy_to_landing(rough_dir, landing_dir, {2})
    run()
    copy_to_landing(rough_dir, landing_dir, {0, 1})
    for after_publishing in (False, True):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(storage, "touch", make_failing_publish(after_publishing))
            with pytest.raises(StreamingQueryException, match="power cut"):
                run()
    assert_matches_sql(run(), rough_dir, SQL_BY_STREAM_JOB[job])
    assert [version.number for version in output.versions()] == [0, 1, 2]

    if job is ingestion.stream_ingest_files:
        contacts_df = read_table(spark, output.path, "contacts")
        assert_matches_sql(contacts_df.drop("file_name"), rough_dir, INGESTED_CONTACTS)
    if job is monitoring.stream_outcome_match:
        pending_df = (
            monitoring.get_pending_outcome_table(spark, output.path)
            .read()
            .select("outcome_id")
        )
        assert_matches_sql(pending_df, rough_dir, OUTCOMES_WITHOUT_REQUEST)
        first, *rest = output.versions()
        written_df = spark.read.parquet(
            first.path("snapshot"), *(v.path("changes") for v in rest)
        )
        assert written_df.count() == written_df.distinct().count()


def test_streams_single_file_table_without_changing_session_conf(spark, data_dir):
    original_conf = spark.conf.getAll
    scores_df = scoring.stream_score_requests(spark, data_dir)
    assert_matches_sql(scores_df, data_dir, results_sql.REQUEST_SCORES)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_polling_stream_processes_files_added_while_running(spark, rough_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    output = OutputFolder(spark, str(tmp_path / "output"))
    copy_to_landing(rough_dir, landing_dir, {0})
    with ThreadPoolExecutor(1) as pool:
        options = {"output_dir": output.path, "pace": Pace(poll_seconds=1)}
        future = pool.submit(
            scoring.stream_client_scores, spark, str(landing_dir), **options
        )
        while not (future.done() or output.versions()):
            time.sleep(0.2)
        (query,) = spark.streams.active
        try:
            copy_to_landing(rough_dir, landing_dir, {1, 2})
            # The first call may return after a poll that started before the files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), rough_dir, results_sql.CLIENT_SCORES)
    assert (
        scoring.get_client_score_table(spark, output.path).read().count()
        == future.result().count()
    )


def test_missing_model_raises_before_stream_starts(spark, data_dir):
    with pytest.raises(NotFoundError, match="lacks v9"):
        scoring.stream_score_requests(spark, data_dir, model_name="v9")


def test_online_model_learns_from_uneven_batches(spark, data_dir, tmp_path):
    contacts = pq.read_table(f"{data_dir}/campaign_contacts.parquet")
    reference = Study(contacts.to_pandas())
    train = contacts.filter(
        pc.is_in(contacts["row_id"], pa.array(reference.train.row_id))
    )
    positive_batch = train.filter(pc.equal(train["y"], "yes")).slice(0, 5)
    empty_batch = train.slice(0, 0)
    landing_dir = tmp_path / "campaign_contacts.parquet"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()

    pq.write_table(empty_batch, landing_dir / "part-0.parquet")
    assert learning.stream_logistic_update(
        spark, str(tmp_path), output_dir=output_dir
    ).isEmpty()
    batches = [train.slice(0, 700), empty_batch, train.slice(700), positive_batch]
    for part_no, batch in enumerate(batches, start=1):
        pq.write_table(batch, landing_dir / f"part-{part_no}.parquet")
        result_df = learning.stream_logistic_update(
            spark, str(tmp_path), output_dir=output_dir
        )

    weights = {(row.feature, row.level_name): row.weight for row in result_df.collect()}
    assert list(weights) == list(reference.columns(reference.test))
    labels = reference.test.label.to_numpy()
    online_probs = predict_proba(
        reference.matrix(reference.test), np.array(list(weights.values()))
    )
    assert (
        mean_log_loss(labels, online_probs)
        < mean_log_loss(labels, reference.scores(reference.test)) + 0.002
    )
    assert read_table(spark, output_dir, "batch_loss").first().n_rows == 5


def test_online_model_update_is_idempotent_on_batch_replay(spark, rough_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")

    def run():
        options = {"n_steps": 2, "memory_rows": 100, "output_dir": output_dir}
        return learning.stream_logistic_update(spark, str(landing_dir), **options)

    copy_to_landing(rough_dir, landing_dir, {0})
    run()
    copy_to_landing(rough_dir, landing_dir, {1})
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "touch", make_failing_publish(after_publishing=True))
        run()
    params_before_replay = (
        load_logistic(spark, output_dir, "online").parameters(spark).collect()
    )
    assert_same_rows(run(), params_before_replay)


def write_landing_files(base_dir, parts):
    landing_dir = base_dir / "campaign_contacts.parquet"
    landing_dir.mkdir(parents=True)
    for part_no, part in enumerate(parts):
        pq.write_table(part, path := landing_dir / f"part {part_no}.parquet")
        os.utime(path, (time.time() - 500 + part_no,) * 2)
    return str(base_dir)


def test_online_weights_are_independent_of_micro_batch_size(spark, data_dir, tmp_path):
    contacts = pq.read_table(f"{data_dir}/campaign_contacts.parquet").sort_by(
        "contacted_at"
    )
    parts = [contacts.slice(200 * i, 200) for i in range(5)]
    # The model cannot be fitted on the first mini-batch alone because every age in it is null.
    input_dir = write_landing_files(
        tmp_path, [part.drop_columns("age") for part in parts[:2]] + parts[2:]
    )

    def run(files_per_batch):
        options = {"n_steps": 2, "rows_per_lesson": 300, "pace": Pace(files_per_batch)}
        output_dir = str(tmp_path / f"by-{files_per_batch}")
        return learning.stream_logistic_update(
            spark, input_dir, output_dir=output_dir, **options
        )

    assert_same_rows(run(5), run(2).collect())
    age_stats_df = read_table(spark, str(tmp_path / "by-2"), "statistics").where(
        "feature = 'age'"
    )
    assert sum(row.n_rows for row in age_stats_df.collect()) == 900
    n_labelled = pc.sum(pc.is_in(contacts["y"][:1000], pa.array(["yes", "no"]))).as_py()
    assert (
        read_table(spark, str(tmp_path / "by-2"), "pending").count() == n_labelled - 900
    )


def test_online_weights_are_independent_of_file_count_and_embed_limit(
    spark, data_dir, tmp_path
):
    contacts = pq.read_table(f"{data_dir}/campaign_contacts.parquet")

    def run(session, n_files):
        parts = [
            contacts.take(np.arange(i, len(contacts), n_files)) for i in range(n_files)
        ]
        input_dir = write_landing_files(tmp_path / f"in-{n_files}", parts)
        return learning.stream_logistic_update(
            session, input_dir, n_steps=2, rows_per_lesson=1200
        )

    single_file_weights = run(spark, 1).collect()
    assert_same_rows(run(spark, 128), single_file_weights)
    assert_same_rows(run(session_with_embed_limit(spark, 45), 64), single_file_weights)


def test_each_mini_batch_is_partitioned_across_cores(spark, tmp_path, monkeypatch):
    batch_size, partition_sizes = 80_000, []

    def record_partition_sizes(trainer, state, batch_df):
        counts_df = (
            batch_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.append([n_rows for _, n_rows in counts_df.collect()])
        return state._replace(model=True)

    monkeypatch.setattr(learning._Learner, "learn", record_partition_sizes)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    trainer = learning._Learner(None, None, None, str(tmp_path))
    _, pending_df = trainer.take_lessons(
        learning._Learned(None, None), session.range(160_003), batch_size
    )
    assert [sum(sizes) for sizes in partition_sizes] == [batch_size, batch_size]
    n_tasks = min(4, spark.sparkContext.defaultParallelism)
    assert max(map(max, partition_sizes)) <= 2 * batch_size / n_tasks
    assert_same_rows(pending_df, [(160_000,), (160_001,), (160_002,)])
