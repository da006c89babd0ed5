"""Tests for train/test splits and studies on synthetic files without row IDs."""

import csv
import hashlib
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from propensity.errors import InvalidInputError, NotFoundError
from propensity.operators.identity import number_duplicates, with_row_ids
from propensity.plans import ingestion_sql, studies, training
from propensity.sources.small_tables import create_small_table
from propensity.sources.tables import read_table
from tests.brute_force import Study
from tests.comparing import assert_same_rows, run_sql

HEADER = '"age";"rate";"kind";"y"'


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def content_ids(lines) -> list[str]:
    counts, ids = Counter(), []
    for fields in csv.reader(
        (line.removesuffix("\r") for line in lines), delimiter=";"
    ):
        key = md5(";".join('"' + field.replace('"', '""') + '"' for field in fields))
        counts[key] += 1
        ids.append(f"{key}:{counts[key]}")
    return ids


def expected_scores(
    pdf: pd.DataFrame, learning_rate: float, n_steps: int
) -> list[tuple]:
    study, rows = Study(pdf), []
    for split_name, split_pdf in (("train", study.train), ("test", study.test)):
        probabilities = study.scores(
            split_pdf, learning_rate, n_steps, "duration"
        ).tolist()
        for row_id, label, probability in zip(
            split_pdf.row_id, split_pdf.label, probabilities
        ):
            rows.append((row_id[:32], int(row_id[33:]), split_name, label, probability))
    return rows


@pytest.fixture(scope="module")
def records() -> list[str]:
    """Return CSV lines with no ID or duration column; a third are duplicates of the first line."""
    rng, lines = random.Random(4), []
    for age in rng.choices(range(18, 80), k=400):
        outcome = "yes" if rng.random() < age / 100 else "no"
        lines.append(
            f'{age};{rng.random() * 1e-5:.2e};"{rng.choice("abc")}";"{outcome}"'
        )
    return lines + lines[:1] * 200


def write_shuffled_files(spark, directory, lines, n_files):
    """Write shuffled CSVs and return a new session and the path; order and partition size vary with `n_files`."""
    directory.mkdir()
    shuffled = random.Random(n_files).sample(lines, len(lines))
    for file_idx in range(n_files):
        (directory / f"part-{file_idx}.csv").write_text(
            "\n".join([HEADER, *shuffled[file_idx::n_files]])
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000 * n_files**3)
    return session, str(directory)


@pytest.mark.usefixtures("many_partitions")
def test_hot_key_duplicates_are_numbered_across_multiple_tasks(spark):
    keys = ["flood"] * 1000 + ["twice", "twice", "once", ""]
    df = create_small_table(spark, zip(keys), "record_key string").repartition(3)
    numbered_df = number_duplicates(df, col("record_key"), copies_per_task=64)
    actual = numbered_df.select("*", spark_partition_id().alias("task")).collect()
    counts = Counter(keys).items()
    expected = [(md5(key), i + 1, (key,)) for key, n in counts for i in range(n)]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert len({row.task for row in actual if row.record == ("flood",)}) >= 3


def test_row_ids_distinguish_null_positions(spark):
    rows = [(None, "a"), ("a", None), ("", "a"), ("a", None), (None, None)]
    df = with_row_ids(create_small_table(spark, rows, "`a.b` string, copy_no string"))
    assert sorted(row.row_id[33:] for row in df.collect()) == [*"11112"]
    assert_same_rows(df.drop("row_id"), rows)
    assert with_row_ids(df) is df


@pytest.mark.runs(job=training.train_from_plain_files)
def test_training_from_export_lines_matches_reference_gradient_descent(run, rough_dir):
    accepted_sql = f"""WITH {ingestion_sql.ACCEPTED_LINES_CTES}
        SELECT line_text, accepted.* FROM accepted JOIN contact_lines ON row_id = line_id"""
    result = run_sql(rough_dir, accepted_sql)
    pdf = pd.DataFrame(result.fetchall(), columns=result.columns)
    pdf["row_id"] = content_ids(pdf.line_text)
    assert_same_rows(run.rows, expected_scores(pdf, 0.1, 3000))
    assert run.published("unlabelled").count() == len(pdf) - len(run.rows)
    assert not run.published("rejected_lines").isEmpty()
    assert run.published("model_terms").where("feature = 'duration'").isEmpty()
    assert sum(
        row.n_rows for row in run.published("training_metrics").collect()
    ) == len(run.rows)


@pytest.mark.parametrize("n_files", [1, 7])
def test_training_on_custom_schema_is_independent_of_file_layout_and_quoting(
    spark, records, tmp_path, n_files
):
    unquoted = [line.replace('"', "") + "\r" for line in records[: 50 * n_files]]
    malformed = ["cut;off", 'forty;1.0;"a";"no"', '30;1.0;"a";"YES"']
    lines = unquoted + records[len(unquoted) :] + malformed
    session, input_dir = write_shuffled_files(spark, tmp_path / "in", lines, n_files)
    options = {"files": "*.csv", "n_steps": 3, "output_dir": f"{tmp_path}/out"}
    scores_df = training.train_from_plain_files(session, input_dir, **options)

    pdf = pd.DataFrame(
        csv.reader(records, delimiter=";"), columns=["age", "rate", "kind", "y"]
    )
    pdf.insert(0, "row_id", content_ids(records))
    assert_same_rows(
        scores_df, expected_scores(pdf.astype({"age": int, "rate": float}), 0.1, 3)
    )
    assert read_table(spark, options["output_dir"], "rejected_lines").count() == 2


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("age;y\n30;yes")
    (tmp_path / "two.csv").write_text("y;age\nyes;30")
    with pytest.raises(InvalidInputError, match="one header"):
        training.train_from_plain_files(spark, str(tmp_path), files="*.csv")


def test_study_is_independent_of_partition_size_and_file_count(
    spark, records, tmp_path
):
    def run_study(n_files: int, **options):
        session, input_dir = write_shuffled_files(
            spark, tmp_path / f"in-{n_files}", records, n_files
        )
        options |= {"learning_rate": 0.5, "n_steps": 40, "test_share": 0.25, "seed": 7}
        return studies.study_files(
            session, input_dir, files=["no.csv", "*.csv"], **options
        )

    (result,) = run_study(1).collect()
    assert result[:6] == ("*.csv", 600, 3, 2, 450, 150)
    assert result.f1_change == 0
    assert_same_rows(
        run_study(7, schema="age int, rate double, kind string, y string"), [result]
    )
    with pytest.raises(NotFoundError, match="no.csv"):
        studies.study_files(spark, str(tmp_path), files=["no.csv"])
