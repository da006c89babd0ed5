"""Tests for reading files and storing results. All malformed lines and files are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from propensity.errors import InvalidInputError, NotFoundError
from propensity.operators.keyed_table import KeyedTable
from propensity.plans import ingestion, monitoring, monitoring_sql
from propensity.sources import export_lines, storage
from propensity.sources.delimited import (
    DelimitedFiles,
    CatalogTable,
    load_first_available,
    write_delimited,
)
from propensity.sources.small_tables import create_small_table
from propensity.sources.tables import STREAM_SCHEMAS, read_table
from propensity.sources.versions import OutputFolder, get_append_name
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

COLUMNS = {"n": "bigint", "amount": "double", "note": "string"}
VALID_LINES = {
    "1;2.50;plain": (1, 2.5, "plain"),
    '"-07";"-3";" a;""b"" "\r': (-7, -3.0, ' a;"b" '),
    ';"";': (None, None, None),
    '999999999999999;0.12345678901234567890;""""': (
        999999999999999,
        0.12345678901234568,
        '"',
    ),
    "1;1;two returns\r\r": (1, 1.0, "two returns\r"),
    "1;1;break\n": (1, 1.0, "break\n"),
    '1;1;"' + '""x' * 50_000 + '"': (1, 1.0, '"x' * 50_000),
}
INVALID_LINES = {
    None: "blank line",
    " \r": "blank line",
    "1;2": "wrong number of fields",
    "1;2;a;b": "wrong number of fields",
    '1;2;"open': "misplaced quote",
    '1;2;in"side': "misplaced quote",
    '1;2;"closed" ': "misplaced quote",
    "1.0;2;a": "invalid number",
    "1;2.;a": "invalid number",
    "1;1e3;a": "invalid number",
    "+1;2;a": "invalid number",
    " 1;2;a": "invalid number",
    "-;2;a": "invalid number",
    "٣;2;a": "invalid number",
    "1234567890123456;2;a": "invalid number",
    '"n";"amount";"note"': "invalid number",
}


def test_classifies_lines_as_header_accepted_or_rejected_with_reason(spark):
    texts = ["1;1;a valid record in the header's place", *VALID_LINES, *INVALID_LINES]
    lines = [
        (line_no, "f.csv", line_no, text) for line_no, text in enumerate(texts, start=1)
    ]
    lines_df = create_small_table(spark, lines, STREAM_SCHEMAS["contact_lines"])
    validated_df = export_lines.validate_lines(lines_df, COLUMNS)
    accepted_df = export_lines.parse_accepted_records(validated_df, COLUMNS)
    assert_same_rows(accepted_df.select(*COLUMNS), VALID_LINES.values())
    rejected_df = export_lines.rejected_lines(validated_df)
    assert_same_rows(rejected_df.select("line_text", "reason"), INVALID_LINES.items())


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {i}\r" * (i % 3) for i in range(300)],
        "short.csv": ["header"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    actual = export_lines.read_lines(small_split_session, f"{tmp_path}/*.csv").collect()
    assert len({row.line_id for row in actual}) == 301
    assert_same_rows(
        [(Path(row.file_name).name, row.line_no, row.line_text) for row in actual],
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
    )


def test_ingests_directly_from_csv_files(spark, tmp_path):
    record = '35;"chef";"single";;"no";12.5;"no";"no";"cellular";3;"may";60;1;-1;0;"unknown";"yes"'
    (tmp_path / "monday.csv").write_text(f"header\n{record}\n{record[:30]}\n")
    output_dir = str(tmp_path / "output")
    df = ingestion.ingest_contact_files(
        spark, str(tmp_path), files="*.csv", output_dir=output_dir
    )
    assert_same_rows(
        df.select("age", "education", "balance", "y"), [(35, None, 12.5, "yes")]
    )
    assert_same_rows(
        read_table(spark, output_dir, "rejected_lines").select("line_no"), [(3,)]
    )


def test_ingestion_rerun_replaces_both_outputs(spark, data_dir, tmp_path):
    for _ in range(2):
        ingestion.ingest_contact_files(spark, data_dir, output_dir=str(tmp_path))
    outputs = ("contacts", "rejected_lines")
    counts = [read_table(spark, str(tmp_path), name).count() for name in outputs]
    assert all(counts)
    assert (
        sum(counts)
        == read_table(spark, data_dir, "contact_lines").where("line_no > 1").count()
    )


def test_delimited_round_trip_preserves_text_and_infers_types(spark, tmp_path):
    rows = [(1, float("nan"), ' a;"b"\\ ', True), (None, -2.5, "two\nlines é", None)]
    df = create_small_table(spark, rows, "n int, x double, y string, b boolean")
    write_delimited(df, f"{tmp_path}/out")
    assert_same_rows(
        DelimitedFiles("out", f"{tmp_path}/out", multiline=True).read(spark), rows
    )


def test_export_splits_large_partition_into_files_for_parallel_reads(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1).selectExpr("id", "'two\\nlines' AS note")
    write_delimited(df, f"{tmp_path}/out")
    loaded_df = DelimitedFiles("out", f"{tmp_path}/out", multiline=True).read(spark)
    counts_df = (
        loaded_df.selectExpr("spark_partition_id() AS task", "note")
        .groupBy("task", "note")
        .count()
    )
    expected = [("two\nlines", n_rows) for n_rows in (250_000, 250_000, 100_000)]
    assert_same_rows(counts_df.drop("task"), expected)


def test_falls_back_only_when_source_is_missing(spark, tmp_path):
    create_small_table(spark, [(1, "yes")], "n int, y string").createOrReplaceTempView(
        "stand_by"
    )
    files = DelimitedFiles("files", f"{tmp_path}/*.csv")
    sources = [
        files,
        CatalogTable("gone", "no_such_table"),
        CatalogTable("table", "stand_by"),
    ]
    assert load_first_available(spark, sources)[0] == "table"
    with pytest.raises(NotFoundError, match="files, gone"):
        load_first_available(spark, sources[:2])

    (tmp_path / "export.csv").write_text("n;outcome\n1;yes\n")
    with pytest.raises(InvalidInputError, match="'files': y"):
        load_first_available(spark, sources)
    (tmp_path / "export.csv").write_text("n;y\n1;yes\n2;no;surplus\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        load_first_available(spark, sources)[1].collect()


def test_failed_run_preserves_published_version(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.publish({"numbers": spark.range(1)})
    with pytest.raises(RuntimeError), output.new_version() as version:
        version.write("numbers", spark.range(2))
        raise RuntimeError("stopped halfway")
    assert read_table(spark, output.path, "numbers").count() == 1
    output.publish({"numbers": spark.range(3)})
    assert read_table(spark, output.path, "numbers").count() == 3


def test_republishing_version_is_idempotent(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    assert output.appended("numbers", "id long").isEmpty()
    for version_no in (0, 1, 1):
        batch_df = spark.range(version_no, version_no + 1)
        output.publish(
            {get_append_name("numbers"): batch_df, "last": batch_df}, version_no
        )
    assert_same_rows(read_table(spark, output.path, "numbers"), [(0,), (1,)])
    assert_same_rows(output.current("last", "id long", before=1), [(0,)])


def test_merge_keeps_latest_row_for_out_of_order_and_duplicate_batches(spark, tmp_path):
    late_batch = [("a", 1), ("c", 5)]
    batches = [[("a", 2), ("b", 1)], late_batch, [("b", 4)], late_batch, [("d", 0)]]
    batch_dfs = [
        create_small_table(spark, batch, "key string, time int") for batch in batches
    ]
    output = OutputFolder(spark, str(tmp_path))
    keyed_table = KeyedTable(output, "key", ["time"], snapshot_every=3)
    for batch_df in batch_dfs:
        keyed_table.merge(batch_df)
    assert_same_rows(keyed_table.read(), [("a", 2), ("b", 4), ("c", 5), ("d", 0)])
    assert [v.has("snapshot") for v in output.versions()] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_merge_outcomes_recovers_from_crash_and_is_idempotent(
    spark, rough_dir, tmp_path
):
    rejected_sql = """SELECT DISTINCT outcome_id FROM request_outcomes
        WHERE coalesce(y, '') NOT IN ('yes', 'no')
          OR request_id NOT IN (SELECT request_id FROM score_requests)"""
    original_touch = storage.touch
    output_dir = str(tmp_path)

    def fail_after_first_version(spark, path):
        if "v000000" not in path:
            raise RuntimeError("power cut")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(storage, "touch", fail_after_first_version)
        monitoring.merge_outcomes(spark, rough_dir, output_dir=output_dir)
    for n_batches in (3, 1):
        merged_df = monitoring.merge_outcomes(
            spark, rough_dir, n_batches=n_batches, output_dir=output_dir
        )
        assert_matches_sql(merged_df, rough_dir, monitoring_sql.LABELLED_REQUESTS)
        rejected_df = read_table(spark, output_dir, "set_aside").select("outcome_id")
        assert_same_rows(rejected_df, run_sql(rough_dir, rejected_sql).fetchall())


def test_scratch_cleanup_preserves_shared_dir(spark):
    with storage.scratch_folder(spark, "trial") as path:
        spark.range(1).write.parquet(path)
        assert Path(path).parent == Path(storage.get_shared_dir(spark))
    assert not storage.exists(spark, path)
    assert storage.exists(spark, storage.get_shared_dir(spark))


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared/work/"}, sparkContext=context
    )
    assert storage.get_shared_dir(session) == "/shared/work"
