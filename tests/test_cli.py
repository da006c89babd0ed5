import inspect

import pytest

from propensity import cli

CLI_ONLY_OPTIONS = {"job", "write", "show", "files_per_batch", "poll_seconds"}


def test_every_job_has_a_subcommand_matching_its_signature():
    parser = cli.build_parser()
    assert "full_study" in parser.format_help()
    for name, job in cli.find_jobs().items():
        job_params = inspect.signature(job).parameters
        args = ["--model-dir", "models"] if "model_dir" in job_params else []
        options = set(vars(parser.parse_args([name, "data", *args])))
        assert options - set(job_params) <= CLI_ONLY_OPTIONS


def test_passes_options_to_job_and_writes_result(spark, data_dir, tmp_path):
    path = str(tmp_path / "swept")
    assert (
        cli.main(
            ["threshold_sweep", data_dir, "--grid", "0.25", "0.75", "--write", path]
        )
        == 0
    )
    assert {row.threshold for row in spark.read.parquet(path).collect()} == {0.25, 0.75}


@pytest.mark.usefixtures("spark")
def test_bad_input_is_reported_without_a_stack_trace(data_dir, capsys):
    args = [
        "stream_score_requests",
        data_dir,
        "--model-name",
        "v9",
        "--files-per-batch",
        "2",
    ]
    assert cli.main(args) == 1
    assert "lacks v9" in capsys.readouterr().err


def test_imports_csv_without_ids_and_trains_model(spark, tmp_path):
    lines = [
        f'{20 + i};"{"ab"[i % 2]}";"{"yes" if i > 9 else "no"}"' for i in range(20)
    ]
    (tmp_path / "small.csv").write_text("\n".join(['"age";"kind";"y"', *lines]))
    tables_dir = str(tmp_path / "tables")
    result_path = str(tmp_path / "result")
    file_args = ["--files", "full.csv", "small.csv"]
    assert (
        cli.main(
            ["import_contacts", str(tmp_path), *file_args, "--output-dir", tables_dir]
        )
        == 0
    )
    assert cli.main(["feature_catalog", tables_dir]) == 0
    assert cli.main(["bayes_fit", tables_dir, "--write", result_path]) == 0
    assert spark.read.parquet(result_path).count() == 2 * 3
