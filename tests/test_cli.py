import json

import pytest

from tablelift import DataError, StepFailed, build_session, load_tables, migrate, step
from tablelift.cli import main
from tablelift.schema import CAMPAIGNS, FIELDS, MODULES, UNITS_OF_MEASURE, VIEWS
from tests.small_database import TABLES, TABLES_MISSING_GROUP
from tests.support import write_test_export


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["migrate", "--input", "somewhere"],
        ["migrate", "--input", "", "--output", "b"],
        ["pre", "--input", "a", "--output", "b", "--unknown"],
        ["rehearse", "--input", "a", "--versions", "tablelift:migrate"],
        ["rehearse", "--input", "a", "--versions", "no_such_release.json"],
        ["database", "--user", "owner"],
        ["job", "no_such_job", "--input", "a"],
    ],
    ids=" ".join,
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_pre_and_post_phases_run_as_separate_jobs(spark, small_export, tmp_path):
    pre_dir, post_dir, export_dir = (
        str(tmp_path / name) for name in ("prepared", "finished", "copy")
    )
    assert main(["pre", "--input", small_export, "--output", pre_dir]) == 0
    assert main(["post", "--input", pre_dir, "--output", post_dir]) == 0
    assert main(["export", "--input", post_dir, "--output", export_dir]) == 0
    result = load_tables(spark, export_dir)
    assert CAMPAIGNS not in result and "orders" in result
    assert (
        result[MODULES].filter("name = 'base_technical_features'").first().state
        == "installed"
    )


def test_failed_step_returns_nonzero_exit_code(spark, tmp_path, output, capsys):
    input_dir = write_test_export(tmp_path / "input", TABLES_MISSING_GROUP)
    assert main(["preflight", "--input", input_dir]) == 1
    assert "missing_group" in capsys.readouterr().out
    assert main(["job", "configure_statements", "--input", input_dir]) == 1

    versions = ["12.0", "10.0", "tablelift.plans.post:rename_unit"]
    assert (
        main(
            [
                "migrate",
                "--input",
                input_dir,
                "--output",
                output,
                "--versions",
                *versions,
            ]
        )
        == 1
    )
    committed = load_tables(spark, output)
    assert committed[VIEWS].filter("id = 1").first().arch_db == "<ten/>"
    assert committed[UNITS_OF_MEASURE].filter("id = 1").first()["name"] == "PCE"
    assert main(["journal", "--input", output]) == 0
    assert "unresolved groups" in capsys.readouterr().out


def test_job_accepts_parameters_and_writes_result(spark, small_export, output):
    job_args = ["job", "registry_lookup", "--input", small_export]
    assert main([*job_args, "--set", 'modules=["ghost"]', "--result", output]) == 0
    assert [row.id for row in spark.read.parquet(output).collect()] == [7]
    assert main([*job_args, "--set", "colour=1"]) == 1


@pytest.mark.parametrize(("job", "needs"), [("rename_models", "renames")])
def test_job_fails_without_required_parameters(spark, small_export, caplog, job, needs):
    assert main(["job", job, "--input", small_export]) == 1
    assert f"needs --set for {needs}" in caplog.text


def test_journal_output_is_not_truncated(spark, small_export, output, capsys):
    error_message = " ".join(f"offender{index}" for index in range(200))

    @step(changes=[UNITS_OF_MEASURE])
    def failing_step(database):
        raise DataError(error_message)

    with pytest.raises(StepFailed):
        migrate(spark, small_export, output, [failing_step] * 120)
    assert main(["journal", "--input", output]) == 0
    stdout = capsys.readouterr().out
    assert error_message in stdout and stdout.count("skipped") == 119


def test_release_file_is_applied_between_pre_and_post_steps(
    spark, small_export, tmp_path, output
):
    release = {"series": "12.0", "renamed_fields": {"caption": "heading"}}
    (tmp_path / "release.json").write_text(json.dumps(release))
    io_args = ["--input", small_export, "--output", output]
    assert (
        main(["migrate", *io_args, "--versions", str(tmp_path / "release.json")]) == 0
    )
    result = load_tables(spark, output)
    assert result[FIELDS].filter("name = 'heading'").count() == 1
    statement_module = result[MODULES].filter("name = 'partner_statement'").first()
    assert (statement_module.state, statement_module.latest_version) == (
        "installed",
        "11.0.1.0",
    )

    job_args = ["job", "upgrade_all_modules", *io_args, "--set"]
    assert main([*job_args, f"release={json.dumps(release)}"]) == 0
    assert main([*job_args, 'release={"colour": 1}']) == 1


def test_stream_processes_available_data_and_terminates(
    spark, small_export, tmp_path, output
):
    feed_dir = write_test_export(tmp_path / "feed", {VIEWS: TABLES[VIEWS]})
    assert (
        main(
            [
                "blank-views",
                "--input",
                small_export,
                "--feed",
                feed_dir,
                "--output",
                output,
            ]
        )
        == 0
    )
    assert load_tables(spark, output)[VIEWS].filter("blanked").count() == 2


def test_cluster_config_overrides_recommended_settings(spark, configure):
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    assert spark.conf.get(skew_factor_key) == "2"
    configure({skew_factor_key: "7"})
    assert build_session().conf.get(skew_factor_key) == "7"
