"""End-to-end CLI tests, from an input directory to a report."""

import pytest

from wattledger import cli


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_command(name, *args):
        exit_code = cli.main([name, str(tmp_path / "warehouse"), *map(str, args)])
        return exit_code, capsys.readouterr().out

    return run_command


def test_load_build_check_and_report(run, data_root, tmp_path):
    input_dir = data_root / "sf0.001"
    assert "facility_load: copied" in run("init", input_dir, "--name", "command")[1]
    assert run("load", input_dir, 1)[0] == 0
    assert "facility_load: already stored" in run("init", input_dir)[1]

    exit_code, output = run("load", input_dir, 2)
    assert exit_code == 1 and "refused" in output
    exit_code, output = run("run", input_dir, "--gate")
    assert exit_code == 1 and "facility_emissions_daily: skipped" in output
    assert "delivery 3: loaded" in output and "delivery 2" not in output
    exit_code, output = run("build")
    assert exit_code == 1 and "of 91 checks found failures" in output

    assert run("check", "--relation", "dim_facilities") == (
        0,
        "0 of 2 checks found failures\n",
    )
    exit_code, output = run("check", "--check", "grid_days")
    assert exit_code == 1 and "grid_intensity_hourly: grid_days(*) found" in output

    assert "failed_checks" in run("sql", "SELECT * FROM command_marts.region_daily")[1]
    assert "difference_vs_18utc_kg" in run("report", "windows")[1]
    run("report", "named", "--csv", tmp_path / "report")
    assert (
        next((tmp_path / "report").glob("*.csv"))
        .read_text()
        .startswith("facility_name,")
    )


def test_missing_inputs_exit_with_descriptive_error(run, data_root, tmp_path):
    with pytest.raises(SystemExit, match="no input tables"):
        run("init", tmp_path)
    with pytest.raises(SystemExit, match="no delivery 99"):
        run("load", data_root / "sf0.001", 99)
