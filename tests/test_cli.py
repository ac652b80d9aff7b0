from datetime import date, timedelta
from pathlib import Path

import pytest

from portillon.cli import main, parse_parameter_value
from portillon.jobs import discover_jobs
from portillon.settings import load_configuration
from tests.helpers import column, counts, write_sources

REPO_ROOT = Path(__file__).parents[1]


@pytest.fixture
def config(spark, tmp_path):
    rows = counts(("2025-01-06", 8, 1, "400", 50), ("2025-01-07", 9, 1, "95", 500))
    path = tmp_path / "portillon.toml"
    path.write_text(f"""
        source_dir = "{write_sources(tmp_path / "source", validations=rows)}"
        warehouse_dir = "{tmp_path / "warehouse"}"
        silver_database = "{tmp_path.name}"
        saturation_threshold = 100
    """)
    return str(path)


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )


def test_report_uses_configured_threshold(spark, config, tmp_path):
    assert (
        main(
            [
                "run",
                "hourly_saturation_rate",
                "--config",
                config,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert column(
        spark.read.parquet(str(tmp_path / "out")), "nb_saturations", "heure"
    ) == [0, 1]


def test_set_option_passes_job_parameters(config, capsys):
    assert (
        main(["run", "weekday_profile", "--config", config, "--set", "ligne=95"]) == 0
    )
    stdout = capsys.readouterr().out
    assert "Mardi" in stdout and "Lundi" not in stdout


@pytest.mark.parametrize(
    ("job", "name", "text", "value"),
    [
        ("page_profiles_by_line", "ligne", "400 ", "400 "),
        ("page_profiles_by_line", "ligne", "", None),
        ("page_profiles_by_line", "page", "7", 7),
        ("sql_over_marts", "parameters", '{ligne = "95"}', {"ligne": "95"}),
    ],
)
def test_parses_values_by_parameter_type(job, name, text, value):
    assert parse_parameter_value(discover_jobs()[job], name, text) == value


@pytest.mark.parametrize(
    ("name", "text"), [("page", "1.5"), ("page", "first"), ("pages", "1")]
)
def test_rejects_wrong_type_or_unknown_parameter(name, text):
    with pytest.raises(ValueError):
        parse_parameter_value(discover_jobs()["page_stations"], name, text)


def test_loads_example_configuration():
    configuration = load_configuration(REPO_ROOT / "portillon.example.toml")
    assert (
        configuration.settings.run_date
        == configuration.settings.forecast_from
        == date.today()
    )
    assert configuration.settings.held_out_from == date.today() - timedelta(days=14)
    assert configuration.settings.database.url.startswith("jdbc:")


@pytest.mark.parametrize(
    "text", ['warehouse_dir = "w"', 'source_dir = "s"\nsaturation_treshold = 1']
)
def test_rejects_invalid_configuration(tmp_path, text):
    (tmp_path / "faulty.toml").write_text(text)
    with pytest.raises(ValueError, match="faulty.toml"):
        load_configuration(tmp_path / "faulty.toml")


def test_readme_lists_every_job():
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
