"""The YAML run settings and the command line run they drive."""

from __future__ import annotations

import pytest

from roadstats.sources import CRASH_TABLES
from roadstats.sources.config import ConfigError, parse_run_config

EXPORT_STYLE = """
input_csv:
  charges: "in/Charges_use.csv"
  damages: "in/Damages_use.csv"
  endorsements: "in/Endorse_use.csv"
  primary_person: "in/Primary_Person_use.csv"
  restrict: "in/Restrict_use.csv"
  units: "in/Units_use.csv"

output_directory: "Output/"
"""


def test_export_short_names_map_to_tables():
    config = parse_run_config(EXPORT_STYLE)
    assert config.output_directory == "Output/"
    assert config.paths == {
        "crash_charges": "in/Charges_use.csv",
        "crash_damages": "in/Damages_use.csv",
        "licence_endorsements": "in/Endorse_use.csv",
        "crash_persons": "in/Primary_Person_use.csv",
        "licence_restrictions": "in/Restrict_use.csv",
        "crash_units": "in/Units_use.csv",
    }


def test_table_names_and_no_output_folder():
    text = "input_csv:\n" + "".join(f"  {n}: /data/{n}\n" for n in CRASH_TABLES)
    config = parse_run_config(text)
    assert config.paths == {n: f"/data/{n}" for n in CRASH_TABLES}
    assert config.output_directory is None


@pytest.mark.parametrize("text, message", [
    ("input_csv: [", "not valid YAML"),
    ("output_directory: out", "input_csv mapping"),
    (EXPORT_STYLE.replace('  units: "in/Units_use.csv"\n', ""), "lacks crash_units"),
    (EXPORT_STYLE.replace("\noutput_directory", "  vehicles: other.csv\noutput_directory"), "unknown table"),
    (EXPORT_STYLE.replace('"in/Units_use.csv"', "''"), "needs a path"),
    (EXPORT_STYLE.replace('"Output/"', "[a, b]"), "output_directory"),
])
def test_bad_settings_are_refused(text, message):
    with pytest.raises(ConfigError, match=message):
        parse_run_config(text)


def test_units_given_under_both_names_is_refused():
    text = EXPORT_STYLE.replace("\noutput_directory", "  crash_units: other.csv\noutput_directory")
    with pytest.raises(ConfigError, match="given twice"):
        parse_run_config(text)


def test_command_line_runs_from_settings_file(spark, tmp_path, capsys):
    from roadstats.__main__ import main
    from roadstats.plans.jobs import run_crash_analyses
    from roadstats.plans.reports import latest_reports
    from roadstats.sources import read_crash_tables
    from roadstats.sources.config import EXPORT_NAMES
    from tests.conftest import table_folder

    tables = read_crash_tables(spark, table_folder("sf0.001"))
    lines = ["input_csv:"]
    for short, name in EXPORT_NAMES.items():
        path = str(tmp_path / "csv" / name)
        tables[name].write.options(header="true", escape='"').csv(path)
        lines.append(f'  {short}: "{path}"')
    out = str(tmp_path / "reports")
    lines.append(f'output_directory: "{out}"')
    settings = tmp_path / "run.yaml"
    settings.write_text("\n".join(lines) + "\n")

    assert main(["--config", str(settings)]) == 0
    assert f"report lines under {out}" in capsys.readouterr().out
    # Written reports carry their heading at position 0; the returned lines do not.
    got = sorted(tuple(r) for r in latest_reports(spark, out).where("position > 0").collect())
    want = sorted(tuple(r) for r in run_crash_analyses(tables, str(tmp_path / "direct")).collect())
    assert got == want


def test_command_line_reports_bad_settings(tmp_path, capsys):
    from roadstats.__main__ import main

    settings = tmp_path / "run.yaml"
    settings.write_text("input_csv: [\n")
    assert main(["--config", str(settings)]) == 1
    assert "not valid YAML" in capsys.readouterr().err
    assert main(["--config", str(tmp_path / "absent.yaml")]) == 1
