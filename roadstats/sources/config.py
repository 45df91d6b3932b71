"""Run settings from a YAML file: where the six CSV exports are and where reports go.

The file has two keys::

    input_csv:
      charges: /data/export/Charges_use.csv
      damages: /data/export/Damages_use.csv
      endorsements: /data/export/Endorse_use.csv
      primary_person: /data/export/Primary_Person_use.csv
      restrict: /data/export/Restrict_use.csv
      units: /data/export/Units_use.csv
    output_directory: /shared/reports

Each ``input_csv`` key is either a table name of this library or the short
name the crash export's own run settings use for it (listed below); every
table must be given once.  Paths are passed to Spark as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from roadstats.sources.tables import CRASH_TABLES

# Short names of the six tables in the export's run settings, and the table each names.
EXPORT_NAMES: dict[str, str] = {
    "charges": "crash_charges",
    "damages": "crash_damages",
    "endorsements": "licence_endorsements",
    "primary_person": "crash_persons",
    "restrict": "licence_restrictions",
    "units": "crash_units",
}


class ConfigError(ValueError):
    """The settings file is not valid YAML or does not name every table once."""


@dataclass(frozen=True)
class RunConfig:
    paths: dict[str, str]
    output_directory: str | None


def parse_run_config(text: str) -> RunConfig:
    """Read settings from YAML text; see the module docstring for the layout."""
    try:
        import yaml
    except ImportError as e:
        raise ConfigError("reading a settings file needs PyYAML") from e
    try:
        doc = yaml.safe_load(text)
    except yaml.YAMLError as e:
        raise ConfigError(f"settings are not valid YAML: {e}") from e
    if not isinstance(doc, dict) or not isinstance(doc.get("input_csv"), dict):
        raise ConfigError("settings need an input_csv mapping of table to CSV path")
    paths: dict[str, str] = {}
    for key, path in doc["input_csv"].items():
        name = EXPORT_NAMES.get(key, key)
        if name not in CRASH_TABLES:
            raise ConfigError(f"unknown table {key!r} in input_csv")
        if name in paths:
            raise ConfigError(f"table {name!r} given twice in input_csv")
        if not isinstance(path, str) or not path:
            raise ConfigError(f"table {key!r} needs a path")
        paths[name] = path
    short = {table: key for key, table in EXPORT_NAMES.items()}
    missing = [f"{n} ({short[n]})" for n in CRASH_TABLES if n not in paths]
    if missing:
        raise ConfigError(f"input_csv lacks {', '.join(missing)}")
    out = doc.get("output_directory")
    if out is not None and not isinstance(out, str):
        raise ConfigError("output_directory must be a path")
    return RunConfig(paths, out)


def read_run_config(path: str) -> RunConfig:
    """Read the settings file at ``path`` (a file on the submitting machine)."""
    with open(path, encoding="utf-8") as f:
        return parse_run_config(f.read())
