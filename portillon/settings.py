"""Deployment settings: directories, thresholds, dates and the target database."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from pathlib import Path

from portillon.functions.levels import PUNCTUALITY_TARGET, SATURATED_COUNT_THRESHOLD

HOLDOUT_PERIOD = timedelta(weeks=2)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The password is read from the environment variable named by ``password_variable``."""

    url: str
    user: str | None = None
    password_variable: str | None = None
    batch_size: int = 1000
    connections: int = 4
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Settings:
    """Settings for jobs that write tables.

    Without ``warehouse_dir``, a job performs a trial run: it writes to a new directory under ``spark.checkpoint.dir``
    that exists for the lifetime of the application, and never touches a deployed table. The default dates are fixed
    so that trial runs are reproducible; when loaded from a configuration file, they derive from the current date.
    """

    warehouse_dir: str | None = None
    silver_database: str = "silver"
    database: Database | None = None

    saturation_threshold: int = SATURATED_COUNT_THRESHOLD
    punctuality_target: float = PUNCTUALITY_TARGET

    # Run date recorded in the profile marts.
    run_date: date = date(2025, 2, 10)
    # Train/test split date for the next-hour model: earlier days are used for training, the rest for testing.
    held_out_from: date = date(2025, 1, 27)
    # Start of the seven-day forecast horizon.
    forecast_from: date = date(2025, 2, 3)

    # Trigger interval, such as "5 minutes", that keeps streams running. If unset, they process available data and stop.
    stream_interval: str | None = None
    # Micro-batch size limit. If unset, streams process the backlog in one batch, which rewrites each day only once.
    stream_batch_bytes: int | None = None


TRIAL_RUN = Settings()


@dataclass(frozen=True)
class Configuration:
    """A parsed configuration file."""

    source_dir: str
    settings: Settings
    spark_options: Mapping[str, str]


def load_configuration(path: str | Path) -> Configuration:
    """Load a TOML configuration file, raising ``ValueError`` for a missing ``source_dir`` or an unknown key."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if "source_dir" not in config:
        raise ValueError(f"{path} names no source_dir")
    source_dir = config.pop("source_dir")
    spark_options = config.pop("spark", {})
    run_date = config.setdefault("run_date", date.today())
    try:
        config = {
            "held_out_from": run_date - HOLDOUT_PERIOD,
            "forecast_from": run_date,
        } | config
        if "database" in config:
            config["database"] = Database(**config["database"])
        return Configuration(source_dir, Settings(**config), spark_options)
    except TypeError as error:
        raise ValueError(f"{path}: {error}") from error
