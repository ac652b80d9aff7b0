"""Ridership and punctuality analytics for a rail network, on Apache Spark."""

from portillon.session import build_session
from portillon.settings import Database, Settings

__all__ = ["Database", "Settings", "build_session"]
