from dataclasses import replace
from datetime import date

import pytest

from portillon.plans.profiles import dashboard, dashboard_sql
from portillon.sources.atomic import MissingTableError
from tests.helpers import assert_matches_sql, column


def assert_stored_marts_match_sql(tables, prefix, sql_module, source_dir):
    mart_names = [name for name in tables.names() if name.startswith(prefix)]
    assert len(mart_names) == 4
    for name in mart_names:
        assert_matches_sql(
            tables.read(name), getattr(sql_module, name.upper()), source_dir
        )


def test_lists_dashboard_marts_and_rejects_unknown_names(spark, awkward_dir, settings):
    dashboard.serving_marts_build(spark, awkward_dir, settings)
    marts = dashboard.get_dashboard_marts(spark, settings)
    assert_stored_marts_match_sql(marts, "serving_", dashboard_sql, awkward_dir)
    with pytest.raises(MissingTableError, match="serving_evolution"):
        marts.read("serving_weather")
