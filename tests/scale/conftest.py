import pytest
from pyspark.sql import DataFrameWriter
from tests.helpers import session_options


@pytest.fixture
def writes(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by output path."""
    original_parquet = DataFrameWriter.parquet
    plans = {}

    def capture_plan_and_write(writer, path, *args, **kwargs):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        return original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def fetches(spark, monkeypatch):
    """Capture the physical plan of each DataFrame on which collect() or count() is called."""
    dataframe_cls, plans = type(spark.range(0)), []

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    for name in ("collect", "count"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
        )
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield plans
