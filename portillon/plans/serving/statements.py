"""Ad hoc SQL queries over the marts."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from portillon.plans.serving.catalogue import SERVED_MARTS
from portillon.session import create_child_session
from portillon.settings import TRIAL_RUN, Settings

UNPUNCTUAL_DAYS_OF_LINE = """
    SELECT date_jour, taux_ponctualite, count(*) AS nb_observations, sum(est_saturation) AS nb_saturations
    FROM dm_saturation_ml
    WHERE ligne = :ligne AND taux_ponctualite < :seuil
    GROUP BY date_jour, taux_ponctualite
"""
UNPUNCTUAL_DAYS_PARAMETERS = {"ligne": "400", "seuil": 95}


def sql_over_marts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = TRIAL_RUN,
    statement: str = UNPUNCTUAL_DAYS_OF_LINE,
    parameters: Mapping[str, Any] = UNPUNCTUAL_DAYS_PARAMETERS,
) -> DataFrame:
    """Run a SELECT over marts by name. The default query counts a line's saturated hours on low-punctuality days.

    ``:name`` in the statement is bound to ``parameters[name]``, never interpolated as text. The statement is
    wrapped in parentheses, where only a query is valid, so Spark rejects anything that would modify a table or
    a setting. Marts not named in the statement or parameters are not read and need not exist.

    Each call has isolated temporary views and cannot select from a file path. Statements must still be trusted:
    they can read other catalog tables and call any function. Parameters may come from untrusted input.
    """
    session = create_child_session(spark, {"spark.sql.runSQLOnFiles": "false"})
    search_text = f"{statement} {parameters}".lower()
    for name, mart in SERVED_MARTS.items():
        if name in search_text:
            mart.rows(session, source_dir, settings).createOrReplaceTempView(name)
    return session.sql(f"(\n{statement.rstrip().rstrip(';')}\n)", args=dict(parameters))
