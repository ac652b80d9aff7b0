"""DuckDB SQL equivalent of the default mart query, computed from the source tables."""

from portillon.plans.cleaning_sql import CURRENT_PUNCTUALITY

SQL_OVER_MARTS = f"""
SELECT date_jour, taux_ponctualite, count(*) AS nb_observations,
       count(*) FILTER (nb_validations > 5000) AS nb_saturations
FROM validations JOIN {CURRENT_PUNCTUALITY} USING (date_jour, ligne)
WHERE ligne = '400' AND taux_ponctualite < 95 GROUP BY ALL
"""
