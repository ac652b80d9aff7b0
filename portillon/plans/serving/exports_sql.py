"""DuckDB SQL equivalents of the export queries."""

from portillon.plans.cleaning_sql import CURRENT_PUNCTUALITY
from portillon.plans.medallion.gold_sql import DM_REGULARITE

SATURATION_JSON_EXPORT = f"""
SELECT (row_number() OVER (ORDER BY date_jour DESC NULLS LAST, heure DESC NULLS LAST, id_releve DESC))::INT AS position,
       id_releve, date_jour, heure, ligne, id_station, nom_station, nb_validations, taux_ponctualite
FROM validations LEFT JOIN stations USING (id_station) LEFT JOIN {CURRENT_PUNCTUALITY} USING (date_jour, ligne)
WHERE nb_validations > 5000 QUALIFY position <= 10000
"""

MART_DATABASE_PUBLISH = DM_REGULARITE
