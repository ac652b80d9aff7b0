"""DuckDB SQL expressions for display name lookups. The input table must be aliased as ``r``."""

STATION_LABEL = """coalesce(
    (SELECT arg_max(nom_usuel, num_entree) FROM noms_stations WHERE list_contains(ids_station, r.id_station)),
    (SELECT nullif(nom_station, '') FROM stations s WHERE s.id_station = r.id_station),
    r.id_station::VARCHAR, 'N/A')"""

LINE_LABEL = (
    "coalesce((SELECT libelle FROM lignes l WHERE l.ligne = r.ligne), r.ligne, 'N/A')"
)

DAY_TYPE_LABEL = "coalesce((SELECT libelle FROM jours_types j WHERE j.cat_jour = r.jour_type), r.jour_type, 'N/A')"
