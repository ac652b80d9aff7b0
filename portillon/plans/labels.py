"""Display name lookups for station ids, line codes and day types. Lookups never add or drop rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from portillon.operators.joins import lookup

UNKNOWN_LABEL = "N/A"


def with_station_name(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``nom_station`` from the station table, or null for unmatched ids."""
    return lookup(df, stations.select("id_station", "nom_station"), ["id_station"])


def resolve_display_names(noms_stations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ``station_nom`` for each named station, preferring its latest manual override to its official name."""
    overrides = noms_stations.selectExpr(
        "explode(ids_station) AS id_station",
        "nom_usuel AS station_nom",
        "true AS hand_kept",
        "num_entree",
    )
    official_names = stations.filter("nom_station != ''").selectExpr(
        "id_station", "nom_station AS station_nom", "false AS hand_kept"
    )
    return (
        overrides.filter("id_station IS NOT NULL")
        .unionByName(official_names, allowMissingColumns=True)
        .groupBy("id_station")
        .agg(F.max(struct("hand_kept", "num_entree", "station_nom")).alias("best"))
        .select("id_station", "best.station_nom", "best.hand_kept")
    )


def with_station_label(
    df: DataFrame, noms_stations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add ``station_nom`` for ``id_station``."""
    return _with_lookup_label(
        df,
        resolve_display_names(noms_stations, stations).drop("hand_kept"),
        "id_station",
        "station_nom",
    )


def with_line_label(df: DataFrame, lignes: DataFrame) -> DataFrame:
    """Add ``ligne_nom`` for ``ligne``."""
    return _with_lookup_label(df, lignes, "ligne", "ligne_nom")


def with_day_type_label(df: DataFrame, jours_types: DataFrame) -> DataFrame:
    """Add ``jour_nom`` for ``jour_type``."""
    return _with_lookup_label(df, jours_types, "jour_type", "jour_nom")


def _with_lookup_label(
    df: DataFrame, lookup_df: DataFrame, join_key: str, label_col: str
) -> DataFrame:
    """Add a label from a (code, name) lookup table, falling back to the code, or ``UNKNOWN_LABEL`` for a null code."""
    joined = lookup(df, lookup_df.toDF(join_key, label_col), [join_key])
    return joined.withColumn(
        label_col, coalesce(label_col, col(join_key).cast("string"), lit(UNKNOWN_LABEL))
    )
