"""Source table schemas and readers. Each table is stored as ``<name>.parquet`` in the source directory."""

from pyspark.sql import DataFrame, SparkSession

from portillon.sources.atomic import TableSet

# Subdirectory for the tables that a text file load replaces in one transaction.
LOADED_TABLES = "loaded"

SCHEMAS = {
    # Raw hourly counts from the fare gates; a higher id_releve is a later version of the same hour.
    "validations": (
        "id_releve bigint, date_jour date, heure int, id_station bigint, ligne string, nb_validations int, "
        "recu_le timestamp_ntz"
    ),
    # Each hour's share of a station's daily validations, by line and day type.
    "profils": (
        "code_stif_trns string, code_stif_res string, code_stif_arret bigint, id_zdc bigint, libelle_arret string, "
        "cat_jour string, trnc_horr_60 string, pourcentage_validations double"
    ),
    # The station table, one row per id.
    "stations": (
        "id_station bigint, nom_station string, ville string, zone_tarifaire string, accessibilite string, "
        "localisation string"
    ),
    # A delivery of the station file, as raw strings; num_arret gives the row order.
    "arrets": (
        "num_arret bigint, arrid string, arrname string, arrtown string, arrfarezone string, "
        "arraccessibility string, arrgeopoint string"
    ),
    # Daily punctuality by line; a higher id_mesure is a later version of the same day.
    "regularite": (
        "id_mesure bigint, date_jour date, ligne string, taux_ponctualite double, nb_retards int, "
        "delai_moyen_minutes double"
    ),
    # Monthly punctuality by line, as raw strings.
    "ponctualite": (
        "mois string, ligne string, nom_ligne string, taux_ponctualite string, ratio_voyageurs_retard string"
    ),
    # Valid line codes and day types with their display names, one row per code.
    "lignes": "ligne string, libelle string",
    "jours_types": "cat_jour string, libelle string",
    # Manually maintained display names, each for one or more stations.
    "noms_stations": "num_entree bigint, nom_usuel string, ids_station array<bigint>",
    # Delivered text files, one row per line; line 1 is the header.
    "fichiers_csv": "fichier string, num_ligne bigint, texte string",
}


def table_path(source_dir: str, name: str) -> str:
    """Return a table's path in the source directory, either a single Parquet file or a directory of them."""
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def resolve_current_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Return the table's path from the latest text file load, falling back to ``table_path``."""
    loaded_path = TableSet(
        spark, f"{str(source_dir).rstrip('/')}/{LOADED_TABLES}"
    ).live_folder(name)
    return loaded_path or table_path(source_dir, name)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, without schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        resolve_current_path(spark, source_dir, name)
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with a source table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet()


def stream_table(
    spark: SparkSession, source_dir: str, name: str, batch_bytes: int | None
) -> DataFrame:
    """Stream a source table's files, reading about ``batch_bytes`` per micro-batch, or all new files if unset."""
    # The file stream source rejects a single file's path but accepts a glob, which matches a file or a directory.
    glob_pattern = table_path(source_dir, f"{{{name}}}")
    reader_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**reader_options)
        .parquet(glob_pattern)
    )
