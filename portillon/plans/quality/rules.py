"""The six data quality rules, their failure counts and the quarantine table. Nulls count as failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, size, when

from portillon.functions.parsing import HOUR_SLOTS
from portillon.operators.accounting import union_all
from portillon.operators.rules import Rules, count_failures, failed_rules
from portillon.plans.cleaning import SLOT_KEY, is_valid_hour
from portillon.settings import TRIAL_RUN, Settings
from portillon.sources.sinks import overwrite
from portillon.sources.tables import read_table
from portillon.sources.warehouse import Warehouse

GOOD_TABLE = "good"
QUARANTINE_TABLE = "quarantine"


def _flag_known_codes(
    df: DataFrame, column: str, codes: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true where ``column`` matches the first column of ``codes``, whose values must be unique."""
    return df.join(
        codes.select(col(codes.columns[0]).alias(column), lit(True).alias(flag_column)),
        column,
        "left",
    )


def validation_rules(
    validations: DataFrame, lignes: DataFrame
) -> tuple[DataFrame, Rules]:
    """Return the hourly counts with a line lookup flag, and the rules to apply."""
    return _flag_known_codes(validations, "ligne", lignes, "line_listed"), {
        "station_present": isnotnull("id_station"),
        "measure_not_negative": col("nb_validations") >= 0,
        "line_known": col("line_listed"),
        "hour_valid": is_valid_hour(),
    }


def profile_rules(
    profils: DataFrame, lignes: DataFrame, jours_types: DataFrame
) -> tuple[DataFrame, Rules]:
    """Return the profile rows with line and day type lookup flags, and the rules to apply."""
    df = _flag_known_codes(profils, "code_stif_trns", lignes, "line_listed")
    return _flag_known_codes(df, "cat_jour", jours_types, "day_type_listed"), {
        "station_present": isnotnull("code_stif_arret"),
        "measure_not_negative": col("pourcentage_validations") >= 0,
        "line_known": col("line_listed"),
        "hour_valid": col("trnc_horr_60").isin(*HOUR_SLOTS),
        "day_type_known": col("day_type_listed"),
    }


def punctuality_rules(regularite: DataFrame) -> tuple[DataFrame, Rules]:
    """Return the daily punctuality rows and the rule to apply."""
    return regularite, {"punctuality_in_range": col("taux_ponctualite").between(0, 100)}


def dq_rule_counts(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Write the data quality report of failed row counts per table and rule. Each table is read once."""
    lignes = read_table(spark, source_dir, "lignes")
    jours_types = read_table(spark, source_dir, "jours_types")
    checks = {
        "validations": validation_rules(
            read_table(spark, source_dir, "validations"), lignes
        ),
        "profils": profile_rules(
            read_table(spark, source_dir, "profils"), lignes, jours_types
        ),
        "regularite": punctuality_rules(read_table(spark, source_dir, "regularite")),
    }
    report = union_all(
        count_failures(df, rules).select(lit(name).alias("table_name"), "*")
        for name, (df, rules) in checks.items()
    )
    return overwrite(report, Warehouse(spark, settings).path("quality", "rule_counts"))


def dq_quarantine(
    spark: SparkSession, source_dir: str, settings: Settings = TRIAL_RUN
) -> DataFrame:
    """Split the validations into valid rows and quarantined rows annotated with their failed rules.

    Both are written in a single pass, as the partitions ``table=good`` and ``table=quarantine``. The job fails if
    the output row count differs from the input row count. Returns the quarantined rows.
    """
    validations = read_table(spark, source_dir, "validations")
    df, rules = validation_rules(validations, read_table(spark, source_dir, "lignes"))
    checked = df.select(
        *validations.columns, failed_rules(rules).alias("failed_rules")
    ).withColumn(
        "table", when(size("failed_rules") == 0, GOOD_TABLE).otherwise(QUARANTINE_TABLE)
    )
    output = overwrite(
        checked, Warehouse(spark, settings).path("quality", "validations"), ["table"]
    )
    if (output_count := output.count()) != (input_count := validations.count()):
        raise RuntimeError(
            f"{input_count} validations were read, but {output_count} are stored as good or quarantined"
        )
    return output.filter(col("table") == QUARANTINE_TABLE).select(
        "id_releve", *SLOT_KEY, "nb_validations", "failed_rules"
    )
