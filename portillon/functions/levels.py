"""Network thresholds and the labels and bands derived from them. A null measure yields a null band."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Validations per hour: station load is low below the first threshold and saturated above the second.
LOW_COUNT_THRESHOLD = 1000
SATURATED_COUNT_THRESHOLD = 5000

# Hourly share of a station's daily validations, in percent.
LOW_SHARE_THRESHOLD = 3.0
BUSY_SHARE_THRESHOLD = 5.0
SATURATED_SHARE_THRESHOLD = 7.0
DOMINANT_SHARE_THRESHOLD = 50.0

# Percent of trains on time.
PUNCTUALITY_TARGET = 95.0
CRITICAL_PUNCTUALITY = 80.0

# Mean delay in minutes: good up to the first value, critical above the second.
GOOD_DELAY = 1
CRITICAL_DELAY = 3

# Week-over-week change, in percent.
SHARP_DROP_THRESHOLD = -10
VARIATION_ALERT_THRESHOLD = 20

# Inclusive hour ranges of the two peak periods.
MORNING_PEAK = (7, 9)
EVENING_PEAK = (17, 19)


def _classify_load(load: Column, normal_min: float, normal_max: float) -> Column:
    return (
        when(load > normal_max, "sature")
        .when(load >= normal_min, "normal")
        .when(load.isNotNull(), "faible")
    )


def count_band(
    count: Column, saturation_threshold: int = SATURATED_COUNT_THRESHOLD
) -> Column:
    """Classify an hourly validation count as ``faible``, ``normal`` or ``sature``."""
    return _classify_load(count, LOW_COUNT_THRESHOLD, saturation_threshold)


def share_band(share: Column) -> Column:
    """Classify an hourly share of daily validations as ``faible``, ``normal`` or ``sature``."""
    return _classify_load(share, LOW_SHARE_THRESHOLD, SATURATED_SHARE_THRESHOLD)


def punctuality_status(rate: Column, target: float = PUNCTUALITY_TARGET) -> Column:
    """Return ``excellent`` at or above the target, ``critique`` below the critical rate, else ``a_surveiller``."""
    return (
        when(rate >= target, "excellent")
        .when(rate >= CRITICAL_PUNCTUALITY, "a_surveiller")
        .when(rate.isNotNull(), "critique")
    )


def delay_band(minutes: Column) -> Column:
    """Classify a mean delay as ``bon``, ``attention`` or ``critique``."""
    return (
        when(minutes > CRITICAL_DELAY, "critique")
        .when(minutes > GOOD_DELAY, "attention")
        .when(minutes.isNotNull(), "bon")
    )


def trend(change_pct: Column) -> Column:
    """Return the trend label for a percent change."""
    return (
        when(change_pct > 0, "Augmentation")
        .when(change_pct == 0, "Stable")
        .when(change_pct >= SHARP_DROP_THRESHOLD, "Baisse légère")
        .when(change_pct.isNotNull(), "Forte baisse")
    )


def day_period(hour: Column) -> Column:
    """Return ``pointe_matin`` or ``pointe_soir`` for peak hours, and ``creuse`` otherwise."""
    return (
        when(hour.between(*MORNING_PEAK), "pointe_matin")
        .when(hour.between(*EVENING_PEAK), "pointe_soir")
        .otherwise("creuse")
    )
