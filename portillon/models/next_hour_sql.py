"""DuckDB SQL implementation of the feature drift metric."""

FEATURE_DRIFT = """
WITH bands AS (
    SELECT ligne, (nb_validations >= 1000)::INT + (nb_validations > 5000)::INT AS band,
           count(*) FILTER (date_jour < DATE '2025-01-27') AS earlier,
           count(*) FILTER (date_jour >= DATE '2025-01-27') AS later
    FROM validations WHERE date_jour IS NOT NULL AND ligne IS NOT NULL AND nb_validations >= 0 GROUP BY ALL),
fractions AS (
    SELECT *, earlier / nullif(sum(earlier) OVER line, 0) AS p, later / nullif(sum(later) OVER line, 0) AS q
    FROM bands WINDOW line AS (PARTITION BY ligne))
SELECT ligne, sum(earlier)::BIGINT AS rows_reference, sum(later)::BIGINT AS rows_recent,
       100 * sum(p * (band = 2)::INT) AS saturation_pct_reference,
       100 * sum(q * (band = 2)::INT) AS saturation_pct_recent, sum(abs(p - q)) / 2 AS drift
FROM fractions GROUP BY ligne
"""
