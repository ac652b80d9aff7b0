"""Data quality checks: row-level rules, key uniqueness, referential integrity and silver table coverage."""
