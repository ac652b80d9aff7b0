"""Serving layer: pagination, SQL queries over the marts, JSON export and database publishing."""
