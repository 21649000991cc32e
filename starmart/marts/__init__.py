"""Data marts built on the star schema for dashboards and analysts."""
