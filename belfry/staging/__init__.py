"""Staging layer: typed, lazy views over the raw tables from the three source systems."""
