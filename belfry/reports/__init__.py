"""Warehouse reports for leaders and analysts."""
