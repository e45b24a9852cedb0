"""Profitability statements, measure profiles and migration reconciliation on Spark."""

__version__ = "0.1.0"
