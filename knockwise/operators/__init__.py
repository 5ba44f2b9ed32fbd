"""Reusable DataFrame operators: dimension joins, version resolution, ranking."""
