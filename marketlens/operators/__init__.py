"""Reusable DataFrame operators. Each takes and returns DataFrames (or Columns)."""
