"""Column expressions and helpers for building them. They support both batch and streaming DataFrames."""
