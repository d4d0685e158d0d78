"""Declarative data quality checks, the model check suite, and failure diagnostics."""
