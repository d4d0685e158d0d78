"""Column expressions: lenient parsing, file naming rules and calendar helpers."""
