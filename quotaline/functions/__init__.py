"""Column expressions and SQL text shared by the reports."""
