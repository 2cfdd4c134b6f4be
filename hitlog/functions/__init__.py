"""Column expressions: the log grammar, typed values and URL helpers."""
