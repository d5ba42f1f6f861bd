"""Column expressions shared by the operators: splitting, JSON, parsing, time."""
