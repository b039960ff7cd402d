"""Column expressions: printing and parsing result lines, window arithmetic, repeatable draws."""
