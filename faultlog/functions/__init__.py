"""Column expressions for file names, log lines, timestamps and least-squares regression."""
