"""Column expressions shared by the jobs: rule sets, text, dates, keys, JSON."""
