"""DataFrame operators: response triage, run selection, window replacement, rollups, quality checks."""
