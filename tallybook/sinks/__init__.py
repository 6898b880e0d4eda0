"""Output sinks: published tables, append-only archives, reports and databases."""
