"""Jobs built from the operators: transform, load, ingest and reports."""
