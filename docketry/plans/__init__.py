"""Domain jobs composed from the operators: court curation, loading, incremental
processing, the governance catalog, observability and verification."""
