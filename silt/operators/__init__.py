"""DataFrame operators: lookups, deduplication, merges, history, layout and caching."""
