"""Domain-neutral DataFrame operators: keys, deduplication, checks, history, sessions,
graph components and sketches. Each takes and returns DataFrames."""
