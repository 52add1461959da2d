"""Column expressions shared by the jobs: calendar keys and JSON metadata fields."""
