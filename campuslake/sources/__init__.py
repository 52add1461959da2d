"""Feed readers, CSV exchange and versioned table storage."""
