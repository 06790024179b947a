"""Source schemas, feed parsing and table storage."""
