"""Input readers and table storage."""
