"""Raw feed readers and table storage."""
