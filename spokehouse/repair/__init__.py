"""Data repairs for duplicate records, missing ids, and misspelt or changed station names."""
