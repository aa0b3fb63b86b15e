"""Reports, analyses and dashboard feeds built on the star schema."""
