"""The star schema: staging views, dimensions, the rental fact and the marts."""
