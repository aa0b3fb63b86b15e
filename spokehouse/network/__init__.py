"""Graph analytics with stations as nodes and ridden routes as edges.

Every job first aggregates hires into routes, so iteration cost is independent of hire volume.
"""
