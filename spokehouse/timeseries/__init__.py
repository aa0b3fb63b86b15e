"""Time series analysis of daily demand: seasonality, anomalies, level shifts and forecasts.

Every job starts from daily counts, so each station's series has at most one row per calendar day,
regardless of hire volume.
"""
