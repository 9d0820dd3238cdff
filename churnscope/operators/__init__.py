"""Analytics operators: functions from DataFrames to a result DataFrame."""
