"""The model's operators: functions from DataFrames to a DataFrame."""
