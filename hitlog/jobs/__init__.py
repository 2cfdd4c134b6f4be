"""Runnable jobs: functions of (spark, data folder) returning a DataFrame."""
