"""Spark jobs for hourly air-quality series: clean station readings, join
weather, build features and training windows, fit and evaluate forecasters,
and turn predicted PM2.5 into AQI values and health categories."""

__version__ = "0.1.0"
