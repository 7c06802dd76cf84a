"""apptally: app-install statistics on Spark.

Turns broker records of app-install events into typed events, counts them per
app in short time windows (by country, by device type and in total), keeps the
largest counts, maintains each app's latest statistics in keyed stores and
publishes change feeds and chart-ready datasets for a live dashboard.

Every job is a DataFrame -> DataFrame function that runs the same on a static
table and on a Structured Streaming source.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
