"""routepulse: a Spark-native batch and streaming engine for road travel-time readings.

A cumulative CSV feed of readings is landed one day at a time into ``date=`` folders,
typed into bronze tables, narrowed into silver, and summarised into gold tables of
travel statistics per route per day and per route per hour of day. Every step is a
DataFrame transform built from Spark's own functions, so Catalyst plans it and the work
runs on the cluster.

Importing the package does no work and starts no session.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "jobs"]
