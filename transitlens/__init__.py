"""transitlens: distributed cleaning, reporting and network analysis of bus stop and route feeds.

Every job is a function from Spark DataFrames to Spark DataFrames. The raw stop export is parsed with
native column expressions, normalised into a stop/route model, and every report, lookup, graph metric
and integrity check is derived from that model with joins, aggregations and windows that Catalyst plans.
"""

__all__ = ["config", "schemas"]
