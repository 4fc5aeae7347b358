"""adlog: Spark jobs for advertising bid logs.

Ingest raw delimited logs into typed Parquet, report traffic and the ad funnel
by region, app, carrier, network, OS or channel, enrich events from app and
location tables, link device ids into persons and build weighted tag profiles
per user, in batch or incrementally. Every operator is a DataFrame
transformation made of Spark's built-in expressions.
"""

__version__ = "0.1.0"
