"""chunkwise: document ingest, semantic search and cited question answering on Spark.

The library keeps a document table and a chunk table current (content hashing,
status tracking, retries and dead letters), embeds chunks with a pluggable model,
answers whole tables of questions with exact nearest-neighbour search, and
builds prompts that cite their sources. Everything runs as DataFrame, Spark SQL
and Structured Streaming jobs.
"""

__version__ = "0.1.0"
