"""Keyed, partitioned table loading on Spark: sources, sinks, upserts, history and type 2 dimensions."""
