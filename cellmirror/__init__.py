"""cellmirror: keyed, queryable copies of relational tables on Spark.

Snapshots of source tables and streams of row changes are turned into
versioned cells under byte row keys and folded into the current state of
each target, all with DataFrames and Structured Streaming.
"""

__version__ = "0.1.0"
