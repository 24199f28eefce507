"""sparkworks: text, link, graph, cell-store, stream and feature jobs on Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst plans, prunes and pushes down through it.  The
``plans`` subpackage binds the operators to named tables and is what a job
runner calls.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans", "session"]
