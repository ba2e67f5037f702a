"""barogram: Spark jobs for delimited daily weather observations.

The package reads observation lines from message topics and export files,
parses them in the two dialects the jobs use, cleans and aggregates them with
DataFrame expressions, and writes keyed tables and search documents. Every
public function takes and returns DataFrames (or writes them), so the same
transforms run on batch and on streaming input.
"""

__version__ = "0.1.0"
