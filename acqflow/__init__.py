"""acqflow: user-acquisition analytics on Spark.

From JSON app logs, in batch or with Structured Streaming, acqflow finds the first
time each device appears in each app, counts those new users per app, promotion
channel and version in 10-minute intervals, and rolls the counts up by hour and
day into partitioned outputs that are safe to rerun. It also ships the small
batch analytics a data team keeps next to such a pipeline: secondary sort,
word frequencies, global sums and global or per-group top-k.

Every public function takes and returns Spark DataFrames (or writes with Spark),
so the work is planned by Catalyst and runs on the cluster.
"""

__version__ = "0.1.0"
