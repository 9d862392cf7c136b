"""tidemark: table retention and archival on Spark.

Given source tables and a retention period, tidemark computes time-zone-aware
cutoffs, snapshots expired rows into run-scoped staging, exports them as CSV
under the sorted union of their fields, verifies the export, and only then
removes those rows from the source, recording every outcome in a run log.

Everything is expressed as DataFrame plans over built-in Spark functions; row
data never passes through the driver.
"""

__version__ = "0.1.0"
