"""offerlake: a Spark-native pipeline for job-offer collections.

It lands raw API result pages into a day-partitioned offer history, reduces the
history to the current version of each offer, models it as a star schema with a
wide reporting mart and gap-free daily metrics, and guards the published tables
with declarative data checks.  Everything runs on the DataFrame, Spark SQL and
Structured Streaming APIs.
"""

__all__ = ["session", "schemas"]
