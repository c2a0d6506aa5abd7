"""parcelhouse: a delivery service's analytics warehouse on Apache Spark.

Orders, delivery status updates, topic events and retail purchases are taken in as
batches or streams, validated, merged into keyed operational tables, loaded into
month-partitioned fact tables and rolled up into hourly and daily marts.  Every step
is a DataFrame plan, so Catalyst and adaptive execution choose the physical strategy.
"""

from parcelhouse.session import configure, new_warehouse, run_time

__all__ = ["configure", "new_warehouse", "run_time"]
