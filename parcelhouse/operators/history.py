"""Past states of the orders, from a first copy and the log of changes since.

A truncate ends every order at once but names none.  Changes are therefore numbered by the
truncates before them: an order's state lasts until its next change with the same number,
or else until the truncate that ends the number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators.sequences import count_before, in_ranges, number_in_key, with_neighbours
from parcelhouse.schemas import ORDER_COLUMNS

IMAGE = ORDER_COLUMNS[1:]
ORDER = ("logged", "seq")


def _replayed(snapshot: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All changes of orders dealt by id and order, and the truncates.

    Both have the column ``era``, the number of truncates before.  Rows of the snapshot are
    inserts before the log, which ``logged`` tells apart.  Copies of a change count once.
    """
    log = in_ranges(changes.where(F.col("op").isin("I", "U", "D", "T")).dropDuplicates(["seq"]), "seq")
    log = count_before(log, ["seq"], F.col("op") == "T", "era")
    truncates = log.where("op = 'T'").select("era", F.col("changed_at").alias("truncated_at"))
    first = snapshot.select(
        F.lit("I").alias("op"), F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp").alias("changed_at"),
        *ORDER_COLUMNS, F.lit(0).cast("bigint").alias("era"), F.lit(False).alias("logged"),
    )
    later = log.where("op <> 'T' AND id IS NOT NULL").withColumn("logged", F.lit(True))
    return in_ranges(first.unionByName(later.select(first.columns)), "id", *ORDER), truncates


def order_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state each order had, with the time span in which it held.

    An insert or update starts a version and ends the one before it; a delete or a truncate
    only ends it.  Versions are numbered per order, across deletions.  ``valid_from`` is
    NULL for the first copy, ``valid_to`` for versions that still hold.
    """
    rows, truncates = _replayed(snapshot, changes)
    numbered = number_in_key(rows, "id", ORDER, F.col("op") != "D", "version")
    spans = with_neighbours(numbered, "id", ORDER, ["era", "changed_at"]).where("op <> 'D'").join(truncates, "era", "left")
    ended = F.when(F.col("following.era") == F.col("era"), F.col("following.changed_at")).otherwise(F.col("truncated_at"))
    return spans.select("id", F.col("version").cast("int").alias("version"), *IMAGE, F.col("changed_at").alias("valid_from"), ended.alias("valid_to"))


def changes_with_previous(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every insert, update and delete beside the order as it stood just before."""
    rows, _ = _replayed(snapshot, changes)
    beside = with_neighbours(rows, "id", ORDER, ["era", "op", *IMAGE]).where("logged")
    existed = F.coalesce((F.col("previous.era") == F.col("era")) & (F.col("previous.op") != "D"), F.lit(False))
    old = [F.when(F.col("existed"), F.col(f"previous.{c}")).alias(f"old_{c}") for c in IMAGE]
    return beside.withColumn("existed", existed).select("seq", "op", "id", "changed_at", "existed", *old)
