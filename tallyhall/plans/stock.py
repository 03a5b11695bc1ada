"""Stock corrections: set one column on the rows matching a key."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhall.operators.tables import update_where
from tallyhall.sources.store import SnapshotStore


def set_stock_lot_job(store: SnapshotStore, sku: str, ymd: str, value: str,
                      job: str = "set_stock_lot") -> tuple[str, dict]:
    """Set ``lot`` to ``value`` on stock rows whose sku and ymd equal the given codes.

    Every other row is unchanged.  The updated table is published as one new
    version and the number of rows changed is observed during the write.
    """
    folders = store.folders("stock")
    hit = (F.col("sku") == sku) & (F.col("ymd") == ymd)
    updated = update_where(store.read("stock"), hit, {"lot": value}, flag="changed")
    result = store.replace({"stock": updated}, job=job, based_on={"stock": folders},
                           observe={"stock": {"changed": F.count_if("changed")}})
    return result["folders"]["stock"], result["metrics"]
