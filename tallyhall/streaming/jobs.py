"""Streaming address resolution, usage sums and purchase ledger.

All streams use ``foreachBatch``: a micro-batch is an ordinary
DataFrame, so the batch operators apply unchanged, and the write goes through
the snapshot store.  ``trigger(availableNow=True)`` processes everything that
has arrived and stops, which suits a scheduled run; without it the stream keeps
running and picks up new files as they land.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhall.functions.dates import window_bounds
from tallyhall.operators import address as addr
from tallyhall.operators import benefits as ben
from tallyhall.operators import ledger as led
from tallyhall.operators.tables import done_among
from tallyhall.sources.store import SnapshotStore
from tallyhall.sources.tables import written

log = logging.getLogger(__name__)


def _start(stream: DataFrame, handler, checkpoint: str, name: str,
           available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler).queryName(name)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _fresh(store: SnapshotStore, table: str, stream: str, batch_id: int) -> bool:
    """False when this micro-batch was already committed (a replay after restart)."""
    done = store.progress(table, stream)
    if batch_id <= done:
        log.info("%s: batch %d already committed, skipping", stream, batch_id)
        return False
    return True


def _stamp(df: DataFrame) -> DataFrame:
    return df.withColumn("resolved_at", F.localtimestamp())


def resolve_address_stream(store: SnapshotStore, book_stream: DataFrame, gazetteer: DataFrame,
                           checkpoint: str, name: str = "address_book_stream",
                           available_now: bool = True) -> StreamingQuery:
    """Resolve address-book rows as they arrive; ``address_resolved`` is the progress marker.

    Every batch anti-joins against the results table as committed so far, so
    an id is appended at most once even if it arrives again.
    """
    first = addr.registry_entries(gazetteer)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _fresh(store, "address_resolved", name, batch_id):
            return
        arrived = written(batch.select("address_id", "active", "address"), "arrived")
        done = done_among(store.read("address_resolved"), arrived, addr.BOOK_KEY)
        # An id that arrives twice in one batch is resolved once.
        pending = addr.pending_book_rows(arrived, done).dropDuplicates(addr.BOOK_KEY)
        store.append("address_resolved", _stamp(addr.resolve_rows(pending, None, first=first)),
                     job=f"{name}:{batch_id}", progress=(name, batch_id))

    return _start(book_stream, handle, checkpoint, name, available_now)


def resolve_delivery_stream(store: SnapshotStore, delivery_stream: DataFrame,
                            gazetteer: DataFrame, checkpoint: str,
                            name: str = "delivery_stream",
                            available_now: bool = True) -> StreamingQuery:
    """Resolve home-delivery rows as they arrive, general address first.

    Repeated rows of one key, in one batch or across batches, give one result.
    """
    first = addr.registry_entries(gazetteer)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _fresh(store, "delivery_resolved", name, batch_id):
            return
        arrived = written(batch.select(*addr.DELIVERY_KEY, "address_type", "address", "street_address"), "arrived")
        done = done_among(store.read("delivery_resolved"), arrived, addr.DELIVERY_KEY)
        pending = addr.pending_delivery_fallback(arrived, done)
        store.append("delivery_resolved", _stamp(addr.resolve_rows(pending, None, first=first)),
                     job=f"{name}:{batch_id}", progress=(name, batch_id))

    return _start(delivery_stream, handle, checkpoint, name, available_now)


def _window_split(store: SnapshotStore, table: str, label: str) -> tuple[list[str], DataFrame]:
    """(folders of months before ``label``, current rows from ``label`` on).

    The stream keeps the table as untouched older folders plus one folder
    for the recompute window, tagged in the table's entry.  If the tag is
    missing or names another window (the first batch, or a new run date), the
    current version is split once: older months are written to their own
    folder and never rewritten again.
    """
    entry = store.entry(table)
    tag = entry.get("window") or {}
    # The split holds only while the table is exactly what the stream left:
    # any other write (an append, a compaction) forces a new split.
    if (tag.get("label") == label
            and entry["paths"] == list(tag.get("older", [])) + [tag.get("path")]):
        return list(tag["older"]), store.read_folder(table, tag["path"])
    current = store.read(table)
    in_window = F.col("use_month") >= F.lit(label)
    older, _ = store.write_version(table, current.where(~F.coalesce(in_window, F.lit(False))))
    return [older], current.where(in_window)


def monthly_usage_stream(store: SnapshotStore, usage_stream: DataFrame, as_of,
                         checkpoint: str, name: str = "usage_stream",
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``usage_monthly`` current from a stream of usage postings.

    A stateful streaming aggregation keeps the running sum per (employee,
    month, channel) in Spark's checkpointed state store, so postings that
    arrive months late still land in their month.  No watermark is set: the
    window's lower bound already limits the state to the recent months.  In
    update mode each batch emits the new totals of the keys it touched, and
    the handler upserts them, so a replayed batch rewrites the same totals.

    Every emitted key lies in the window (its month is the start label or
    later), so a batch rewrites only the window's folder; months before it
    stay in folders written once, and a batch costs the size of the recent
    months, not of the whole history.
    """
    start, label = window_bounds(as_of)
    sums = ben.monthly_usage(usage_stream, start)
    key = ben.STAGING_KEY
    table = "usage_monthly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _fresh(store, table, name, batch_id):
            return
        current = store.folders(table)
        older, window = _window_split(store, table, label)
        # Null-safe, since employee and channel may be null in the postings.
        cond = None
        for k in key:
            term = window[k].eqNullSafe(batch[k])
            cond = term if cond is None else cond & term
        batch.persist()  # read twice below
        try:
            kept = window.join(batch.select(*key), cond, "left_anti")
            folder, _ = store.write_version(table, kept.unionByName(batch.select(*key, "amount")))
        finally:
            batch.unpersist()
        store.publish({table: older + [folder]}, job=f"{name}:{batch_id}",
                      progress=(name, batch_id),
                      tags={table: {"window": {"label": label, "path": folder,
                                               "older": older},
                                    "based_on": current}})

    stream = sums.writeStream.outputMode("update")
    writer = (stream.foreachBatch(handle).queryName(name)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def limit_alert_stream(store: SnapshotStore, usage_stream: DataFrame, channel_map: DataFrame, brand_group: DataFrame,
                       employee: DataFrame, discount_group: DataFrame, discount_plan: DataFrame,
                       checkpoint: str, name: str = "limit_stream", available_now: bool = True) -> StreamingQuery:
    """Tell when an employee's monthly usage in a discount group first goes over the plan's limit.

    Each batch appends what it added to every employee, group and month to ``limit_progress``, and in the
    same rows the alerts (see :func:`limit_alerts`).  Sums and alerts are thus committed together, and a restart neither
    loses nor repeats one.  Postings must arrive in ``reg_at`` order, those of one moment in one batch.
    An alert stays when later postings bring the sum down again.
    """
    limits = (ben.group_limits(discount_group, discount_plan).where(F.col("monthly_limit").isNotNull())
              .groupBy("group_id").agg(F.min("monthly_limit").alias("monthly_limit")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _fresh(store, "limit_progress", name, batch_id):
            return
        postings = written(ben.group_postings(batch, channel_map, brand_group, employee, discount_group), "postings")
        store.append("limit_progress", ben.limit_crossings(postings, store.read("limit_progress"), limits),
                     job=f"{name}:{batch_id}", progress=(name, batch_id))

    return _start(usage_stream, handle, checkpoint, name, available_now)


def limit_alerts(store: SnapshotStore) -> DataFrame:
    """All alerts so far: when the limit was passed, and the sum at that moment."""
    return store.read("limit_progress").where(F.col("over_at").isNotNull()).drop("added")


def purchase_ledger_stream(store: SnapshotStore, order_stream: DataFrame,
                           channel_map: DataFrame, discount_group: DataFrame,
                           brand_group: DataFrame, employee: DataFrame, checkpoint: str,
                           name: str = "ledger_stream",
                           available_now: bool = True) -> StreamingQuery:
    """Append ledger rows of orders as they arrive.

    An order carries its own lines, discounts and claims, so its ledger rows
    depend on nothing else in the stream; each batch appends its orders' rows.
    Member values are checked once, before the stream starts.
    """
    led.check_unique_members(employee)
    rates = led.rate_table(discount_group, brand_group)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _fresh(store, "purchase_ledger", name, batch_id):
            return
        rows = led.stamp_segments(
            led.build_ledger_rows(batch, channel_map, discount_group, brand_group, rates=rates), employee)
        store.append("purchase_ledger", rows, job=f"{name}:{batch_id}",
                     progress=(name, batch_id))

    return _start(order_stream, handle, checkpoint, name, available_now)
