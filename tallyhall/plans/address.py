"""Address resolution jobs and the reports around them.

The nightly batch resolves raw address-book and delivery addresses to a road
address, building code and postcode.  A row is done once its key is in the
results table, so the results table is also the progress marker: every job
anti-joins its backlog against it and only ever appends.
"""

from __future__ import annotations

import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyhall.functions.address import address_key, empty_to_null, expand_province, first_token, is_eligible
from tallyhall.functions.lookup import parse_body
from tallyhall.operators import address as ops
from tallyhall.operators.tables import count_rows, take_batch
from tallyhall.plans import load, open_store
from tallyhall.sources.store import SnapshotStore

log = logging.getLogger(__name__)

BOOK_RESULT = ["address_id", "address", "road_address", "building_code", "zip_code"]
DELIVERY_RESULT = ["customer_id", "seq", "address", "road_address", "building_code", "zip_code"]
PAGE_SIZE = 1000
STATUSES = ("matched", "unmatched", "error")


def _stamped(df: DataFrame, run_at=None) -> DataFrame:
    when = F.lit(run_at).cast("timestamp_ntz") if run_at is not None else F.localtimestamp()
    return df.withColumn("resolved_at", when)


def _storable(classified: DataFrame, run_at=None) -> DataFrame:
    """The rows to store: all but errors, with empty texts of an answer as null, so that a purge finds every miss."""
    rows = classified.where(F.col("status") != "error").withColumns({c: empty_to_null(c) for c in ops.RESULT_FIELDS})
    return _stamped(rows, run_at)


# =============================================================== per-row views
def street_address_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each address-book row's raw text is a road-name address."""
    (book,) = load(spark, tables_dir, "address_book")
    return ops.eligibility(book)


def normalize_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search key of every non-null address-book address."""
    (book,) = load(spark, tables_dir, "address_book")
    return ops.normalized_keys(book)


def expand_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First token of each address and its expanded province."""
    (book,) = load(spark, tables_dir, "address_book")
    return ops.province_tokens(book)


def gazetteer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match key of every registry entry."""
    (gaz,) = load(spark, tables_dir, "gazetteer")
    return ops.gazetteer_keys(gaz)


def gazetteer_first_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry entry the search would list first for each key."""
    (gaz,) = load(spark, tables_dir, "gazetteer")
    return ops.first_candidates(gaz)


def ambiguous_gazetteer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys shared by several registry entries."""
    (gaz,) = load(spark, tables_dir, "gazetteer")
    return ops.ambiguous_keys(gaz)


def match_addresses_to_gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active eligible address-book row matched to the registry, ignoring results."""
    book, gaz = load(spark, tables_dir, "address_book", "gazetteer")
    rows = ops.active_book_rows(book).select("address_id", "address")
    return ops.resolve_rows(rows, gaz).select(
        "address_id", "key", "building_code", "road_address", "zip_code", "matched")


def address_match_rate_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched share of active eligible address-book rows per expanded province."""
    book, gaz = load(spark, tables_dir, "address_book", "gazetteer")
    rows = ops.active_book_rows(book).select(
        "address_id", "address", expand_province(first_token("address")).alias("province"))
    matched = ops.resolve_rows(rows, gaz)
    return (matched.groupBy("province")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("matched").alias("matched"))
            .withColumn("rate", F.col("matched").cast("double") / F.col("rows")))


# =============================================================== backlog views
def pending_address_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address-book rows still waiting for resolution."""
    book, done = load(spark, tables_dir, "address_book", "address_resolved")
    return ops.pending_book_rows(book, done)


def address_backlog_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of address-book rows still waiting for resolution."""
    return count_rows(pending_address_rows(spark, tables_dir), "pending")


def delivery_backlog_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending home-delivery rows for each address column."""
    delivery, done = load(spark, tables_dir, "delivery", "delivery_resolved")
    return ops.delivery_backlog(delivery, done)


def next_address_page(spark: SparkSession, tables_dir: str, size: int = PAGE_SIZE) -> DataFrame:
    """The next page of pending address-book rows, lowest ids first."""
    return take_batch(pending_address_rows(spark, tables_dir), ["address_id"], size)


def address_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct search keywords the pending address-book rows need."""
    return ops.lookup_requests(pending_address_rows(spark, tables_dir))


def approx_distinct_lookup_keys(spark: SparkSession, tables_dir: str,
                                lg_k: int = 14) -> DataFrame:
    """Estimated distinct search keys of the address book, deliveries and both.

    One HyperLogLog sketch per source is built in a single pass over each
    table (partial sketches merge map-side, and only sketches of a few KB
    reach the final task); the 'all' row unions the two sketches, so it
    estimates the union of keys, not the sum of two estimates.  ``lg_k`` 14
    gives a relative standard error under 1%.
    """
    book, delivery = load(spark, tables_dir, "address_book", "delivery")
    book_keys = (book.where((F.col("active") == "Y") & is_eligible("address"))
                 .select(F.lit("book").alias("source"), address_key("address").alias("k")))
    home = ops.home_delivery_rows(delivery)
    texts = home.select(F.explode(F.array("address", "street_address")).alias("t"))
    delivery_keys = (texts.where(is_eligible("t"))
                     .select(F.lit("delivery").alias("source"), address_key("t").alias("k")))
    keys = book_keys.unionByName(delivery_keys)
    sketches = keys.agg(*[
        F.hll_sketch_agg(F.when(F.col("source") == s, F.col("k")), lg_k).alias(s)
        for s in ("book", "delivery")])
    rows = F.array(*[F.struct(F.lit(s).alias("source"), F.col(s).alias("sketch"))
                     for s in ("book", "delivery")],
                   F.struct(F.lit("all").alias("source"),
                            F.hll_union("book", "delivery").alias("sketch")))
    return sketches.select(F.inline(rows)).select(
        "source", F.hll_sketch_estimate("sketch").alias("distinct_keys"))


# =============================================================== stored answers
def parse_lookup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed candidate of every stored answer, with its status."""
    (resp,) = load(spark, tables_dir, "lookup_response")
    return ops.candidate_rows(resp)


def lookup_response_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored answers and distinct keywords per outcome."""
    (resp,) = load(spark, tables_dir, "lookup_response")
    parsed = ops.parsed_responses(resp)
    return (parsed.groupBy(F.col("parsed.status").alias("status"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_distinct("keyword").alias("keywords")))


def check_answers_against_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare stored answers with the registry, keyword by keyword, before jobs switch from one to the other."""
    responses, gaz = load(spark, tables_dir, "lookup_response", "gazetteer")
    return ops.compare_answers(responses, gaz)


# =============================================================== results checks
def duplicate_resolved_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys written more than once to either results table."""
    book_done, deliv_done = load(spark, tables_dir, "address_resolved", "delivery_resolved")

    def dupes(df: DataFrame, keys: list[str]) -> DataFrame:
        full = F.struct(*[F.col(c) for c in df.columns])
        return (df.groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(full).alias("n_distinct"))
                .where(F.col("n_rows") >= 2))

    null_long = F.lit(None).cast("bigint")
    book = dupes(book_done, ["address_id"]).select(
        F.lit("book").alias("source"), "address_id", null_long.alias("customer_id"),
        null_long.alias("seq"), "n_rows", "n_distinct")
    deliv = dupes(deliv_done, ["customer_id", "seq"]).select(
        F.lit("delivery").alias("source"), null_long.alias("address_id"), "customer_id", "seq",
        "n_rows", "n_distinct")
    return book.unionByName(deliv)


def resolved_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows whose source row no longer exists."""
    book, book_done, delivery, deliv_done = load(
        spark, tables_dir, "address_book", "address_resolved", "delivery", "delivery_resolved")
    null_long = F.lit(None).cast("bigint")
    b = (book_done.join(book.select("address_id").distinct(), "address_id", "left_anti")
         .select(F.lit("book").alias("source"), "address_id", null_long.alias("customer_id"),
                 null_long.alias("seq"), "address"))
    d = (deliv_done.join(delivery.select("customer_id", "seq").distinct(), ["customer_id", "seq"], "left_anti")
         .select(F.lit("delivery").alias("source"), null_long.alias("address_id"),
                 "customer_id", "seq", "address"))
    return b.unionByName(d)


def stale_resolved_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows whose stored text differs from the current address-book text."""
    book, done = load(spark, tables_dir, "address_book", "address_resolved")
    current = book.select("address_id", F.col("address").alias("current_address"))
    joined = done.join(current, "address_id")
    return (joined.where(~F.col("address").eqNullSafe(F.col("current_address")))
            .select("address_id", F.col("address").alias("resolved_address"), "current_address"))


# =============================================================== jobs against the registry
def _staged_backlog(store: SnapshotStore, name: str, pending: DataFrame) -> tuple[DataFrame, int]:
    """Write the backlog once, counting it during the write, and read it back.

    The count is taken before anything is resolved, and the resolve step
    reads the written backlog instead of repeating the anti join over the
    whole source and results tables.
    """
    obs = Observation(f"{name}-backlog")
    folder = f"{store.root}/_work/{name}-backlog-{uuid.uuid4().hex[:8]}"
    pending.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(folder)
    return store.spark.read.parquet(folder), int(obs.get["rows"])


def resolve_book_job(store: SnapshotStore, book: DataFrame, gazetteer: DataFrame | None,
                     run_at=None, job: str = "resolve_address_book",
                     first: DataFrame | None = None) -> tuple[str, dict]:
    """Resolve every pending address-book row and append the results.

    Counts the backlog first, then appends one row per pending row (misses
    with null results) to ``address_resolved`` in ``store``; matched and
    missed counts are observed during the write and kept with the commit.
    ``first`` may pass registry entries built once by ``operators.address.registry_entries``.
    Returns (written folder, metrics).
    """
    pending, backlog = _staged_backlog(
        store, "book", ops.pending_book_rows(book, store.read("address_resolved")))
    log.info("%s: %d pending address-book rows", job, backlog)
    resolved = _stamped(ops.resolve_rows(pending, gazetteer, first=first), run_at)
    folder, metrics = store.append(
        "address_resolved", resolved, job=job,
        observe={"matched": F.count_if("matched"), "missed": F.count_if(~F.col("matched"))},
        metrics={"pending": backlog})
    log.info("%s: %s", job, metrics)
    return folder, metrics


def resolve_delivery_job(store: SnapshotStore, delivery: DataFrame, gazetteer: DataFrame | None,
                         column: str | None, run_at=None, job: str = "resolve_delivery",
                         first: DataFrame | None = None) -> tuple[str, dict]:
    """Resolve pending home-delivery keys by ``column`` (None: general, else street).

    With ``column=None`` the general address is used when eligible and the
    street address otherwise, in one pass.
    """
    done = store.read("delivery_resolved")
    pending = (ops.pending_delivery_fallback(delivery, done) if column is None
               else ops.pending_delivery_rows(delivery, done, column))
    pending, backlog = _staged_backlog(store, "delivery", pending)
    log.info("%s: %d pending delivery keys", job, backlog)
    resolved = _stamped(ops.resolve_rows(pending, gazetteer, first=first), run_at)
    return store.append(
        "delivery_resolved", resolved, job=job,
        observe={"matched": F.count_if("matched"), "missed": F.count_if(~F.col("matched"))},
        metrics={"pending": backlog})


def resolve_address_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve pending address-book rows and return the rows appended."""
    store = open_store(spark, "resolve_address_book", tables_dir, ["address_resolved"])
    book, gaz = load(spark, tables_dir, "address_book", "gazetteer")
    folder, _ = resolve_book_job(store, book, gaz)
    return store.read_folder("address_resolved", folder).select(*BOOK_RESULT)


def _delivery_run(spark: SparkSession, tables_dir: str, column: str | None, job: str) -> DataFrame:
    store = open_store(spark, job, tables_dir, ["delivery_resolved"])
    delivery, gaz = load(spark, tables_dir, "delivery", "gazetteer")
    folder, _ = resolve_delivery_job(store, delivery, gaz, column, job=job)
    return store.read_folder("delivery_resolved", folder).select(*DELIVERY_RESULT)


def resolve_delivery_general(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve pending home deliveries by their general address column."""
    return _delivery_run(spark, tables_dir, "address", "resolve_delivery_general")


def resolve_delivery_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve pending home deliveries by their street address column."""
    return _delivery_run(spark, tables_dir, "street_address", "resolve_delivery_street")


def resolve_delivery_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve pending home deliveries in one pass, general address first."""
    return _delivery_run(spark, tables_dir, None, "resolve_delivery_fallback")


def nightly_address_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly address batch: book, then deliveries by general, then by street.

    Returns the union of what the successful jobs appended.  Each job starts even if
    an earlier one failed; see :func:`run_nightly_jobs`.
    """
    store = open_store(spark, "nightly_address_jobs", tables_dir,
                       ["address_resolved", "delivery_resolved"])
    return run_nightly_jobs(store, lambda table: load(spark, tables_dir, table)[0])


def run_nightly_jobs(store: SnapshotStore, table: Callable[[str], DataFrame]) -> DataFrame:
    """Run the three nightly jobs in order, each with the tables it needs.

    ``table`` loads a source table by name.  A job that fails, for want of a table too,
    does not stop the next.  Its error is recorded in the store's history, as ``failed``
    in the metrics of the job ``nightly:<name>``.  Raises only if every job failed.  The street
    pass runs against the delivery results as they stand after the general pass.
    """
    first: list[DataFrame] = []

    def registry() -> DataFrame:
        if not first:
            first.append(ops.registry_entries(table("gazetteer")))
        return first[0]

    def book() -> tuple[str, dict]:
        return resolve_book_job(store, table("address_book"), None, job="nightly:book", first=registry())

    def delivery(name: str, column: str) -> tuple[str, dict]:
        return resolve_delivery_job(store, table("delivery"), None, column, job=f"nightly:{name}", first=registry())

    null_long = F.lit(None).cast("bigint")
    parts, failures = [], []
    for name, run in (("book", book), ("general", lambda: delivery("general", "address")),
                      ("street", lambda: delivery("street", "street_address"))):
        try:
            folder, _ = run()
        except Exception as exc:  # one failed job must not stop the next
            log.exception("nightly address job %s failed", name)
            failures.append((name, repr(exc)))
            store.record(f"nightly:{name}", {"failed": repr(exc)})
            continue
        if name == "book":
            parts.append(store.read_folder("address_resolved", folder).select(
                F.lit(name).alias("job"), "address_id", null_long.alias("customer_id"),
                null_long.alias("seq"), *BOOK_RESULT[1:]))
        else:
            parts.append(store.read_folder("delivery_resolved", folder).select(
                F.lit(name).alias("job"), null_long.alias("address_id"), *DELIVERY_RESULT))
    if not parts:
        raise RuntimeError(f"every nightly address job failed: {failures}")
    return reduce(DataFrame.unionByName, parts)


def rebuild_address_resolution(spark: SparkSession, tables_dir: str, run_at=None) -> DataFrame:
    """Re-resolve every active eligible row from scratch and replace the results."""
    store = open_store(spark, "rebuild_address_resolution", tables_dir, ["address_resolved"])
    book, gaz = load(spark, tables_dir, "address_book", "gazetteer")
    rows = ops.active_book_rows(book).select("address_id", "address")
    resolved = _stamped(ops.resolve_rows(rows, gaz), run_at)
    result = store.replace(
        {"address_resolved": resolved}, job="rebuild_address_resolution",
        observe={"address_resolved": {"matched": F.count_if("matched"),
                                      "missed": F.count_if(~F.col("matched"))}})
    return store.read_folder("address_resolved", result["folders"]["address_resolved"]) \
        .select(*BOOK_RESULT)


# =============================================================== repair and dispatch
def repair_resolved_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the address results with one valid match per address, so that the next run resolves the others."""
    store = open_store(spark, "repair_resolved_addresses", tables_dir, ["address_resolved"])
    (book,) = load(spark, tables_dir, "address_book")
    before = store.folders("address_resolved")
    store.replace({"address_resolved": ops.valid_results(store.read("address_resolved"), book)},
                  job="repair_resolved_addresses", based_on={"address_resolved": before})
    return store.read("address_resolved")


def customer_delivery_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest home-delivery address with its resolved road address, for dispatch."""
    delivery, done = load(spark, tables_dir, "delivery", "delivery_resolved")
    return ops.latest_deliveries(delivery, done)


# =============================================================== purge and retry
def purge_misses_job(store: SnapshotStore, table: str, job: str, empty: bool = False) -> int:
    """Publish a results table without its misses, so that the next run tries them again; returns their number.

    A miss has no road address.  With ``empty`` so has a row with an empty one, as earlier runs stored it.
    """
    road = empty_to_null("road_address") if empty else F.col("road_address")
    return store.keep_rows(table, road.isNotNull(), job)


def purge_unresolved_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the address results without earlier misses."""
    store = open_store(spark, "purge_unresolved_addresses", tables_dir, ["address_resolved"])
    purge_misses_job(store, "address_resolved", "purge_unresolved_addresses")
    return store.read("address_resolved")


def purge_unresolved_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the delivery results without earlier misses."""
    store = open_store(spark, "purge_unresolved_deliveries", tables_dir, ["delivery_resolved"])
    purge_misses_job(store, "delivery_resolved", "purge_unresolved_deliveries")
    return store.read("delivery_resolved")


def retry_unresolved_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop earlier misses, resolve those rows again, return the whole results table."""
    store = open_store(spark, "retry_unresolved_addresses", tables_dir, ["address_resolved"])
    purge_misses_job(store, "address_resolved", "retry:purge")
    book, gaz = load(spark, tables_dir, "address_book", "gazetteer")
    resolve_book_job(store, book, gaz, job="retry:resolve")
    return store.read("address_resolved").select(*BOOK_RESULT)


def retry_empty_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop earlier misses, resolve those rows again from stored answers, return the whole results table.

    Empty answers are stored as misses, so the next run tries them again too.
    """
    store = open_store(spark, "retry_empty_answers", tables_dir, ["address_resolved"])
    purge_misses_job(store, "address_resolved", "retry_answers:purge", empty=True)
    book, responses = load(spark, tables_dir, "address_book", "lookup_response")
    classify_book_job(store, book, responses, job="retry_answers:resolve")
    return store.read("address_resolved").select(*BOOK_RESULT)


def recover_missed_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry entries for active addresses that the normal match misses, with how many fit each address."""
    book, gaz = load(spark, tables_dir, "address_book", "gazetteer")
    return ops.recover_addresses(ops.unmatched_rows(book, gaz), gaz)


# =============================================================== jobs against stored answers
def classify_book_job(store: SnapshotStore, book: DataFrame, responses: DataFrame,
                      run_at=None, job: str = "resolve_book_from_responses") -> DataFrame:
    """Classify pending address-book rows with stored answers; append all but errors.

    Returns every pending row with its status, read back from a checkpointed
    copy so that the rows returned are the rows that were written.
    """
    pending = ops.pending_book_rows(book, store.read("address_resolved"))
    classified = ops.resolve_with_responses(pending, responses)
    staged, counts = _checkpointed(store, "book_outcomes", classified, count_status=True)
    folder, metrics = store.append(
        "address_resolved", _storable(staged, run_at), job=job,
        metrics=counts)
    log.info("%s: %s", job, metrics)
    return staged


def _checkpointed(store: SnapshotStore, name: str, df: DataFrame,
                  count_status: bool = False) -> DataFrame | tuple[DataFrame, dict]:
    """Write ``df`` once under the store and read it back (cuts lineage).

    With ``count_status`` the rows per status are observed during the write
    and returned as well, without a second pass.
    """
    folder = f"{store.root}/_work/{name}-{uuid.uuid4().hex[:8]}"
    obs = None
    if count_status:
        obs = Observation(f"{name}-status")
        df = df.observe(obs, *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    df.write.mode("errorifexists").parquet(folder)
    back = store.spark.read.parquet(folder)
    if obs is None:
        return back
    return back, {k: int(v) for k, v in obs.get.items()}


def resolve_book_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending address-book rows classified as matched, unmatched or error."""
    store = open_store(spark, "resolve_book_from_responses", tables_dir, ["address_resolved"])
    book, resp = load(spark, tables_dir, "address_book", "lookup_response")
    return classify_book_job(store, book, resp).select(*BOOK_RESULT, "status")


def resolve_delivery_from_responses(spark: SparkSession, tables_dir: str,
                                    run_at=None) -> DataFrame:
    """Two passes over home deliveries with stored answers: general, then street.

    Matched and unmatched rows of the first pass are written and block the
    second; first-pass errors stay pending and may resolve by street address.
    """
    store = open_store(spark, "resolve_delivery_from_responses", tables_dir,
                       ["delivery_resolved"])
    delivery, resp = load(spark, tables_dir, "delivery", "lookup_response")
    answers = ops.stored_answers(resp)
    passes = []
    for number, column in ((1, "address"), (2, "street_address")):
        pending = ops.pending_delivery_rows(delivery, store.read("delivery_resolved"), column)
        classified = ops.resolve_with_responses(pending, None, answers=answers).withColumn("pass", F.lit(number))
        staged, counts = _checkpointed(store, f"delivery_pass{number}", classified,
                                       count_status=True)
        store.append("delivery_resolved",
                     _storable(staged, run_at),
                     job=f"delivery_from_responses:pass{number}", metrics=counts)
        passes.append(staged)
    first, second = passes
    cols = [*DELIVERY_RESULT, "status", "pass"]
    # First-pass errors are reported only where the second pass did not take the key up.
    first_errors = first.where(F.col("status") == "error").join(
        second.select("customer_id", "seq"), ["customer_id", "seq"], "left_anti")
    return (first.where(F.col("status") != "error").select(*cols)
            .unionByName(first_errors.select(*cols))
            .unionByName(second.select(*cols)))


def page_ranges(total: int, size: int, errors: Sequence[int], after: Mapping[int, int]) -> list[tuple[int, int, int]]:
    """(page, start, end) of every page that takes new rows, out of ``total`` rows numbered in the order of their ids.

    ``errors`` are the numbers of the first ``size`` error rows, which take up slots of every page after their own.
    ``after`` maps a page's end to the start of the next where the rows between repeat the page's last id.
    """
    ranges, start = [], 0
    for page in range(1, total // size + 2):
        end = min(total, start + size - bisect_left(errors, start))
        if end <= start:
            break
        ranges.append((page, start, end))
        start = after.get(end, end)
    return ranges


def _numbered_by_id(store: SnapshotStore, rows: DataFrame) -> DataFrame:
    """The rows, written, with their ``number`` from 0 in the order of ``address_id``."""
    # The upper bits of this id are the partition, the lower 33 count its rows.
    placed = _checkpointed(store, "page_outcomes", rows.repartitionByRange("address_id").sortWithinPartitions("address_id")
                           .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return (placed.withColumn("part", part).join(F.broadcast(parts), "part")
            .withColumn("number", F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("part", "place", "first"))


def paged_address_resolution(spark: SparkSession, tables_dir: str, size: int = PAGE_SIZE,
                             run_at=None) -> DataFrame:
    """Resolve the address book in pages of ``size`` against stored answers.

    N pending rows give N // size + 1 pages.  Each page takes the ``size``
    lowest pending ids (pending as it stands after the previous page),
    appends its matched and unmatched rows and leaves error rows pending, so
    they come back in later pages and take up slots.

    The answers do not change during the run, so every initially pending row
    is classified once and numbered by id.  The rows still pending before a
    page are then exactly the errors among the rows taken so far plus every row
    after them.  Where each page starts and ends thus follows from the first ``size`` errors,
    and all pages are written at once, a folder each.  They are appended one
    after the other, so a run that stops leaves whole pages.
    Returns every appended row with the page that wrote it.
    """
    store = open_store(spark, "paged_address_resolution", tables_dir, ["address_resolved"])
    book, resp = load(spark, tables_dir, "address_book", "lookup_response")
    pending, total = _staged_backlog(
        store, "paged", ops.pending_book_rows(book, store.read("address_resolved")))
    # Classified once and written; the range sort then samples the written
    # rows instead of running the classification a second time.
    classified = _checkpointed(store, "page_classified",
                               ops.resolve_with_responses(pending, resp))
    ordered = _numbered_by_id(store, classified)
    known = ordered.where(F.col("address_id").isNotNull())
    errors = sorted(r.number for r in take_batch(known.where(F.col("status") == "error"), ["number"], size).select("number").collect())
    # An id is no longer pending once a page took it, so rows that repeat the last id of a page are passed over.
    repeats = _checkpointed(store, "page_repeats", known.groupBy("address_id").agg(
        F.min("number").alias("first"), F.max("number").alias("last")).where("last > first").select(
        F.explode(F.sequence(F.col("first") + 1, F.col("last"))).alias("end"), (F.col("last") + 1).alias("next")))
    after: dict[int, int] = {}
    ranges = page_ranges(total, size, errors, after)
    while not repeats.isEmpty():
        ends = spark.createDataFrame([(end,) for _, _, end in ranges if end not in after], "end long")
        found = {r.end: r.next for r in repeats.join(F.broadcast(ends), "end").collect()}
        if not found:
            break
        after |= found
        ranges = page_ranges(total, size, errors, after)
    # A page has at most ``size`` new rows, so it meets two blocks of that many numbers at most.
    block = lambda number: F.floor(number / size)
    takes = spark.createDataFrame(ranges, "page int, start long, end long").withColumn(
        "block", F.explode(F.sequence(block(F.col("start")), block(F.col("end") - 1))))
    taken = (ordered.withColumn("block", block(F.col("number"))).join(F.broadcast(takes), "block")
             .where((F.col("number") >= F.col("start")) & (F.col("number") < F.col("end"))))
    folder, folders = store.write_parts("address_resolved", _storable(taken, run_at), "page")
    schema = store.schema("address_resolved")
    pages = total // size + 1
    for page in range(1, pages + 1):
        job, metrics = f"paged:page{page}", {"page": page, "pages": pages, "pending": total}
        if str(page) in folders:
            store.append_folder("address_resolved", folders[str(page)], schema, job, metrics)
        else:
            store.record(job, metrics)
    appended = spark.read.schema(StructType([*schema, StructField("page", IntegerType())])).parquet(folder)
    return (appended.select("address_id", "page").join(ordered, "address_id")
            .select(*BOOK_RESULT, "status", "page"))


def address_resolution_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a resolution run of the address book would end: matched, missed, pending.

    Computed from the same plan the job runs, without writing; all three rows
    are present even when a count is 0.
    """
    book, done, gaz = load(spark, tables_dir, "address_book", "address_resolved", "gazetteer")
    resolved = ops.resolve_rows(ops.pending_book_rows(book, done), gaz)
    counts = resolved.agg(F.count_if("matched").alias("matched"),
                          F.count_if(~F.col("matched")).alias("missed"),
                          F.count(F.lit(1)).alias("pending"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("outcome"), F.col(k).cast("bigint").alias("rows"))
        for k in ("matched", "missed", "pending")])))


# =============================================================== monitoring
def delivery_match_rate_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched share of pending home-delivery keys per expanded province.

    Keys and texts as the one-pass delivery job chooses them (general address
    when eligible, else the street address); the province is the expanded
    first token of the chosen text.
    """
    delivery, done, gaz = load(spark, tables_dir, "delivery", "delivery_resolved", "gazetteer")
    rows = ops.pending_delivery_fallback(delivery, done).withColumn(
        "province", expand_province(first_token("address")))
    matched = ops.resolve_rows(rows, gaz)
    return (matched.groupBy("province")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("matched").alias("matched"))
            .withColumn("rate", F.col("matched").cast("double") / F.col("rows")))


def lookup_answer_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the stored answers cover of the pending address-book keys.

    One row per state of a pending key's latest stored answer: 'ok', 'empty',
    'error', or 'missing' when no answer is stored (the keys a fetcher must
    still send).  keys counts distinct keys, rows the pending rows behind them.
    """
    book, done, resp = load(spark, tables_dir, "address_book", "address_resolved",
                            "lookup_response")
    keyed = ops.pending_book_rows(book, done).select(address_key("address").alias("keyword"))
    per_key = keyed.groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
    latest = ops.latest_responses(resp).select(
        "keyword", F.col("body"), F.lit(True).alias("answered"))
    joined = per_key.join(latest, "keyword", "left")
    state = F.when(F.col("answered").isNull(), F.lit("missing")).otherwise(
        parse_body("body")["status"])
    return (joined.groupBy(state.alias("state"))
            .agg(F.count(F.lit(1)).alias("keys"), F.sum("n").cast("bigint").alias("rows")))


def backlog_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending address-book rows per month in which the address was created."""
    book, done = load(spark, tables_dir, "address_book", "address_resolved")
    pending = ops.pending_rows_with_created(book, done)
    return (pending.groupBy(F.date_format("created_at", "yyyy-MM").alias("created_month"))
            .agg(F.count(F.lit(1)).alias("pending")))
