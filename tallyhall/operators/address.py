"""Address resolution steps.

The batch resolves a backlog of raw addresses in one set-based plan:

    scan -> eligibility filter -> anti join with the results table
         -> normalised key -> left join to one registry entry per key

instead of one search request and one insert per row.  The registry side is
reduced to one entry per key and written before the join, so the join can never
fan a row out, and Spark can split a popular key over several tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from tallyhall.functions.address import (address_key, empty_to_null, expand_province, first_token,
                                         is_eligible, names_province, registry_key, registry_road, road_and_number)
from tallyhall.functions.lookup import parse_body, resolve_status
from tallyhall.operators.tables import pending_rows
from tallyhall.sources.tables import written

BOOK_KEY = ["address_id"]
DELIVERY_KEY = ["customer_id", "seq"]
HOME_DELIVERY = "0001"
RESULT_FIELDS = ["road_address", "building_code", "zip_code"]


# ---------------------------------------------------------------- eligibility
def eligibility(book: DataFrame) -> DataFrame:
    """address_id and whether its raw text is a road-name address."""
    return book.select("address_id", is_eligible("address").alias("eligible"))


def normalized_keys(book: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """address_id and the search key of every non-null address."""
    return (book.where(F.col("address").isNotNull())
            .select("address_id", address_key("address", names).alias("key")))


def province_tokens(book: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """address_id, the first token and its expanded province."""
    token = first_token("address")
    return (book.where(F.col("address").isNotNull())
            .select("address_id", token.alias("token"),
                    expand_province(token, names).alias("province")))


def filter_street_addresses(df: DataFrame, column: str = "address") -> DataFrame:
    """Rows whose raw ``column`` text is an eligible road-name address."""
    return df.where(is_eligible(column))


# ---------------------------------------------------------------- backlog
def active_book_rows(book: DataFrame) -> DataFrame:
    """Address-book rows in use ('Y' exactly) whose text is eligible."""
    return book.where((F.col("active") == "Y") & is_eligible("address"))


def pending_book_rows(book: DataFrame, resolved: DataFrame) -> DataFrame:
    """Active eligible address-book rows whose id is not in the results yet."""
    return pending_rows(active_book_rows(book).select("address_id", "address"), resolved, BOOK_KEY)


def pending_rows_with_created(book: DataFrame, resolved: DataFrame) -> DataFrame:
    """Pending address-book rows with their creation time (for backlog ageing)."""
    return pending_rows(active_book_rows(book).select("address_id", "address", "created_at"),
                        resolved, BOOK_KEY)


def home_delivery_rows(delivery: DataFrame) -> DataFrame:
    return delivery.where(F.col("address_type") == HOME_DELIVERY)


def pending_delivery_rows(delivery: DataFrame, resolved: DataFrame, column: str) -> DataFrame:
    """Pending home-delivery keys whose ``column`` is eligible, one row per key.

    Repeated history rows are copies, so one row per (customer_id, seq) is
    kept; the text is that column's raw value.
    """
    rows = (home_delivery_rows(delivery).where(is_eligible(column))
            .select(*DELIVERY_KEY, F.col(column).alias("address")))
    # Copies collapse first, with map-side partial aggregation, so a key
    # repeated many times never reaches the anti join as a hot key.
    return pending_rows(rows.dropDuplicates(DELIVERY_KEY), resolved, DELIVERY_KEY)


def pending_delivery_fallback(delivery: DataFrame, resolved: DataFrame) -> DataFrame:
    """Pending home-delivery keys with the general address if eligible, else the street one.

    The choice is made on eligibility alone: a miss on the chosen column does
    not fall through to the other.  Keys with neither column eligible drop.
    """
    text = (F.when(is_eligible("address"), F.col("address"))
            .when(is_eligible("street_address"), F.col("street_address")))
    rows = (home_delivery_rows(delivery)
            .select(*DELIVERY_KEY, text.alias("address"))
            .where(F.col("address").isNotNull()))
    return pending_rows(rows.dropDuplicates(DELIVERY_KEY), resolved, DELIVERY_KEY)


def delivery_backlog(delivery: DataFrame, resolved: DataFrame) -> DataFrame:
    """Pending home-delivery rows per address column (repeated rows each count).

    Rows are first counted per key, with map-side partial aggregation, so a
    key repeated millions of times reaches the anti join as one row.
    """
    per_key = (home_delivery_rows(delivery).groupBy(*DELIVERY_KEY)
               .agg(F.count_if(is_eligible("address")).alias("address"),
                    F.count_if(is_eligible("street_address")).alias("street_address")))
    base = pending_rows(per_key, resolved, DELIVERY_KEY)
    counts = base.agg(
        F.coalesce(F.sum("address"), F.lit(0)).alias("address"),
        F.coalesce(F.sum("street_address"), F.lit(0)).alias("street_address"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("address").alias("column"), F.col("address").alias("pending")),
        F.struct(F.lit("street_address").alias("column"),
                 F.col("street_address").alias("pending")))))


# ---------------------------------------------------------------- registry
def gazetteer_keys(gazetteer: DataFrame) -> DataFrame:
    """building_code and the match key of every registry entry (null if incomplete)."""
    return gazetteer.select(
        "building_code",
        registry_key("province", "road", "main_no", "sub_no").alias("entry_key"))


def _keyed_registry(gazetteer: DataFrame) -> DataFrame:
    return (gazetteer
            .select(registry_key("province", "road", "main_no", "sub_no").alias("entry_key"),
                    "candidate_rank", "building_code", "road_address", "zip_code", "district")
            .where(F.col("entry_key").isNotNull()))


def _first_entry():
    # Lowest listing rank, ties by the lowest building code (unique).
    return F.min(F.struct("candidate_rank", "building_code", "road_address", "zip_code"))


def first_candidates(gazetteer: DataFrame) -> DataFrame:
    """One registry entry per match key: the one the search lists first."""
    return (_keyed_registry(gazetteer).groupBy("entry_key")
            .agg(_first_entry().alias("e"), F.count(F.lit(1)).alias("n_entries"))
            .select("entry_key", "e.building_code", "e.road_address", "e.zip_code",
                    "n_entries"))


def ambiguous_keys(gazetteer: DataFrame) -> DataFrame:
    """Match keys held by several entries, with their districts and the chosen entry."""
    return (_keyed_registry(gazetteer).groupBy("entry_key")
            .agg(F.count(F.lit(1)).alias("n_entries"),
                 F.count_distinct("district").alias("n_districts"),
                 _first_entry()["building_code"].alias("chosen_building_code"))
            .where(F.col("n_entries") >= 2))


def registry_entries(gazetteer: DataFrame) -> DataFrame:
    """One registry entry per match key, written once for all joins of a run."""
    return written(first_candidates(gazetteer), "registry_entries")


def match_gazetteer(rows: DataFrame, first: DataFrame, key: str = "key") -> DataFrame:
    """Left join rows to the first registry entry of their key.

    Every input row gives exactly one output row; misses carry null
    road_address, building_code and zip_code and ``matched`` false.  With
    written entries (:func:`registry_entries`) both sides have a shuffle of
    their own, so that Spark can split a key which very many rows share.
    """
    entries = first.select(F.col("entry_key").alias("__entry_key"), *RESULT_FIELDS,
                           F.lit(True).alias("__hit"))
    joined = rows.join(entries, rows[key] == entries["__entry_key"], "left")
    return (joined.withColumn("matched", F.coalesce(F.col("__hit"), F.lit(False)))
            .drop("__entry_key", "__hit"))


def resolve_rows(rows: DataFrame, gazetteer: DataFrame | None,
                 names: Mapping[str, str] | None = None,
                 first: DataFrame | None = None) -> DataFrame:
    """Resolve rows carrying a raw ``address`` against the registry.

    Adds ``key``, the three result fields and ``matched``; keeps all input
    columns.  ``first`` may pass :func:`registry_entries` made earlier, such
    as once for all micro-batches of a stream.
    """
    keyed = rows.withColumn("key", address_key("address", names))
    return match_gazetteer(keyed, first if first is not None else registry_entries(gazetteer))


# ---------------------------------------------------------------- tolerant match
@F.pandas_udf(StringType())
def compatible_form(text: pd.Series) -> pd.Series:
    """Text in Unicode form NFKC, which Spark has no function for: full-width digits and split Hangul become plain."""
    return text.str.normalize("NFKC")


def unmatched_rows(book: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Active address-book rows with a text that no registry entry matches, ineligible ones included."""
    rows = book.where((F.col("active") == "Y") & F.col("address").isNotNull()).select(
        "address_id", "address", F.when(is_eligible("address"), address_key("address")).alias("entry_key"))
    return rows.join(gazetteer_keys(gazetteer).select("entry_key").distinct(), "entry_key", "left_anti").drop("entry_key")


def recover_addresses(missed: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Registry entries that fit an address in spite of another form of its province or its characters.

    An entry fits if it has the address's road and number, its district, if any, is a word of the address, and the address
    starts with that district or a form of the province.  Each word is looked up as a district together with road and number,
    so an address never meets all entries of a common road name.  ``fits`` counts the entries of an address.
    """
    said = missed.withColumn("text", compatible_form("address")).withColumns({
        "road": road_and_number("text"), "words": F.array_remove(F.split("text", r"(?U)\s+"), "")})
    asked = said.where(F.col("road") != "").select(
        "address_id", "address", "road", F.get("words", F.lit(0)).alias("first"),
        F.explode(F.array_distinct(F.array_append("words", F.lit("")))).alias("district"))
    entries = gazetteer.select(registry_road("road", "main_no", "sub_no").alias("road"), "district", "province",
                               *RESULT_FIELDS)
    fitting = asked.join(entries, ["road", "district"]).where(
        (F.col("first") == F.col("district")) | names_province("first", "province"))
    return fitting.select("address_id", "building_code", "address", "road_address", "zip_code",
                          F.count("*").over(Window.partitionBy("address_id")).alias("fits"))


# ---------------------------------------------------------------- results
def _latest_match(resolved: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the latest row with a road address; ties by the smallest building code, road address, zip code.

    Empty text counts as null.
    """
    filled = resolved.withColumns({c: empty_to_null(c) for c in RESULT_FIELDS}).where(F.col("road_address").isNotNull())
    order = [F.col("resolved_at").desc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in ("building_code", "road_address", "zip_code")]]
    return (filled.withColumn("__n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            .where(F.col("__n") == 1).drop("__n"))


def valid_results(resolved: DataFrame, book: DataFrame) -> DataFrame:
    """One match per address whose text is still the one in the address book."""
    current = book.select("address_id", "address").distinct()
    return _latest_match(resolved.join(current, ["address_id", "address"], "left_semi"), BOOK_KEY).select(
        *resolved.columns)


def latest_deliveries(delivery: DataFrame, resolved: DataFrame) -> DataFrame:
    """Each customer's latest home delivery (ties: highest seq) and what its address resolved to, if it did."""
    latest = (home_delivery_rows(delivery).groupBy("customer_id")
              .agg(F.max(F.struct("registered_at", "seq", "address", "street_address")).alias("d"))
              .select("customer_id", "d.seq", "d.registered_at", "d.address", "d.street_address"))
    matches = _latest_match(resolved, DELIVERY_KEY).select(*DELIVERY_KEY, *RESULT_FIELDS)
    return latest.join(matches, DELIVERY_KEY, "left").select(
        "customer_id", "seq", "registered_at", "address", "street_address", *RESULT_FIELDS)


# ---------------------------------------------------------------- stored answers
def parsed_responses(responses: DataFrame) -> DataFrame:
    """Every stored answer with its decoded envelope."""
    return responses.select("keyword", "fetched_at", parse_body("body").alias("parsed"))


def candidate_rows(responses: DataFrame) -> DataFrame:
    """One row per listed candidate of every answer (one row for non-ok answers)."""
    p = parsed_responses(responses)
    cands = F.when(F.col("parsed.status") == "ok", F.col("parsed.candidates"))
    exploded = p.select("keyword", "fetched_at", F.col("parsed.status").alias("status"),
                        F.col("parsed.total_count").alias("total_count"),
                        F.posexplode_outer(cands).alias("pos", "c"))
    ok = F.col("status") == "ok"
    # An 'ok' answer with an empty list gives no candidate rows.
    exploded = exploded.where(~ok | F.col("c").isNotNull() | F.col("pos").isNotNull())
    return exploded.select(
        "keyword", "fetched_at", "status", "total_count",
        F.when(ok, F.col("pos") + 1).cast("int").alias("position"),
        *[F.when(ok, F.col("c")[f]).alias(f)
          for f in ("siNm", "rn", "buldMnnm", "buldSlno", "bdMgtSn", "roadAddr", "zipNo")])


def latest_responses(responses: DataFrame) -> DataFrame:
    """One answer per keyword: the latest fetched, ties by the smallest body.

    A ``row_number() == 1`` filter, which Spark plans with a partial group
    limit before the shuffle, so a keyword fetched many times sends only its
    best row per task.
    """
    w = Window.partitionBy("keyword").orderBy(F.col("fetched_at").desc(),
                                              F.col("body").asc_nulls_last())
    return (responses.select("keyword", "fetched_at", "body", F.row_number().over(w).alias("rn"))
            .where(F.col("rn") == 1).drop("rn"))


def stored_answers(responses: DataFrame) -> DataFrame:
    """The latest answer of each keyword, decoded and written once."""
    return written(latest_responses(responses).select("keyword", parse_body("body").alias("parsed")), "stored_answers")


def resolve_with_responses(rows: DataFrame, responses: DataFrame | None,
                           names: Mapping[str, str] | None = None,
                           answers: DataFrame | None = None) -> DataFrame:
    """Classify rows carrying a raw ``address`` with the stored answers.

    Adds ``key``, the three result fields and ``status``: 'matched',
    'unmatched' or 'error'.  A key with no stored answer is an error, so the
    row stays pending until an answer is fetched.  ``answers`` may pass
    :func:`stored_answers` made earlier.
    """
    known = answers if answers is not None else stored_answers(responses)
    known = known.select(F.col("keyword").alias("__kw"), F.col("parsed").alias("__parsed"))
    keyed = rows.withColumn("key", address_key("address", names))
    joined = keyed.join(known, keyed["key"] == known["__kw"], "left")
    outcome = resolve_status(F.col("__parsed"), F.col("key"))
    return (joined.withColumn("__o", outcome)
            .select(*keyed.columns, "__o.road_address", "__o.building_code", "__o.zip_code",
                    F.col("__o.status").alias("status")))


def compare_answers(responses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per stored keyword, whether the latest answer and the registry name the same building, and how they differ."""
    answers = latest_responses(responses).withColumn("parsed", parse_body("body")).withColumn(
        "o", resolve_status(F.col("parsed"), F.col("keyword")))
    told = answers.select("keyword", F.col("o.status").alias("status"),
                          *[empty_to_null(F.col("o")[c]).alias(f"answer_{c}") for c in RESULT_FIELDS])
    entries = first_candidates(gazetteer).select(F.col("entry_key").alias("keyword"), F.lit(True).alias("listed"),
                                                 *[F.col(c).alias(f"registry_{c}") for c in RESULT_FIELDS])
    both = told.join(entries, "keyword", "left")
    matched, listed = F.col("status") == "matched", F.col("listed").isNotNull()
    same = {c: F.col(f"answer_{c}").eqNullSafe(F.col(f"registry_{c}")) for c in RESULT_FIELDS}
    verdict = (F.when(F.col("status") == "error", "error").when(~matched & ~listed, "neither")
               .when(~listed, "answer_only").when(~matched, "registry_only")
               .when(~same["building_code"], "other_building")
               .when(~same["road_address"] | ~same["zip_code"], "other_text").otherwise("same"))
    return both.select("keyword", verdict.alias("verdict"), "answer_building_code", "registry_building_code")


def lookup_requests(rows: DataFrame, names: Mapping[str, str] | None = None) -> DataFrame:
    """Distinct search keywords of pending rows, form-encoded for a fetcher."""
    keyed = rows.select(address_key("address", names).alias("keyword"))
    return (keyed.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("keyword", F.url_encode("keyword").alias("encoded"), "n_rows"))
