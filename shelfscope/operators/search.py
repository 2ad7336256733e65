"""In-app search demand: which products draw the searches of the last month.

Searches and cart additions are read from app events, paired within a
session, kept when the product name contains the search term, and each term's
matched searches are shared among the carted products by cart quantity. The
products that together draw 80% of the estimate are the top-searched ones.

Aggregations that could meet a hot term or SKU are written as ``groupBy``
(partial aggregation before the shuffle) rather than partitioned windows.
Only the final ranking is a single-partition window; its input has one row
per searched product, bounded by the catalogue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT, ReportConfig
from ..functions.money import cents, from_scaled, half_up_div
from ..functions.text import normalize_text
from ..sources.schemas import CART_ITEMS, EVENT_PARAMS

EVENT_COLUMNS = ("event_name", "event_date", "event_ts", "platform", "geo_country", "geo_region", "params", "items")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def event_window(cfg: ReportConfig = DEFAULT) -> tuple[dt.date, dt.date]:
    """First and last event day of the trailing window that ends the day before ``as_of``."""
    last = cfg.as_of - dt.timedelta(days=1)
    return cfg.as_of - dt.timedelta(days=cfg.event_window_days), last


def recent_events(events: DataFrame, event_name: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct events of one type dated within the trailing window."""
    first, last = event_window(cfg)
    return (
        events.where((F.col("event_name") == event_name) & F.col("event_date").between(F.lit(first), F.lit(last)))
        .select(*EVENT_COLUMNS)
        .distinct()
    )


def platform_group(cfg: ReportConfig = DEFAULT) -> Column:
    return F.when(F.col("platform").isin(*cfg.app_platforms), F.lit(cfg.app_group)).otherwise(F.col("platform"))


def facility_id(cfg: ReportConfig = DEFAULT) -> Column:
    home = F.col("geo_country") == cfg.home_country
    out = F.when(home & F.col("geo_region").isNotNull(), F.lit(cfg.default_facility_id))
    for region, fid in reversed(cfg.region_facilities):
        out = F.when(home & (F.col("geo_region") == region), F.lit(fid)).otherwise(out)
    return out.cast("int")


def classify_app_events(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Add ``platform_group``, ``facility_id`` and ``usable`` (fit for search demand)."""
    out = events.withColumn("platform_group", platform_group(cfg)).withColumn("facility_id", facility_id(cfg))
    search_ok = (
        (F.col("event_name") == cfg.search_event)
        & (F.col("platform_group") == cfg.app_group)
        & F.col("facility_id").isNotNull()
    )
    cart_ok = (
        (F.col("event_name") == cfg.cart_event)
        & F.col("platform").isNotNull()
        & (F.col("platform") != cfg.web_platform)
    )
    return out.withColumn("usable", F.coalesce(search_ok | cart_ok, F.lit(False)))


#: Single quotes and words such as NaN are not JSON, though Spark reads them unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def only_value(col: str, schema: T.DataType) -> Column:
    """The text as one JSON value, or NULL.

    Read as the one element of an array, so that a value that is cut short or
    followed by other text is invalid; alone, its readable part would pass.
    """
    values = F.from_json(F.concat(F.lit("["), F.col(col), F.lit("]")), T.ArrayType(schema), STRICT_JSON)
    return F.when(F.size(values) == 1, values[0])


def event_params(col: str = "params") -> Column:
    """The parameter payload parsed as a JSON object; NULL unless the text is an object."""
    return F.when(F.col(col).rlike(r"^\s*\{"), only_value(col, EVENT_PARAMS))


def extract_event_params(events: DataFrame) -> DataFrame:
    """Add ``session_id`` and ``search_term`` read from the ``params`` JSON object."""
    parsed = event_params("params")
    return events.withColumn("_params", parsed).withColumn("session_id", F.col("_params.ga_session_id")).withColumn(
        "search_term", F.col("_params.search_term")
    ).drop("_params")


def cart_items(col: str = "items") -> Column:
    """The cart payload parsed as a JSON array of items; NULL unless the text is an array.

    The explicit check matters: given a lone JSON object, ``from_json`` with
    an array schema would read it as a one-element array.
    """
    return F.when(F.col(col).rlike(r"^\s*\["), only_value(col, CART_ITEMS))


def cart_item_rows(events: DataFrame) -> DataFrame:
    """One row per element of each event's ``items`` JSON array (``_item`` struct); invalid arrays give none."""
    return events.withColumn("_item", F.explode(cart_items("items")))


#: What is cut from both ends of cart fields.
WHITE_SPACE = " \t\n\r\f\v"


def flatten_cart_items(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cart additions of the trailing window from app platforms, one row per item."""
    carts = recent_events(events, cfg.cart_event, cfg).where(
        F.col("platform").isNotNull() & (F.col("platform") != cfg.web_platform)
    )
    rows = cart_item_rows(extract_event_params(carts))
    return rows.select(
        "session_id",
        "event_ts",
        platform_group(cfg).alias("platform_group"),
        F.trim(F.col("_item.item_id"), F.lit(WHITE_SPACE)).alias("sku"),
        F.upper(F.trim(F.col("_item.item_name"), F.lit(WHITE_SPACE))).alias("product"),
        F.trim(F.col("_item.quantity"), F.lit(WHITE_SPACE)).alias("quantity"),
    )


def usable_searches(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Searches of the trailing window that are usable, with session and normalised term."""
    rows = classify_app_events(recent_events(events, cfg.search_event, cfg), cfg).where(F.col("usable"))
    rows = extract_event_params(rows).withColumn("term", normalize_text("search_term"))
    return rows.where(F.col("session_id").isNotNull() & F.col("term").isNotNull() & (F.col("term") != ""))


def latest_search_per_term(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The latest usable search per (session, platform, term), with its facility; the smallest of several at that moment."""
    latest = usable_searches(events, cfg).groupBy("session_id", "platform", "term").agg(
        F.max(F.struct(F.col("event_ts"), (-F.col("facility_id")).alias("_facility"))).alias("_last")
    )
    return latest.select(
        "session_id", "platform", platform_group(cfg).alias("platform_group"), "term",
        F.col("_last.event_ts").alias("event_ts"), (-F.col("_last._facility")).alias("facility_id"),
    )


REFINE_BUCKET_SECONDS = 60


def next_search_term(latest: DataFrame, bucket_seconds: int = REFINE_BUCKET_SECONDS) -> DataFrame:
    """Add ``next_term``: the term of the session's next search, by event time, then term, then platform.

    Written in two levels so that no session has to fit in one task: a
    ``lead`` within (session, time bucket), and for each bucket's last search
    the first search of the session's next non-empty bucket, taken from a
    per-bucket summary (at most one row per bucket). Buckets follow the time
    order, so the result equals a ``lead`` over the whole session.
    """
    bucket = F.floor(F.unix_seconds("event_ts") / F.lit(bucket_seconds)).cast("long")
    rows = latest.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy("session_id", "_bucket").orderBy(
        F.col("event_ts").asc(), F.col("term").asc(), F.col("platform").asc_nulls_first()
    )
    rows = rows.withColumn("_next_in_bucket", F.lead("term").over(in_bucket))
    firsts = rows.groupBy(F.col("session_id").alias("_s"), F.col("_bucket").alias("_b")).agg(
        F.min(F.struct(F.col("event_ts"), F.col("term"), F.col("platform"))).alias("_first")
    )
    by_bucket = Window.partitionBy("_s").orderBy("_b")
    firsts = firsts.select("_s", "_b", F.lead(F.col("_first.term")).over(by_bucket).alias("_next_bucket_first"))
    out = rows.join(firsts, (F.col("session_id") == F.col("_s")) & (F.col("_bucket") == F.col("_b")))
    return out.withColumn("next_term", F.coalesce("_next_in_bucket", "_next_bucket_first")).drop(
        "_bucket", "_next_in_bucket", "_s", "_b", "_next_bucket_first"
    )


def drop_refined_searches(latest: DataFrame) -> DataFrame:
    """Drop a search when the session's next term contains it or is contained in it."""
    nxt = F.col("next_term")
    refined = nxt.isNotNull() & (nxt.contains(F.col("term")) | F.col("term").contains(nxt))
    return (
        next_search_term(latest)
        .withColumn("_refined", refined)
        .where(~F.col("_refined"))
        .select("session_id", "event_ts", "term", "platform", "facility_id")
    )


def catalog_products(catalog: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct (sku, normalised description) of our company's logistics catalogue."""
    return (
        catalog.where(F.col("company") == cfg.catalog_company)
        .select("sku", normalize_text("description").alias("product"))
        .distinct()
    )


def join_search_to_cart(searches: DataFrame, carts: DataFrame, products: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each final search with every catalogue product its session added to the cart, in any order.

    ``platform`` is the group of the search's platform from here on.
    Cart rows are reduced to distinct (session, sku, quantity) before the
    session join, since the output is distinct on those values.
    """
    items = carts.where(F.col("session_id").isNotNull()).select(
        F.col("session_id").alias("_session"), "sku", "quantity"
    ).distinct()
    items = items.join(products, "sku")
    pairs = searches.join(items, F.col("session_id") == F.col("_session"))
    return pairs.select(
        "session_id", platform_group(cfg).alias("platform"), "term", "event_ts", "facility_id", "sku", "product", "quantity"
    ).distinct()


def facility_state(cfg: ReportConfig = DEFAULT) -> Column:
    out = F.lit(cfg.default_facility_state)
    for fid, state in reversed(cfg.facility_states):
        out = F.when(F.col("facility_id") == fid, F.lit(state)).otherwise(out)
    return out


def tag_search_promos(pairs: DataFrame, promotions: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Add the secondary-feed campaign of the pair's product that UTC day in the shopper's state."""
    promos = (
        promotions.where(F.col("feed") == cfg.secondary_feed)
        .groupBy(F.col("day").alias("_p_day"), F.lower("state").alias("_p_state"), F.col("sku").alias("_p_sku"))
        .agg(F.min("campaign").alias("campaign"))
    )
    out = pairs.join(
        promos,
        (utc_date("event_ts") == F.col("_p_day"))
        & (F.col("sku") == F.col("_p_sku"))
        & (F.lower(facility_state(cfg)) == F.col("_p_state")),
        "left",
    )
    return out.withColumn("is_promo", F.when(F.col("campaign").isNotNull(), "Yes").otherwise("No")).drop(
        "_p_day", "_p_state", "_p_sku"
    )


def term_matches() -> Column:
    return (
        F.col("term").isNotNull()
        & (F.col("term") != "")
        & F.col("product").isNotNull()
        & F.col("product").contains(F.col("term"))
    )


def match_terms_to_products(pairs: DataFrame) -> DataFrame:
    """Pairs whose normalised product name contains the normalised term."""
    return pairs.where(term_matches())


def count_search_terms(matched: DataFrame) -> DataFrame:
    """Matched search-by-cart pairs per (term, facility)."""
    return matched.groupBy("term", "facility_id").agg(F.count(F.lit(1)).alias("term_count"))


def apportion_searches(matched: DataFrame) -> DataFrame:
    """Share each term's count among its carted products by total cart quantity.

    ``total_quantity`` pools a product's cart quantities per facility over all
    terms; a term's shares divide by the sum over its distinct products across
    facilities. Shares and estimates are rounded to 2 decimals.

    The matched pairs are first reduced, with one skew-safe ``groupBy``, to
    one row per (term, facility, sku, product) carrying its pair count and
    quantity; the three per-term and per-product totals are then windows over
    those few rows, so the pairs are read once and never self-joined.
    """
    qty = F.expr("try_cast(quantity AS BIGINT)")
    reduced = matched.groupBy("term", "facility_id", "sku", "product").agg(
        F.count(F.lit(1)).alias("_pairs"), F.sum(qty).alias("_qty")
    )
    by_term_facility = Window.partitionBy("term", "facility_id")
    by_sku_facility = Window.partitionBy("sku", "facility_id")
    by_term = Window.partitionBy("term")
    rows = reduced.select(
        "term", "facility_id", "sku", "product",
        F.sum("_pairs").over(by_term_facility).alias("term_count"),
        F.sum("_qty").over(by_sku_facility).alias("total_quantity"),
    )
    rows = rows.withColumn("_term_total", F.sum("total_quantity").over(by_term))
    share = from_scaled(half_up_div(F.col("total_quantity") * F.lit(100), F.col("_term_total")))
    return rows.select(
        "term", "facility_id", "sku", "product", F.col("term_count").cast("bigint").alias("term_count"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        share.alias("share"),
        (share * F.col("term_count").cast("decimal(20,0)")).cast("decimal(18,2)").alias("estimate"),
    )


def product_search_totals(apportioned: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Estimated searches per (product, sku) and its share of all estimated searches."""
    per = apportioned.groupBy("product", "sku").agg(F.sum("estimate").cast("decimal(18,2)").alias("estimated"))
    everything = Window.partitionBy()
    total = F.sum("estimated").over(everything)
    places = cfg.share_scale
    share = from_scaled(half_up_div(cents("estimated") * F.lit(10**places), cents(total)), places, f"decimal(18,{places})")
    return per.withColumn("share", share)


def pareto_cut(totals: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Products ranked by estimate (then sku, product) kept while the running share stays within the threshold."""
    rank = Window.orderBy(
        F.col("estimated").desc_nulls_last(), F.col("sku").asc_nulls_last(), F.col("product").asc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scale = cfg.share_scale
    out = totals.withColumn("running_share", F.sum("share").over(rank).cast(f"decimal(18,{scale})"))
    out = out.withColumn("_peak", F.max("running_share").over(rank))
    threshold = F.lit(cfg.pareto_threshold).cast(f"decimal(18,{scale})")
    return out.where(F.col("_peak") <= threshold).drop("_peak")


def top_searched_products(pareto: DataFrame) -> DataFrame:
    return pareto.select(
        "product", "sku", F.lit(1).alias("is_top_search"), F.col("estimated").alias("estimated_searches")
    )


def search_demand(events: DataFrame, catalog: DataFrame, cfg: ReportConfig = DEFAULT) -> dict[str, DataFrame]:
    """All intermediate frames of the search-demand pipeline, by step name."""
    latest = latest_search_per_term(events, cfg)
    final = drop_refined_searches(latest)
    carts = flatten_cart_items(events, cfg)
    pairs = join_search_to_cart(final, carts, catalog_products(catalog, cfg), cfg)
    matched = match_terms_to_products(pairs)
    apportioned = apportion_searches(matched)
    totals = product_search_totals(apportioned, cfg)
    pareto = pareto_cut(totals, cfg)
    return {
        "latest": latest, "final": final, "carts": carts, "pairs": pairs, "matched": matched,
        "apportioned": apportioned, "totals": totals, "pareto": pareto, "top": top_searched_products(pareto),
    }


def flag_top_searched(rows: DataFrame, top: DataFrame) -> DataFrame:
    """Add ``is_top_search`` (1/0) and ``estimated_searches`` by SKU; the same on all of a product's rows."""
    per_sku = (
        top.groupBy(F.col("sku").alias("_top_sku")).agg(F.max("estimated_searches").alias("_top_est"))
    )
    out = rows.join(per_sku, F.col("sku") == F.col("_top_sku"), "left")
    return (
        out.withColumn("is_top_search", F.when(F.col("_top_sku").isNotNull(), 1).otherwise(0).cast("int"))
        .withColumn("estimated_searches", F.col("_top_est").cast("decimal(18,2)"))
        .drop("_top_sku", "_top_est")
    )


def search_promo_share(tagged: DataFrame) -> DataFrame:
    """Per UTC day and facility: matched pairs, those on promotion, and their share."""
    rows = tagged.where(term_matches())
    return (
        rows.groupBy(utc_date("event_ts").alias("day"), "facility_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.sum(F.when(F.col("is_promo") == "Yes", 1).otherwise(0)).cast("bigint").alias("promo_pairs"),
        )
        .withColumn("promo_share", F.col("promo_pairs").cast("double") / F.col("pairs").cast("double"))
    )


def unmet_search_terms(final: DataFrame, matched: DataFrame) -> DataFrame:
    """Per term and facility: final searches, and those after which no matching product went into the cart."""
    keys = ["session_id", "event_ts", "term"]
    met = matched.select(*keys).distinct().withColumn("_met", F.lit(True))
    return (
        final.join(met, keys, "left")
        .groupBy("term", "facility_id")
        .agg(F.count(F.lit(1)).alias("searches"), F.count_if(F.col("_met").isNull()).alias("unmet"))
        .withColumn("unmet_share", F.col("unmet").cast("double") / F.col("searches").cast("double"))
    )


def search_demand_by_category(apportioned: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated searches, distinct terms and distinct SKUs per product category."""
    cats = products.select(F.col("sku").alias("_sku"), "category").dropDuplicates(["_sku"])
    rows = apportioned.join(cats, F.col("sku") == F.col("_sku"), "left")
    return rows.groupBy("category").agg(
        F.sum("estimate").cast("decimal(18,2)").alias("estimated"),
        F.countDistinct("term").alias("terms"),
        F.countDistinct("sku").alias("skus"),
    )


def daily_search_sessions(events: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Distinct searching sessions per event day.

    Repeats of a session are dropped before the shuffle, and a day's sessions
    are spread over all tasks.
    """
    sessions = events.where(F.col("event_name") == cfg.search_event).select(
        "event_date", event_params("params")["ga_session_id"].alias("session_id")
    )
    return sessions.where(F.col("session_id").isNotNull()).distinct().groupBy("event_date").agg(
        F.count("*").alias("sessions")
    )
