"""Declared schemas of the raw tables the report reads.

Reading through a declared schema pins types at the scan (money as
``decimal(18,2)``, local times as ``timestamp_ntz``, event times as UTC
``timestamp``) instead of trusting whatever a file happens to carry.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TAX = T.DecimalType(5, 2)


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
NTZ = T.TimestampNTZType()
TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _s(
        ("order_id", L), ("created_at", NTZ), ("sold_sku", S), ("item_pack_sku", S),
        ("category", S), ("description", S), ("reseller_id", L), ("facility", S),
        ("country", S), ("status", S), ("coupon", S), ("quantity", L),
        ("gross_value", MONEY), ("net_value", MONEY), ("loaded_at", NTZ),
    ),
    "customer_tiers": _s(("reseller_id", L), ("month", D), ("tier", S)),
    "app_events": _s(
        ("event_name", S), ("event_date", D), ("event_ts", TS), ("platform", S),
        ("geo_country", S), ("geo_region", S), ("params", S), ("items", S),
    ),
    "products": _s(
        ("sku", S), ("category", S), ("description", S), ("family", S), ("brand", S), ("status", S),
    ),
    "products_fallback": _s(("sku", L), ("category", S), ("description", S), ("family", S), ("brand", S)),
    "pack_components": _s(("pack_sku", S), ("component_sku", S), ("qty", L), ("is_combo", I)),
    "promotions": _s(
        ("feed", S), ("day", D), ("country", S), ("state", S), ("sku", S), ("campaign", S),
        ("regular_price", MONEY),
    ),
    "stock_daily": _s(("day", D), ("sku", S), ("facility", S), ("nbo", S), ("abc_class", S)),
    "curated_links": _s(("sku", S), ("description", S), ("competitor", S), ("url", S)),
    "competitor_scrapes": _s(
        ("site", S), ("url", S), ("day", D), ("regular", MONEY), ("current", MONEY),
        ("card", MONEY), ("scraped_at", NTZ),
    ),
    "product_matches": _s(
        ("sku", S), ("description", S), ("their_sku", S), ("their_description", S),
        ("url", S), ("score", T.DoubleType()),
    ),
    "cost_changes": _s(
        ("facility", S), ("sku", S), ("registered_at", NTZ), ("cost", MONEY), ("tax", TAX),
    ),
    "sku_catalog": _s(("sku", S), ("description", S), ("company", S)),
}

CART_ITEMS = T.ArrayType(
    _s(("item_id", S), ("item_name", S), ("quantity", S))
)

EVENT_PARAMS = _s(("ga_session_id", S), ("search_term", S))
