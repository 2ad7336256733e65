"""Hand-worked cases on small frames built here, one per rule of the report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT
from shelfscope.operators import analytics, competitors as comp
from shelfscope.operators import costs, economics, history, orders, promos, search
from shelfscope.functions.text import normalize_text
from shelfscope.plans.report import finalize_report

DAILY_SCHEMA = (
    "order_day date, sku string, sold_sku string, category string, description string, family string, "
    "brand string, segment string, in_promo int, campaign string, is_nbo int, abc_class string, is_pack int, "
    "is_combo int, pack_factor bigint, regular_price decimal(18,2), primary_price decimal(18,2), "
    "secondary_price decimal(18,2), units bigint, cost decimal(18,2), revenue decimal(18,2), "
    "gross decimal(18,2), net decimal(18,2)"
)


def daily_row(day, sku, sold, units, revenue, *, is_pack=0, is_combo=0, factor=1, in_promo=0, regular=None,
              net=None, segment="No Mayorista", cost=None):
    return (
        day, sku, sold, "C", f"P{sku}", None, None, segment, in_promo, "X" if in_promo else "sin_promo", 0, None,
        is_pack, is_combo, factor, regular, regular, None, units, cost, revenue, revenue,
        revenue if net is None else net,
    )


def economics_of(spark, rows, cfg=DEFAULT):
    daily = spark.createDataFrame(rows, DAILY_SCHEMA)
    allocated = economics.allocate_combos(economics.with_month_prices(daily))
    return economics.regular_price_and_discount(allocated, cfg)


DAY = dt.date(2022, 3, 10)


def test_pack_units_and_unit_price(spark):
    lines = spark.createDataFrame(
        [(1, DAY, "PACK6", None, 2)], "order_id long, order_day date, sold_sku string, item_pack_sku string, quantity long"
    )
    packs = spark.createDataFrame([("PACK6", "X", 6, 0)], "pack_sku string, component_sku string, qty long, is_combo int")
    row = orders.explode_packs(lines, packs).first()
    assert (row.sku, row.units, row.pack_factor, row.is_pack) == ("X", 12, 6, 1)
    out = economics_of(spark, [daily_row(DAY, "X", "PACK6", 12, D("24.00"), is_pack=1, factor=6)]).first()
    assert out.unit_price == D("2.00")


def _combo_rows(in_promo=0, regular=None, standalone=True):
    rows = [
        daily_row(DAY, "X", "COMBO", 1, D("12.00"), is_pack=1, is_combo=1, factor=1, in_promo=in_promo, regular=regular),
        daily_row(DAY, "Y", "COMBO", 2, D("12.00"), is_pack=1, is_combo=1, factor=2, in_promo=in_promo, regular=regular),
    ]
    if standalone:
        rows += [daily_row(DAY, "X", "X", 1, D("10.00")), daily_row(DAY, "Y", "Y", 2, D("5.00"))]
    return rows


def test_combo_allocation(spark):
    out = {(r.sku, r.sold_sku): r for r in economics_of(spark, _combo_rows()).collect()}
    x, y = out[("X", "COMBO")], out[("Y", "COMBO")]
    assert x.ratio == pytest.approx(2 / 3) and y.ratio == pytest.approx(1 / 3)
    assert (x.allocated_revenue, y.allocated_revenue) == (D("8.00"), D("4.00"))
    assert (x.unit_price, y.unit_price) == (D("8.00"), D("2.00"))


def test_combo_on_promotion_discount(spark):
    out = {(r.sku, r.sold_sku): r for r in economics_of(spark, _combo_rows(1, D("15.00"))).collect()}
    x, y = out[("X", "COMBO")], out[("Y", "COMBO")]
    assert (x.regular_unit_price, y.regular_unit_price) == (pytest.approx(10.0), pytest.approx(2.5))
    assert (x.discount, y.discount) == (D("2.00"), D("0.50"))
    assert (x.discount_value, y.discount_value) == (D("2.00"), D("1.00"))


def test_combo_on_promotion_discount_as_written(spark):
    cfg = DEFAULT.with_(discount_against_net=True)
    out = {(r.sku, r.sold_sku): r for r in economics_of(spark, _combo_rows(1, D("15.00")), cfg).collect()}
    x, y = out[("X", "COMBO")], out[("Y", "COMBO")]
    assert (x.discount, y.discount) == (D("-2.00"), D("-3.50"))
    assert (x.discount_value, y.discount_value) == (D("3.00"), D("18.00"))


def test_combo_without_standalone_sales_gets_nothing(spark):
    out = economics_of(spark, _combo_rows(standalone=False)).collect()
    assert all(r.ratio == 0 and r.allocated_revenue == D("0.00") for r in out)


def test_coupon_aware_revenue(spark):
    lines = spark.createDataFrame(
        [(DAY, "A", c, D("10.00"), D("8.00")) for c in ("MAY-1", "OTHER", None)],
        "order_day date, sold_sku string, coupon string, gross_value decimal(18,2), net_value decimal(18,2)",
    )
    assert orders.coupon_aware_revenue(lines).first().revenue == D("28.00")


def test_secondary_price_rounding(spark):
    rows = spark.createDataFrame(
        [("secondary", DAY, "PE", "Lima", "A", "S1", D("4.50"))],
        "feed string, day date, country string, state string, sku string, campaign string, regular_price decimal(18,2)",
    )
    assert promos.dedupe_promos(rows).first().regular_price == D("4.50")
    assert promos.dedupe_promos(rows, DEFAULT.as_written).first().regular_price == D("5.00")


def test_cost_intervals(spark):
    changes = spark.createDataFrame(
        [("LIMA", "A", dt.datetime(2022, 1, 10, 9), D("1.00"), D("0.18")),
         ("LIMA", "A", dt.datetime(2022, 2, 1, 9), D("2.00"), D("0.18"))],
        "facility string, sku string, registered_at timestamp_ntz, cost decimal(18,2), tax decimal(5,2)",
    )
    cfg = DEFAULT.with_(as_of=dt.date(2022, 3, 1))
    got = sorted((r.valid_from, r.valid_to) for r in costs.cost_validity_intervals(changes, cfg).collect())
    assert got == [(dt.date(2021, 1, 1), dt.date(2022, 1, 31)), (dt.date(2022, 2, 1), dt.date(2022, 3, 1))]


def test_simulated_price_and_cap(spark):
    days = [dt.date(2022, 3, d) for d in (1, 2, 3, 4)]
    rows = [
        daily_row(days[0], "A", "A", 1, D("11.00"), in_promo=1, regular=D("11.00")),
        daily_row(days[1], "A", "A", 1, D("10.00")),
        daily_row(days[2], "A", "A", 1, D("11.00"), in_promo=1, regular=D("11.00")),
        daily_row(days[3], "A", "A", 1, D("12.00")),
    ]
    sim = economics.simulate_regular_price(economics_of(spark, rows))
    got = {r.order_day: r for r in sim.collect()}
    assert [got[d].simulated_price for d in days] == [10.0, 12.0, 10.0, 10.0]
    assert got[days[1]].simulated_revenue == 12.0
    capped = {r.order_day: r.simulated_price for r in finalize_report(sim, DEFAULT.with_(report_from=days[0])).collect()}
    assert capped[days[1]] == 10.0


def _lookback_rows():
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 8), dt.date(2022, 2, 8), dt.date(2022, 5, 1)]
    return days, [daily_row(d, "A", "A", 1, D(p)) for d, p in zip(days, ("10.00", "11.00", "12.00", "13.00"))]


def test_lookback(spark):
    days, rows = _lookback_rows()
    out = {r.order_day: r for r in history.prior_period_values(economics_of(spark, rows)).collect()}
    assert [out[d].price_lw for d in days] == [None, D("10.00"), D("11.00"), None]
    assert [out[d].price_lm for d in days] == [None, None, D("11.00"), None]


def test_lookback_as_written(spark):
    days, rows = _lookback_rows()
    cfg = DEFAULT.with_(lookback_per_series=True)
    out = {r.order_day: r for r in history.prior_period_values(economics_of(spark, rows), cfg).collect()}
    assert all(out[d].price_lw == D("11.00") for d in days)


def test_month_lookback_clamps_month_end(spark):
    rows = [daily_row(dt.date(2022, 2, 28), "A", "A", 1, D("5.00")), daily_row(dt.date(2022, 3, 31), "A", "A", 1, D("6.00"))]
    out = {r.order_day: r for r in history.prior_period_values(economics_of(spark, rows)).collect()}
    assert out[dt.date(2022, 3, 31)].price_lm == D("5.00")


def _wide(spark, rows):
    return spark.createDataFrame(rows, "sku string, day date, competitor string, regular decimal(18,2), current decimal(18,2), card decimal(18,2)")


def test_card_price_pivot(spark):
    rows = [("A", DAY, "Alfa", D("9"), D("8"), D("7.00")), ("A", DAY, "Beta", D("9"), D("8"), D("6.00"))]
    assert comp.pivot_prices(_wide(spark, rows)).first().beta_card == D("6.00")
    copied = comp.pivot_prices(_wide(spark, rows), DEFAULT.with_(copy_first_card_price=True)).first()
    assert copied.beta_card == D("7.00")


def test_plausible_band(spark):
    df = spark.createDataFrame(
        [(D("10.00"), D("4.99"), D("5.00"), D("20.00"), D("20.01"), None, None)],
        "unit_price decimal(18,2), alfa_regular decimal(18,2), alfa_current decimal(18,2), alfa_card decimal(18,2), "
        "beta_regular decimal(18,2), beta_current decimal(18,2), beta_card decimal(18,2)",
    )
    r = comp.plausible_competitor_prices(df).first()
    assert (r.alfa_regular, r.alfa_current, r.alfa_card, r.beta_regular) == (None, D("5.00"), D("20.00"), None)


def test_discount_index(spark):
    rows = [(D(d), D("10.00"), D("8.00"), D("8.00"), D("10.00"), D("10.00"), D("10.00")) for d in ("0", "1.00", "3.00")]
    df = spark.createDataFrame(
        rows,
        "discount decimal(18,2), alfa_regular decimal(18,2), alfa_current decimal(18,2), alfa_card decimal(18,2), "
        "beta_regular decimal(18,2), beta_current decimal(18,2), beta_card decimal(18,2)",
    )
    out = sorted(comp.discount_index(df).collect(), key=lambda r: r.discount)
    assert [r.alfa_current_index for r in out] == [D("1.00"), D("0.50"), D("-0.50")]
    assert all(r.beta_current_index is None for r in out)


def test_eligible_matches(spark):
    products = spark.createDataFrame([(s, "ACTIVE") for s in "1234"], "sku string, status string")
    cands = spark.createDataFrame(
        [(s, d, "T", "THEIRS", "https://x.alfamarket.example/p", 0.5)
         for s, d in zip("1234", ("LECHE 1L", "LECHE PACK 6", "SALSA DOYPACK", "SALSA DOYPACK + YAPA"))],
        "sku string, description string, their_sku string, their_description string, url string, score double",
    )
    assert sorted(r.sku for r in comp.eligible_matches(cands, products).collect()) == ["1", "3"]
    unknown = spark.createDataFrame([(s, None) for s in "1234"], "sku string, status string")
    assert comp.eligible_matches(cands, unknown).count() == 0


def test_best_match_prefers_longest_description(spark):
    cands = spark.createDataFrame(
        [("1", "ABCDEFGHIJ", "T1", "0123456789", "u1", 0.99, "Alfa"),
         ("1", "ABCDEFGHIJ", "T2", "0123456789012345678901234", "u2", 0.40, "Beta")],
        "sku string, description string, their_sku string, their_description string, url string, score double, "
        "competitor string",
    )
    assert comp.best_match(cands).first().their_sku == "T2"


def test_event_window():
    first, last = search.event_window(DEFAULT.with_(as_of=dt.date(2024, 2, 1)))
    assert (first, last) == (dt.date(2024, 1, 1), dt.date(2024, 1, 31))


def test_normalize_text(spark):
    df = spark.createDataFrame([('  piña-café "x" ',), (" leche 🛒",), ("!!!",), ("ÁÉÍÓÚÜÑ",), ("Tẽst",)], "t string")
    got = [r.n for r in df.select(normalize_text("t").alias("n")).collect()]
    assert got == ['PINACAFE "X"', "LECHE ", "", "AEIOUUN", "TEST"]


def test_drop_refined_searches(spark):
    ts = [dt.datetime(2022, 10, 5, 10, m) for m in range(5)]
    latest = spark.createDataFrame(
        [("s1", "IOS", "LEC", ts[0], 2), ("s1", "IOS", "LECHE", ts[1], 2), ("s1", "IOS", "ARROZ", ts[2], 2),
         ("s2", "IOS", "PAN BLANCO", ts[0], 2), ("s2", "IOS", "PAN", ts[1], 2)],
        "session_id string, platform string, term string, event_ts timestamp, facility_id int",
    )
    got = {(r.session_id, r.term) for r in search.drop_refined_searches(latest).collect()}
    assert got == {("s1", "LECHE"), ("s1", "ARROZ"), ("s2", "PAN")}


def test_apportion_searches(spark):
    ts = dt.datetime(2022, 10, 5, 10)
    matched = spark.createDataFrame(
        [(f"s{i}", "IOS", "LECHE", ts, 2, "X", "LECHE X", "3") for i in range(3)]
        + [("s9", "IOS", "LECHE", ts, 2, "Y", "LECHE Y", "1")],
        "session_id string, platform string, term string, event_ts timestamp, facility_id int, sku string, "
        "product string, quantity string",
    )
    out = {r.sku: r for r in search.apportion_searches(matched).collect()}
    assert out["X"].term_count == 4 and out["X"].total_quantity == 9
    assert (out["X"].share, out["Y"].share) == (D("0.90"), D("0.10"))
    assert (out["X"].estimate, out["Y"].estimate) == (D("3.60"), D("0.40"))


def test_apportion_shares_by_quantity(spark):
    ts = dt.datetime(2022, 10, 5, 10)
    matched = spark.createDataFrame(
        [("s1", "IOS", "T", ts, 2, "X", "TX", "3"), ("s2", "IOS", "T", ts, 2, "Y", "TY", "1"),
         ("s3", "IOS", "T", ts, 2, "X", "TX", "x"), ("s4", "IOS", "T", ts, 2, "Y", "TY", None)],
        "session_id string, platform string, term string, event_ts timestamp, facility_id int, sku string, "
        "product string, quantity string",
    )
    out = {r.sku: r for r in search.apportion_searches(matched).collect()}
    assert (out["X"].share, out["Y"].share) == (D("0.75"), D("0.25"))
    assert (out["X"].estimate, out["Y"].estimate) == (D("3.00"), D("1.00"))


@pytest.mark.parametrize("estimates,kept", [((50, 30, 15, 5), 2), ((90, 10), 0)])
def test_pareto_cut(spark, estimates, kept):
    rows = [(f"P{i}", str(i), D(e)) for i, e in enumerate(estimates)]
    apportioned = spark.createDataFrame(rows, "product string, sku string, estimate decimal(18,2)")
    totals = search.product_search_totals(apportioned)
    assert search.pareto_cut(totals).count() == kept


def test_segment_is_case_sensitive(spark):
    lines = spark.createDataFrame(
        [(1, 7, DAY), (2, 8, DAY), (3, None, DAY)], "order_id long, reseller_id long, order_day date"
    )
    tiers = spark.createDataFrame(
        [(7, dt.date(2022, 3, 1), "mayorista_1"), (8, dt.date(2022, 3, 1), "Mayorista"), (8, dt.date(2022, 3, 1), None)],
        "reseller_id long, month date, tier string",
    )
    got = {r.order_id: r.segment for r in orders.assign_segment(lines, tiers).collect()}
    assert got == {1: "Mayorista", 2: "No Mayorista", 3: "No Mayorista"}


def test_enrich_products_with_fallback_master(spark):
    units = spark.createDataFrame([("1", "line cat", "line desc"), ("2", "line cat", "line desc"), ("3", None, "x")],
                                  "sku string, category string, description string")
    master = spark.createDataFrame([("1", "CAT", "DESC", "FAM", "BR")], "sku string, category string, description string, family string, brand string")
    fallback = spark.createDataFrame([(2, "cat2", "desc2", "fam2", None)], "sku long, category string, description string, family string, brand string")
    got = {r.sku: r for r in orders.enrich_products(units, master, fallback).collect()}
    assert (got["1"].category, got["1"].family) == ("CAT", "FAM")
    assert (got["2"].description, got["2"].family, got["2"].brand) == ("desc2", "fam2", None)
    assert (got["3"].category, got["3"].description, got["3"].family) == (None, "x", None)


def test_payload_guards(spark):
    # Made-up payloads: an array where an object belongs, a truncated object,
    # an object where an array belongs, and a valid array.
    events = spark.createDataFrame(
        [('[{"ga_session_id": "1"}]', None), ('{"ga_session_id": "2"', None),
         ('{"ga_session_id": "3"}', '{"item_id": "9", "quantity": "1"}'),
         ('{"ga_session_id": "4"}', '[{"item_id": " 9 ", "item_name": "x", "quantity": "2"}]')],
        "params string, items string",
    )
    params = search.extract_event_params(events).select("session_id").collect()
    assert [r.session_id for r in params] == [None, None, "3", "4"]
    items = search.cart_item_rows(events).select(F.trim("_item.item_id").alias("sku")).collect()
    assert [r.sku for r in items] == ["9"]


def test_next_search_crosses_time_buckets(spark):
    # Searches of one session spread over several minutes and two in the same second.
    base = dt.datetime(2022, 10, 5, 10, 0, 0)
    rows = [("s1", "IOS", t, base + dt.timedelta(seconds=sec), 2) for t, sec in
            (("A", 0), ("B", 30), ("C", 95), ("D", 95), ("E", 400), ("F", 4000))]
    latest = spark.createDataFrame(rows, "session_id string, platform string, term string, event_ts timestamp, facility_id int")
    got = {r.term: r.next_term for r in search.next_search_term(latest).collect()}
    assert got == {"A": "B", "B": "C", "C": "D", "D": "E", "E": "F", "F": None}


LINE_SCHEMA = (
    "order_id long, created_at timestamp_ntz, sold_sku string, item_pack_sku string, category string, "
    "description string, reseller_id long, facility string, country string, status string, coupon string, "
    "quantity long, gross_value decimal(18,2), net_value decimal(18,2), loaded_at timestamp_ntz"
)


def test_scope_comparisons_are_exact(spark):
    t = dt.datetime(2022, 3, 10, 12)
    base = ("S", None, "C", "D", 1, None, "PE", "DELIVERED", None, 1, D("1.00"), D("1.00"), t)
    rows = []
    for i, (facility, status) in enumerate(
        [("LIMA", "DELIVERED"), (None, "DELIVERED"), ("Lima", "DELIVERED"), ("LIMA ", "DELIVERED"),
         ("LIMA", "CANCEL"), ("LIMA", "cancel"), ("LIMA", None)]
    ):
        r = list(base)
        r[5], r[7] = facility, status
        rows.append((i, t, *r))
    rows.append(rows[0])  # an exact repeat counts once
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    kept = sorted(r.order_id for r in orders.scope_order_lines(lines).collect())
    assert kept == [0, 1, 5]


def test_nbo_flag_counts_any_value(spark):
    units = spark.createDataFrame([(DAY, "A", "LIMA"), (DAY, "B", "LIMA"), (DAY, "C", None)],
                                  "order_day date, sku string, facility string")
    stock = spark.createDataFrame(
        [(DAY, "A", "LIMA", "N", "B"), (DAY, "A", "LIMA", None, "A"), (DAY, "B", "LIMA", None, None),
         (DAY, "C", "LIMA", "Y", "A")],
        "day date, sku string, facility string, nbo string, abc_class string",
    )
    got = {r.sku: (r.is_nbo, r.abc_class) for r in orders.attach_stock_flags(units, stock).collect()}
    assert got == {"A": (1, "A"), "B": (0, None), "C": (0, None)}


def test_promotion_state_matches_case_insensitively(spark):
    promos_rows = spark.createDataFrame(
        [("primary", DAY, "PE", "LIMA", "A", "P1", D("9.00")),
         ("secondary", DAY, "PE", "Lima", "A", "S2", D("8.00")),
         ("secondary", DAY, "PE", "LIMA", "A", "S1", D("7.50")),
         ("secondary", DAY, "PE", "Lima", "B", None, D("3.00"))],
        "feed string, day date, country string, state string, sku string, campaign string, regular_price decimal(18,2)",
    )
    lines = spark.createDataFrame(
        [(1, DAY, "A", None, "LIMA"), (2, DAY, "B", None, "LIMA"), (3, DAY, "A", None, None)],
        "order_id long, order_day date, sold_sku string, item_pack_sku string, facility string",
    )
    got = {r.order_id: r for r in promos.attach_promos(lines, promos.dedupe_promos(promos_rows)).collect()}
    assert (got[1].campaign, got[1].regular_price, got[1].secondary_price) == ("P1", D("9.00"), D("7.50"))
    assert (got[2].in_promo, got[2].campaign, got[2].regular_price) == (0, "sin_promo", D("3.00"))
    assert (got[3].in_promo, got[3].regular_price) == (0, None)


def test_unknown_combo_cost_stays_unknown(spark):
    day = dt.date(2022, 3, 1)
    rows = [daily_row(day, sku, "K", 1, D("9.00"), is_pack=1, is_combo=1) for sku in ("1", "2")]
    out = economics_of(spark, rows).select("allocated_cost", "unit_cost", "allocated_revenue").distinct().collect()
    assert [tuple(r) for r in out] == [(None, None, D("0.00"))]


def test_broken_payloads_are_invalid(spark):
    # Deliberately broken payloads, made up for this test.
    params = ["{'ga_session_id':'3'}", '{"ga_session_id":"3","x":NaN}', '{"ga_session_id":"3"}', '{"ga_session_id":"3"} xx', '{"ga_session_id":"3"', "{bad}", '{"a":1},{"b":2}', None]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(params)], "i int, params string")
    found = {r.i: r.session_id for r in search.extract_event_params(rows).collect()}
    assert found == {0: None, 1: None, 2: "3", 3: None, 4: None, 5: None, 6: None, 7: None}
    carts = spark.createDataFrame([("[{'item_id':'9'}]",), ('[{"item_id":"9","quantity":NaN}]',), ('[{"item_id":"9"}]',)], "items string")
    assert search.cart_item_rows(carts).count() == 1


SEARCH_SCHEMA = "event_name string, event_date date, event_ts timestamp, platform string, geo_country string, geo_region string, params string, items string"


def test_searches_keep_the_smallest_facility_and_pairs_the_platform_group(spark):
    # Made-up events: one search at the same moment from two regions, on two platforms.
    day, ts = dt.date(2022, 10, 5), dt.datetime(2022, 10, 5, 10)
    params = '{"ga_session_id":"1","search_term":"pan"}'
    events = [("search", day, ts, p, "Peru", region, params, None) for p in ("IOS", "ANDROID") for region in ("La Libertad", "Lima")]
    events.append(("add_to_cart", day, ts, "IOS", None, None, params, '[{"item_id":"7","quantity":"1"}]'))
    catalog = spark.createDataFrame([("7", "Pan blanco", "CASAPE")], "sku string, description string, company string")
    steps = search.search_demand(spark.createDataFrame(events, SEARCH_SCHEMA), catalog)
    assert {(r.platform, r.platform_group, r.facility_id) for r in steps["latest"].collect()} == {("IOS", "APP", 2), ("ANDROID", "APP", 2)}
    assert [r.platform for r in steps["matched"].collect()] == ["APP"]


REPORT = (
    "sku string, order_day date, sold_sku string, is_pack int, units long, allocated_revenue decimal(18,2), allocated_cost decimal(18,2), "
    "alfa_current decimal(18,2), beta_current decimal(18,2), is_top_search int, estimated_searches decimal(18,2)"
)


def test_repricing_candidates_use_the_latest_day_with_prices(spark):
    later = DAY + dt.timedelta(days=1)
    rows = [
        ("A", DAY, "A", 0, 1, D("9.00"), D("1.00"), D("1.00"), None, 1, D("5.00")),
        ("A", later, "A", 0, 1, D("5.00"), D("3.00"), D("4.00"), D("4.00"), 1, D("5.00")),
        ("A", later, "A", 0, 2, D("9.01"), D("6.00"), None, D("4.50"), 1, D("5.00")),
        ("A", later + dt.timedelta(days=1), "A", 0, 1, D("9.00"), D("1.00"), None, None, 1, D("5.00")),
        ("B", DAY, "B", 0, 1, D("5.00"), None, None, D("4.99"), 0, None),
        ("C", DAY, "C", 0, 1, D("5.00"), None, D("5.00"), None, 0, None),
        ("D", DAY, "D", 1, 1, D("5.00"), None, D("1.00"), None, 0, None),
        ("E", DAY, "E", 0, 0, D("5.00"), None, D("1.00"), None, 0, None),
    ]
    found = {r.sku: tuple(r)[1:] for r in analytics.repricing_candidates(spark.createDataFrame(rows, REPORT)).collect()}
    assert found == {
        "A": (later, D("4.67"), "Alfa", D("4.00"), D("0.67"), D("3.00"), D("1.00"), 1, D("5.00")),
        "B": (DAY, D("5.00"), "Beta", D("4.99"), D("0.01"), None, None, 0, None),
    }


def test_report_revenue_is_reconciled_by_day_and_sold_sku(spark):
    sold = [(DAY, "A", D("10.00")), (DAY, "K", D("7.00")), (DAY, None, D("1.00")), (DAY, "N", None), (dt.date(2021, 12, 31), "A", D("1.00"))]
    report = [("A", DAY, "A", 0, 1, D("6.00")), ("A", DAY, "A", 0, 1, D("6.00")), ("X", DAY, "K", 1, 1, D("3.00")), ("Y", DAY, "K", 1, 1, D("4.00"))]
    frame = spark.createDataFrame([r + (None,) * 5 for r in report], REPORT)
    out = analytics.reconcile_report_revenue(spark.createDataFrame(sold, "order_day date, sold_sku string, revenue decimal(18,2)"), frame)
    assert {r.sold_sku: (r.sold_revenue, r.reported_revenue, r.difference) for r in out.collect()} == {
        "A": (D("10.00"), D("12.00"), D("2.00")), "K": (D("7.00"), D("7.00"), D("0.00")),
        None: (D("1.00"), D("0.00"), D("-1.00")), "N": (D("0.00"), D("0.00"), D("0.00")),
    }
