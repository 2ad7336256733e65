"""Plan shape, invariants on the real tables, dirty data, and rerun behaviour of the stored jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfscope import jobs
from shelfscope.operators import statements
from shelfscope.plans import ingest, publish
from shelfscope.plans import report as rpt
from shelfscope.plans.pipeline import PricingPipeline
from shelfscope.plans.store import TableStore
from shelfscope.sources import Sources
from shelfscope.streaming import app_events as streams

from .conftest import assert_same_rows, data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_or_cartesian_steps(spark, sf001):
    plan = _plan(jobs.pricing_comparison_report(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_report_reads_each_growing_table_at_most_twice(spark, sf001):
    df = jobs.pricing_comparison_report(spark, sf001)
    df.collect()
    # The executed plan, after adaptive execution has reused identical stages.
    final = _plan(df).split("Initial Plan")[0]
    assert final.count("order_lines.parquet") == 1
    assert final.count("app_events.parquet") <= 2


def test_order_line_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.daily_sales(spark, sf001))
    scan = next(line for line in plan.splitlines() if "order_lines.parquet" in line)
    assert "EqualTo(country,PE)" in scan


def test_cost_intervals_do_not_overlap(spark, sf001):
    iv = jobs.cost_validity_intervals(spark, sf001).where(F.col("valid_from") <= F.col("valid_to"))
    a, b = iv.alias("a"), iv.alias("b")
    overlaps = a.join(
        b,
        (F.col("a.sku") == F.col("b.sku"))
        & (F.col("a.registered_at") < F.col("b.registered_at"))
        & (F.col("a.valid_to") >= F.col("b.valid_from")),
    )
    assert overlaps.count() == 0


def test_combo_ratios_sum_to_one_or_zero(spark, sf001):
    alloc = jobs.allocate_combos(spark, sf001)
    pure = alloc.groupBy("sold_sku", "order_day", "segment").agg(
        F.min("is_combo").alias("all_combo"), F.sum("ratio").alias("total")
    ).where(F.col("all_combo") == 1)
    bad = pure.where((F.abs(F.col("total") - 1) > 1e-9) & (F.abs(F.col("total")) > 1e-9))
    assert pure.count() > 0 and bad.count() == 0


def test_lookups_keep_row_counts(spark, sf001):
    p = PricingPipeline(Sources(spark, sf001))
    n = p.scoped_lines.count()
    assert p.segmented_lines.count() == n
    assert jobs.attach_promos(spark, sf001).count() == n
    assert jobs.attach_cost(spark, sf001).count() == n
    assert jobs.attach_competitor_prices(spark, sf001).count() == jobs.regular_price_and_discount(spark, sf001).count()


def test_pareto_result_is_a_prefix(spark, sf001):
    totals = jobs.product_search_totals(spark, sf001).orderBy(F.desc("estimated"), "sku", "product").collect()
    kept = {(r["product"], r["sku"]) for r in jobs.pareto_cut(spark, sf001).collect()}
    ranked = [(r["product"], r["sku"]) for r in totals]
    assert set(ranked[: len(kept)]) == kept


def test_flags_take_both_values(spark, sf001):
    report = jobs.pricing_comparison_report(spark, sf001)
    for flag in ("in_promo", "is_pack", "is_combo", "is_nbo", "is_top_search"):
        assert {r[0] for r in report.select(flag).distinct().collect()} == {0, 1}, flag


def test_results_survive_repartitioning(spark, sf001):
    src = Sources(spark, sf001)
    shuffled = src.replace(order_lines=src.order_lines.repartition(5, "order_id"))
    left = PricingPipeline(src).economics.select("order_day", "sku", "sold_sku", "segment", "allocated_revenue")
    right = PricingPipeline(shuffled).economics.select("order_day", "sku", "sold_sku", "segment", "allocated_revenue")
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


ODD_QUERIES = [
    "scope_order_lines", "daily_sales", "allocate_combos", "regular_price_and_discount", "simulate_regular_price",
    "prior_period_values", "competitor_daily_prices", "discount_index", "apportion_searches", "pareto_cut",
    "flatten_cart_items", "extract_event_params", "orphan_sold_skus", "late_order_lines_by_day",
    "competitor_price_coverage", "promo_lift_by_product",
]


@pytest.mark.parametrize("name", ODD_QUERIES)
def test_dirty_tables_match_statements(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty tables")
    job = getattr(jobs, {"competitor_daily_prices": "competitor_daily_prices_frame"}.get(name, name))
    assert_same_rows(job(spark, odd), odd, statements.ALL[name])


@pytest.fixture()
def store(spark):
    root = tempfile.mkdtemp(prefix="store-")
    return TableStore(spark, root)


def test_ingest_reruns_add_no_repeats(spark, sf0001, store):
    src = Sources(spark, sf0001)
    first = ingest.ingest_order_lines(src.order_lines, store).count()
    second = ingest.ingest_order_lines(src.order_lines, store).count()
    assert first == second == jobs.ingest_order_lines(spark, sf0001).count()
    quarantined = store.read("order_lines_quarantine")
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_scrape_reload_replaces_day(spark, sf0001, store):
    src = Sources(spark, sf0001)
    full = ingest.ingest_competitor_scrapes(src.competitor_scrapes, store).count()
    ingest.ingest_competitor_scrapes(src.competitor_scrapes, store)
    assert store.read("competitor_scrapes").count() == full


def test_streams_resume_without_double_counting(spark, sf0001, store):
    folder = tempfile.mkdtemp(prefix="events-")
    shutil.copy(os.path.join(sf0001, "app_events.parquet"), os.path.join(folder, "part-1.parquet"))
    once = streams.stream_cart_quantities(spark, folder, store).agg(F.sum("quantity")).first()[0]
    # A second file holding the same events again: exact repeats must not count.
    shutil.copy(os.path.join(sf0001, "app_events.parquet"), os.path.join(folder, "part-2.parquet"))
    again = streams.stream_cart_quantities(spark, folder, store).agg(F.sum("quantity")).first()[0]
    assert once == again and once > 0


def test_streams_read_a_file_or_its_parts(spark, sf0001):
    whole = os.path.join(sf0001, "app_events.parquet")
    parts = os.path.join(tempfile.mkdtemp(prefix="events-"), "app_events.parquet")
    spark.read.parquet(whole).repartition(3).write.parquet(parts)
    empty = os.path.join(tempfile.mkdtemp(prefix="events-"), "app_events.parquet")
    spark.read.parquet(whole).limit(0).write.parquet(empty)
    for stream in (streams.stream_cart_quantities, streams.stream_search_sessions):
        one, many, none = (
            stream(spark, path, TableStore(spark, tempfile.mkdtemp(prefix="store-"))) for path in (whole, parts, empty)
        )
        assert one.count() > 0 and none.count() == 0
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_day_without_valid_scrapes_is_emptied(spark, store):
    # Two invented scrapes; the second load of the day has no price.
    row = "'alfa' site, 'u' url, date'2022-05-01' day, {} regular, null current, null card, timestamp_ntz'2022-05-01 08:00:00' scraped_at"
    price = "cast({} as decimal(18,2))"
    loads = [spark.sql("select " + row.format(price.format(p))) for p in ("5", "null")]
    loads = [Sources(spark, None, {"competitor_scrapes": x}).competitor_scrapes for x in loads]
    assert ingest.ingest_competitor_scrapes(loads[0], store).count() == 1
    assert ingest.ingest_competitor_scrapes(loads[1], store).count() == 0


def test_stored_days_have_few_files(spark, sf0001, store):
    lines = Sources(spark, sf0001).order_lines.repartition(8)
    stored = ingest.ingest_order_lines(lines, store)
    assert len(stored.inputFiles()) <= stored.select("order_day").distinct().count()


def assert_same_report(stored, sources):
    built = rpt.pricing_comparison_report(sources).checkpoint()
    stored = stored.select(built.columns)
    assert stored.exceptAll(built).count() == 0 and built.exceptAll(stored).count() == 0


def files_by_day(report) -> dict:
    rows = report.select("order_day", F.input_file_name().alias("file")).distinct().collect()
    return {day: {r.file for r in rows if r.order_day == day} for day in {r.order_day for r in rows}}


def without_first(table, order: str):
    """The table without one of its rows."""
    first = table.orderBy(*[F.col(c).asc_nulls_last() for c in order.split()]).limit(1)
    return table.exceptAll(first)


def test_refresh_equals_a_full_build_after_changes_in_any_table(spark, sf0001, store):
    full = Sources(spark, sf0001)
    late = F.col("loaded_at") >= F.lit("2022-10-25 00:00:00").cast("timestamp_ntz")
    early = full.replace(order_lines=full.order_lines.where(~late), customer_tiers=full.customer_tiers.where("month != '2022-07-01'"))
    assert_same_report(publish.publish_pricing_report(early, store, "report"), early)
    first = publish.current_version(store, "report")

    # Another session knows nothing but the stored folders.
    later = spark.newSession()
    later.conf.set("spark.sql.session.timeZone", "UTC")
    later.conf.set("spark.sql.shuffle.partitions", "8")
    source, again = Sources(later, sf0001), TableStore(later, store.root)
    assert_same_report(publish.refresh_pricing_report_incremental(source, again, "report"), source)
    second = publish.current_version(again, "report")
    assert second != first

    # Nothing is new, so nothing is written.
    report = publish.refresh_pricing_report_incremental(source, again, "report")
    assert publish.current_version(again, "report") == second

    # Prices of one day change only that day's rows; all other days keep their files.
    day = report.where("alfa_current is not null or beta_current is not null").agg(F.min("order_day")).first()[0]
    before = files_by_day(report)
    full = full.replace(competitor_scrapes=full.competitor_scrapes.where(F.col("day") != F.lit(day)))
    after = files_by_day(publish.refresh_pricing_report_incremental(full, store, "report"))
    assert before.keys() == after.keys() and {d for d in before if before[d] != after[d]} == {day}

    sold = full.order_lines.groupBy("sold_sku").count().orderBy(F.desc("count"), "sold_sku").first()["sold_sku"]
    ours = F.col("sku") == sold
    changes = {
        "products": full.products.withColumn("brand", F.when(ours, "NEW").otherwise(F.col("brand"))),
        "pack_components": without_first(full.pack_components.distinct(), "pack_sku component_sku"),
        "promotions": full.promotions.where("day != '2022-06-15'"),
        "stock_daily": full.stock_daily.where("day != '2022-05-10'"),
        "cost_changes": full.cost_changes.where(~ours | (F.col("registered_at") < F.lit("2022-06-01").cast("timestamp_ntz"))),
        "curated_links": without_first(full.curated_links.distinct(), "sku url"),
        "competitor_scrapes": full.competitor_scrapes.where("day != '2022-08-01'"),
        "product_matches": without_first(full.product_matches.where("score is not null").distinct(), "sku url"),
        "app_events": full.app_events.where("event_date != '2022-10-20'"),
        "sku_catalog": without_first(full.sku_catalog.where("company = 'CASAPE'").distinct(), "sku description"),
    }
    for tables in (["products", "app_events", "sku_catalog"], ["pack_components", "promotions", "stock_daily"],
                   ["cost_changes", "curated_links", "competitor_scrapes", "product_matches"]):
        full = full.replace(**{t: changes[t] for t in tables})
        assert_same_report(publish.refresh_pricing_report_incremental(full, store, "report"), full)


def test_first_report_is_stored_once(spark, sf0001, store, monkeypatch):
    """Without earlier rows to compare with, no second copy of the report or of the rolled-up lines is kept."""
    frame, kept = type(spark.range(1)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **k: kept.append(set(self.columns)) or checkpoint(self, *a, **k))
    report = publish.refresh_pricing_report_incremental(Sources(spark, sf0001), store, "report")
    assert report.count() > 0
    assert kept and not [x for x in kept if "estimated_searches" in x and "order_day" in x or "item_pack_sku" in x]


def test_order_lines_cross_the_network_by_all_their_columns(spark, sf001):
    plan = _plan(PricingPipeline(Sources(spark, sf001)).rolled_lines).splitlines()
    for line, below in zip(plan, plan[1:]):
        if "hashpartitioning(order_day" in line:
            assert "partial_sum" in below


def test_preview_reads_the_stored_prices(spark, sf0001):
    stored = jobs.competitor_daily_prices(spark, sf0001)
    preview = jobs.preview_rows(spark, sf0001)
    assert set(preview.inputFiles()) <= set(stored.inputFiles()) and preview.count() == min(100, stored.count())


def test_earlier_report_describes_products_from_the_second_master(spark, sf0001):
    src = Sources(spark, sf0001)
    none = src.replace(products=src.products.limit(0))
    found = rpt.pricing_comparison_basic_report(none).where("brand is not null").select("sku", "brand").distinct()
    master = src.products_fallback.select(F.col("sku").cast("string"), "brand")
    assert found.count() > 0 and found.exceptAll(master).count() == 0


def test_history_of_the_best_seller_has_rows(spark, sf0001):
    history = jobs.sku_history(spark, sf0001)
    assert history.count() > 0 and history.select("sku").distinct().count() == 1


def test_large_tier_table_path_gives_the_same_daily_sales(spark, sf001):
    default = PricingPipeline(Sources(spark, sf001)).daily
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        shuffled = PricingPipeline(Sources(spark, sf001)).daily
        assert "SortMergeJoin" in _plan(shuffled)
        assert default.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(default).count() == 0
    finally:
        for k in settings:
            spark.conf.unset(k)


@pytest.mark.parametrize("name", ["tag_search_promos", "search_promo_share", "top_searched_products", "daily_sales"])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    base = getattr(jobs, name)(spark, sf001).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        other = getattr(jobs, name)(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(repr, base)) == sorted(map(repr, other))
