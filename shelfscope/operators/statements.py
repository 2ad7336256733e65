"""The report's queries restated as plain SQL (DuckDB dialect) over the raw tables.

Each constant is a self-contained query naming the raw tables directly. The
statements follow the documented rules row by row (at order-line level, with
correlated lookups and a band self-join for the look-back), which is a
different route from the Spark plans; the tests run both and compare. Money
is rounded from whole cents with ``_hu`` (half away from zero), so both sides
round the same exact values.
"""

from __future__ import annotations


def _hu(num: str, den: str) -> str:
    """SQL for ``num / den`` rounded half away from zero, both whole numbers; NULL when den is 0."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)"
    )


def _c(amount: str) -> str:
    """An amount with 2 decimals as whole cents."""
    return f"CAST(round(({amount}) * 100) AS HUGEINT)"


def _m(cents: str) -> str:
    return f"CAST(CAST(({cents}) AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _norm(x: str) -> str:
    return f"""regexp_replace(upper(strip_accents(trim({x}))), '[^A-Za-z0-9 "]', '', 'g')"""


SCOPED = """scoped AS (
  SELECT DISTINCT order_id, created_at, sold_sku, item_pack_sku, category, description, reseller_id, facility,
         country, status, coupon, quantity, gross_value, net_value, loaded_at, CAST(created_at AS DATE) AS order_day
  FROM order_lines
  WHERE country = 'PE' AND (facility IS NULL OR facility = 'LIMA') AND status IS NOT NULL AND status <> 'CANCEL'
    AND CAST(created_at AS DATE) >= DATE '2021-11-01')"""

PROMO_ALL = """prim AS (
  SELECT DISTINCT day, country, state, sku, campaign, regular_price FROM promotions
  WHERE feed = 'primary' AND state IN ('LIMA', 'TJL')
    AND lower(sku) NOT LIKE '%nuevo%' AND lower(sku) NOT LIKE '%crear%'),
promo_rows AS (
  SELECT 'primary' AS feed, day, country, state, sku, campaign, regular_price FROM prim
  UNION ALL
  SELECT feed, day, country, state, sku, campaign, regular_price FROM promotions WHERE feed = 'secondary')"""

DEDUPED = """deduped AS (
  SELECT feed, day, state, sku, campaign, regular_price FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, day, state, sku
                                 ORDER BY campaign ASC NULLS LAST, regular_price ASC NULLS LAST) AS rn
    FROM promo_rows WHERE country = 'PE') WHERE rn = 1)"""

DEDUPED_AS_WRITTEN = """deduped AS (
  SELECT feed, day, state, sku, campaign,
         CASE WHEN feed = 'secondary' THEN CAST(round(regular_price, 0) AS DECIMAL(18,2)) ELSE regular_price END
           AS regular_price
  FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, day, state, sku
                                 ORDER BY campaign ASC NULLS LAST, regular_price ASC NULLS LAST) AS rn
    FROM promo_rows WHERE country = 'PE') WHERE rn = 1)"""

FEED_LOOKUP = """feed_look AS (
  SELECT feed, day, st, sku, campaign, regular_price FROM (
    SELECT feed, day, lower(state) AS st, sku, campaign, regular_price,
           row_number() OVER (PARTITION BY feed, day, lower(state), sku
                              ORDER BY campaign ASC NULLS LAST, regular_price ASC NULLS LAST) AS rn
    FROM deduped) WHERE rn = 1)"""

PROMO_LINES = """promo_lines AS (
  SELECT l.*,
         CASE WHEN coalesce(p.campaign, s.campaign) IS NOT NULL THEN 1 ELSE 0 END AS in_promo,
         coalesce(p.campaign, s.campaign, 'sin_promo') AS campaign,
         coalesce(p.regular_price, s.regular_price) AS regular_price,
         p.regular_price AS primary_price, s.regular_price AS secondary_price
  FROM scoped l
  LEFT JOIN feed_look p ON p.feed = 'primary' AND p.day = l.order_day
       AND p.sku = coalesce(l.item_pack_sku, l.sold_sku) AND p.st = lower(l.facility)
  LEFT JOIN feed_look s ON s.feed = 'secondary' AND s.day = l.order_day
       AND s.sku = coalesce(l.item_pack_sku, l.sold_sku) AND s.st = lower(l.facility))"""

INTERVALS = """cost_rows AS (SELECT DISTINCT sku, registered_at, cost, tax FROM cost_changes WHERE facility = 'LIMA'),
intervals AS (
  SELECT sku, registered_at, cost, tax,
         CASE WHEN row_number() OVER w = 1 THEN DATE '2021-01-01' ELSE CAST(registered_at AS DATE) END AS valid_from,
         coalesce(CAST(lead(CAST(registered_at AS DATE)) OVER w AS DATE) - 1, DATE '2022-11-01') AS valid_to
  FROM cost_rows
  WINDOW w AS (PARTITION BY sku ORDER BY registered_at ASC, cost ASC NULLS FIRST, tax ASC NULLS FIRST))"""

COST_LINES = """cost_pick AS (
  SELECT k.sold_sku, k.order_day, arg_max(i.cost, i.registered_at) AS unit_cost
  FROM (SELECT DISTINCT sold_sku, order_day FROM scoped) k
  JOIN intervals i ON i.sku = k.sold_sku AND k.order_day BETWEEN i.valid_from AND i.valid_to
  GROUP BY k.sold_sku, k.order_day)"""

SEGMENT = """wholesale AS (
  SELECT reseller_id, month, bool_or(coalesce(tier LIKE 'mayorista%', false)) AS is_w
  FROM customer_tiers GROUP BY reseller_id, month)"""

PACKS = """packs AS (SELECT DISTINCT pack_sku, component_sku, qty, is_combo FROM pack_components)"""

UNIT_ROWS = """unit_rows AS (
  SELECT l.*,
         coalesce(c.component_sku, l.sold_sku) AS sku,
         c.qty AS component_qty,
         CASE WHEN c.pack_sku IS NOT NULL OR l.item_pack_sku IS NOT NULL THEN 1 ELSE 0 END AS is_pack,
         CAST(coalesce(c.is_combo, p.is_combo, 0) AS INTEGER) AS is_combo,
         CAST(coalesce(c.qty, p.qty, 1) AS BIGINT) AS pack_factor,
         l.quantity * coalesce(c.qty, 1) AS units
  FROM promo_lines l
  LEFT JOIN packs c ON c.pack_sku = l.sold_sku
  LEFT JOIN packs p ON p.pack_sku = l.item_pack_sku)"""

FULL_ROWS = """stock_rows AS (SELECT DISTINCT * FROM stock_daily),
stock_flags AS (
  SELECT day, sku, facility, max(CASE WHEN nbo IS NOT NULL THEN 1 ELSE 0 END) AS is_nbo, min(abc_class) AS abc_class
  FROM stock_rows GROUP BY day, sku, facility),
full_rows AS (
  SELECT u.order_day, u.sku, u.sold_sku,
         coalesce(m.category, u.category) AS category, coalesce(m.description, u.description) AS description,
         m.family, m.brand,
         CASE WHEN w.is_w THEN 'Mayorista' ELSE 'No Mayorista' END AS segment,
         u.in_promo, u.campaign, coalesce(f.is_nbo, 0) AS is_nbo, f.abc_class, u.is_pack, u.is_combo, u.pack_factor,
         u.regular_price, u.primary_price, u.secondary_price, u.units,
         cp.unit_cost * u.quantity AS line_cost,
         CASE WHEN u.coupon LIKE 'POC-MAY-%' OR u.coupon LIKE 'MAY-%' OR u.coupon LIKE 'POC-FAV-%' OR u.coupon LIKE 'FAV-%'
              THEN u.net_value ELSE u.gross_value END AS line_revenue,
         u.gross_value, u.net_value
  FROM unit_rows u
  LEFT JOIN products m ON m.sku = u.sku
  LEFT JOIN wholesale w ON w.reseller_id = u.reseller_id AND w.month = date_trunc('month', u.order_day)
  LEFT JOIN stock_flags f ON f.day = u.order_day AND f.sku = u.sku AND f.facility = u.facility
  LEFT JOIN cost_pick cp ON cp.sold_sku = u.sold_sku AND cp.order_day = u.order_day)"""

GROUP_KEYS = (
    "order_day, sku, sold_sku, category, description, family, brand, segment, in_promo, campaign, is_nbo, "
    "abc_class, is_pack, is_combo, pack_factor, regular_price, primary_price, secondary_price"
)

DAILY = f"""daily AS (
  SELECT {GROUP_KEYS},
         CAST(sum(units) AS BIGINT) AS units, CAST(sum(line_cost) AS DECIMAL(18,2)) AS cost,
         CAST(sum(line_revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(gross_value) AS DECIMAL(18,2)) AS gross,
         CAST(sum(net_value) AS DECIMAL(18,2)) AS net
  FROM full_rows GROUP BY ALL)"""

MONTHLY = f"""monthly AS (
  SELECT sku, month,
         CASE WHEN u = 0 THEN 0 ELSE {_m(_hu('r', 'u'))} END AS month_price,
         CASE WHEN u = 0 THEN 0 ELSE {_m(_hu('c', 'u'))} END AS month_cost
  FROM (
    SELECT sku, CAST(date_trunc('month', order_day) AS DATE) AS month,
           sum(CASE WHEN is_pack = 0 THEN {_c('coalesce(revenue, 0)')} ELSE 0 END) AS r,
           sum(CASE WHEN is_pack = 0 THEN {_c('coalesce(cost, 0)')} ELSE 0 END) AS c,
           sum(CASE WHEN is_pack = 0 THEN coalesce(units, 0) ELSE 0 END) AS u
    FROM daily GROUP BY ALL))"""

ALLOCATED = f"""weighted AS (
  SELECT d.*, mo.month_price, mo.month_cost,
         {_c('mo.month_price')} * d.pack_factor AS w, {_c('mo.month_cost')} * d.pack_factor AS wc
  FROM daily d LEFT JOIN monthly mo ON mo.sku IS NOT DISTINCT FROM d.sku
       AND mo.month = CAST(date_trunc('month', d.order_day) AS DATE)),
totals AS (
  SELECT *, sum(w) OVER g AS tw, sum(wc) OVER g AS twc FROM weighted
  WINDOW g AS (PARTITION BY sold_sku, order_day, segment)),
allocated AS (
  SELECT *,
    CASE WHEN is_combo = 1 THEN (CASE WHEN tw = 0 THEN 0.0 ELSE CAST(w AS DOUBLE) / CAST(tw AS DOUBLE) END) ELSE 1.0 END
      AS ratio,
    CASE WHEN is_combo = 1 THEN (CASE WHEN twc = 0 THEN 0.0 ELSE CAST(wc AS DOUBLE) / CAST(twc AS DOUBLE) END) ELSE 1.0 END
      AS cost_ratio,
    CASE WHEN is_combo = 1 THEN (CASE WHEN revenue IS NOT NULL AND tw = 0 THEN 0 ELSE {_m(_hu(_c('revenue') + ' * w', 'tw'))} END)
         ELSE revenue END AS allocated_revenue,
    CASE WHEN is_combo = 1 THEN (CASE WHEN cost IS NOT NULL AND twc = 0 THEN 0 ELSE {_m(_hu(_c('cost') + ' * wc', 'twc'))} END)
         ELSE cost END AS allocated_cost
  FROM totals)"""


def _priced(discount_against_net: bool) -> str:
    # Regular unit price in cents as the fraction rn / rd.
    if discount_against_net:
        net_c = _hu(_c("net"), "units")
        discount = _m(_hu(f"rn - ({net_c}) * rd", "rd"))
        discount_value = _m(f"({_c('regular_price')} - ({net_c})) * units")
    else:
        discount = _m(_hu("rn - up_c * rd", "rd"))
        discount_value = f"CAST(({_m(_hu('rn - up_c * rd', 'rd'))}) * units AS DECIMAL(18,2))"
    return f"""fractions AS (
  SELECT *,
    CASE WHEN in_promo = 1 THEN
           (CASE WHEN regular_price IS NULL THEN NULL
                 WHEN pack_factor = 0 OR (is_combo = 1 AND tw = 0) THEN 0
                 WHEN is_combo = 1 THEN {_c('regular_price')} * w
                 ELSE {_c('regular_price')} END)
         ELSE up_c END AS rn,
    CASE WHEN in_promo = 1 THEN
           (CASE WHEN pack_factor = 0 OR (is_combo = 1 AND tw = 0) THEN 1
                 WHEN is_combo = 1 THEN tw * pack_factor ELSE pack_factor END)
         ELSE 1 END AS rd
  FROM (SELECT *, {_hu(_c('allocated_revenue'), 'units')} AS up_c FROM allocated)),
priced AS (
  SELECT *,
    {_m('up_c')} AS unit_price,
    {_m(_hu(_c('allocated_cost'), 'units'))} AS unit_cost,
    CAST(rn AS DOUBLE) / (CAST(rd AS DOUBLE) * 100.0) AS regular_unit_price,
    {_m(_hu('rn * units', 'rd'))} AS regular_revenue,
    {discount} AS discount,
    {discount_value} AS discount_value
  FROM fractions)"""


PRICED = _priced(False)
PRICED_AS_WRITTEN = _priced(True)

SIM_ORDER = (
    "order_day, sold_sku, category, description, family, brand, in_promo, campaign, is_nbo, abc_class, is_pack, "
    "is_combo, pack_factor, regular_price, primary_price, secondary_price"
)
SIM_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in SIM_ORDER.split(", "))

SIMULATED = f"""simulated AS (
  SELECT *,
    coalesce(
      CAST(last_value(CASE WHEN in_promo = 0 AND unit_price IS NOT NULL THEN unit_price END IGNORE NULLS)
           OVER (PARTITION BY sku, segment ORDER BY {SIM_ORDER_SQL}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS DOUBLE),
      CAST(first_value(CASE WHEN in_promo = 0 AND unit_price IS NOT NULL THEN unit_price END IGNORE NULLS)
           OVER (PARTITION BY sku, segment ORDER BY {SIM_ORDER_SQL}
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS DOUBLE),
      regular_unit_price) AS simulated_price
  FROM priced)"""

ECONOMICS_CTES = (SCOPED, PROMO_ALL, DEDUPED, FEED_LOOKUP, PROMO_LINES, INTERVALS, COST_LINES, SEGMENT, PACKS,
                  UNIT_ROWS, FULL_ROWS, DAILY, MONTHLY, ALLOCATED)


def _lookback(per_series: bool) -> str:
    """Band self-join look-back: latest day in the window, largest value on that day."""
    pick = """
    (SELECT {agg} FROM priced b
      WHERE b.sku = a.sku AND b.segment = a.segment AND b.is_pack = a.is_pack AND b.is_combo = a.is_combo
        AND b.{v} IS NOT NULL AND b.order_day BETWEEN a.order_day - 60 AND {upper}
      )"""

    def best(v: str, upper: str) -> str:
        day = pick.format(agg="max(b.order_day)", v=v, upper=upper)
        return f"""(SELECT max(c.{v}) FROM priced c WHERE c.sku = a.sku AND c.segment = a.segment
                    AND c.is_pack = a.is_pack AND c.is_combo = a.is_combo AND c.{v} IS NOT NULL
                    AND c.order_day = {day})""", day

    week_upper = "a.order_day - 7"
    month_upper = "CAST(a.order_day - INTERVAL 1 MONTH AS DATE)"
    cols = []
    for v, out in (("unit_price", "price"), ("unit_cost", "cost")):
        for upper, suffix in ((week_upper, "lw"), (month_upper, "lm")):
            value, day = best(v, upper)
            cols.append(f"{value} AS {out}_{suffix}")
            cols.append(f"{day} AS {out}_{suffix}_day")
    base = f"""series_days AS (
  SELECT DISTINCT sku, segment, is_pack, is_combo, order_day FROM priced WHERE sku IS NOT NULL),
picked AS (
  SELECT a.*, {', '.join(cols)} FROM series_days a)"""
    if not per_series:
        return base + """,
lookback AS (SELECT sku, segment, is_pack, is_combo, order_day, price_lw, price_lm, cost_lw, cost_lm FROM picked)"""
    outs = [f"max({name}_day) OVER s AS {name}_maxday" for name in ("price_lw", "price_lm", "cost_lw", "cost_lm")]
    return base + f""",
series_pick AS (
  SELECT *, {', '.join(outs)} FROM picked WINDOW s AS (PARTITION BY sku, segment, is_pack, is_combo)),
lookback AS (
  SELECT sku, segment, is_pack, is_combo, order_day,
    (SELECT max(p2.price_lw) FROM picked p2 WHERE p2.sku = q.sku AND p2.segment = q.segment AND p2.is_pack = q.is_pack
       AND p2.is_combo = q.is_combo AND p2.price_lw_day = q.price_lw_maxday) AS price_lw,
    (SELECT max(p2.price_lm) FROM picked p2 WHERE p2.sku = q.sku AND p2.segment = q.segment AND p2.is_pack = q.is_pack
       AND p2.is_combo = q.is_combo AND p2.price_lm_day = q.price_lm_maxday) AS price_lm,
    (SELECT max(p2.cost_lw) FROM picked p2 WHERE p2.sku = q.sku AND p2.segment = q.segment AND p2.is_pack = q.is_pack
       AND p2.is_combo = q.is_combo AND p2.cost_lw_day = q.cost_lw_maxday) AS cost_lw,
    (SELECT max(p2.cost_lm) FROM picked p2 WHERE p2.sku = q.sku AND p2.segment = q.segment AND p2.is_pack = q.is_pack
       AND p2.is_combo = q.is_combo AND p2.cost_lm_day = q.cost_lm_maxday) AS cost_lm
  FROM series_pick q)"""


# ------------------------------------------------------------------ order-line queries

SCOPE_ORDER_LINES = _with(SCOPED) + "SELECT * FROM scoped"

SCOPE_PROMOS = _with(PROMO_ALL) + "SELECT * FROM prim"

DEDUPE_PROMOS = _with(PROMO_ALL, DEDUPED) + "SELECT * FROM deduped"

DEDUPE_PROMOS_AS_WRITTEN = _with(PROMO_ALL, DEDUPED_AS_WRITTEN) + "SELECT * FROM deduped"

EXPLODE_PACKS = _with(SCOPED, PACKS) + """
SELECT l.order_id, l.order_day, l.sold_sku, l.item_pack_sku, coalesce(c.component_sku, l.sold_sku) AS sku,
       c.qty AS component_qty,
       CASE WHEN c.pack_sku IS NOT NULL OR l.item_pack_sku IS NOT NULL THEN 1 ELSE 0 END AS is_pack,
       CAST(coalesce(c.is_combo, p.is_combo, 0) AS INTEGER) AS is_combo,
       CAST(coalesce(c.qty, p.qty, 1) AS BIGINT) AS pack_factor,
       l.quantity * coalesce(c.qty, 1) AS units
FROM scoped l LEFT JOIN packs c ON c.pack_sku = l.sold_sku LEFT JOIN packs p ON p.pack_sku = l.item_pack_sku"""

ENRICH_PRODUCTS = _with(SCOPED, PACKS) + """
SELECT l.order_id, l.order_day, l.sold_sku, coalesce(c.component_sku, l.sold_sku) AS sku,
       coalesce(m.category, l.category) AS category, coalesce(m.description, l.description) AS description,
       m.family, m.brand
FROM scoped l LEFT JOIN packs c ON c.pack_sku = l.sold_sku LEFT JOIN packs p ON p.pack_sku = l.item_pack_sku
LEFT JOIN products m ON m.sku = coalesce(c.component_sku, l.sold_sku)"""

ASSIGN_SEGMENT = _with(SCOPED) + """
SELECT l.order_id, l.order_day, l.sold_sku, l.reseller_id,
       CASE WHEN EXISTS (SELECT 1 FROM customer_tiers t WHERE t.reseller_id = l.reseller_id
                         AND t.month = date_trunc('month', l.order_day) AND t.tier LIKE 'mayorista%')
            THEN 'Mayorista' ELSE 'No Mayorista' END AS segment
FROM scoped l"""

ATTACH_PROMOS = _with(SCOPED, PROMO_ALL, DEDUPED, FEED_LOOKUP, PROMO_LINES) + """
SELECT order_id, order_day, sold_sku, item_pack_sku, in_promo, campaign, regular_price, primary_price, secondary_price
FROM promo_lines"""

ATTACH_STOCK_FLAGS = _with(SCOPED, PACKS) + """
, units AS (
  SELECT l.order_id, l.order_day, coalesce(c.component_sku, l.sold_sku) AS sku, l.facility
  FROM scoped l LEFT JOIN packs c ON c.pack_sku = l.sold_sku LEFT JOIN packs p ON p.pack_sku = l.item_pack_sku)
SELECT u.*,
  CASE WHEN EXISTS (SELECT 1 FROM stock_daily s WHERE s.day = u.order_day AND s.sku = u.sku AND s.facility = u.facility
                    AND s.nbo IS NOT NULL) THEN 1 ELSE 0 END AS is_nbo,
  (SELECT min(s.abc_class) FROM stock_daily s WHERE s.day = u.order_day AND s.sku = u.sku AND s.facility = u.facility)
    AS abc_class
FROM units u"""

COUPON_AWARE_REVENUE = _with(SCOPED) + """
SELECT order_day, sold_sku,
       CAST(sum(CASE WHEN coupon LIKE 'POC-MAY-%' OR coupon LIKE 'MAY-%' OR coupon LIKE 'POC-FAV-%'
                       OR coupon LIKE 'FAV-%' THEN net_value ELSE gross_value END) AS DECIMAL(18,2)) AS revenue,
       count(*) AS lines
FROM scoped GROUP BY order_day, sold_sku"""

COST_VALIDITY_INTERVALS = _with(INTERVALS) + "SELECT * FROM intervals"

ATTACH_COST = _with(SCOPED, INTERVALS, COST_LINES) + """
SELECT l.order_id, l.order_day, l.sold_sku, l.quantity, cp.unit_cost,
       CAST(cp.unit_cost * l.quantity AS DECIMAL(18,2)) AS line_cost
FROM scoped l LEFT JOIN cost_pick cp ON cp.sold_sku = l.sold_sku AND cp.order_day = l.order_day"""

DAILY_SALES = _with(*ECONOMICS_CTES[:-2]) + "SELECT * FROM daily"

NET_UNIT_METRICS = _with(*ECONOMICS_CTES[:-2]) + f"""
, m AS (SELECT *, {_m(_hu(_c('net'), 'units'))} AS net_price FROM daily)
SELECT order_day, sku, sold_sku, segment, campaign, pack_factor, is_pack, is_combo, net_price,
       CAST(round(net_price * 0.92, 2) AS DECIMAL(18,2)) AS implicit_price,
       gross AS gross_r, net AS net_r,
       CAST(regular_price * units AS DECIMAL(18,2)) AS regular_value,
       CAST(regular_price - net_price AS DECIMAL(18,2)) AS net_discount,
       CAST((regular_price - net_price) * units AS DECIMAL(18,2)) AS net_discount_value
FROM m"""

MONTHLY_STANDALONE_PRICE = _with(*ECONOMICS_CTES[:-1]) + "SELECT * FROM monthly"

ALLOCATE_COMBOS = _with(*ECONOMICS_CTES) + """
SELECT order_day, sku, sold_sku, segment, campaign, is_pack, is_combo, pack_factor, units, revenue, ratio,
       allocated_revenue, cost_ratio, allocated_cost FROM allocated"""

PRICED_COLUMNS = (
    "order_day, sku, sold_sku, segment, is_pack, is_combo, in_promo, units, unit_price, unit_cost, "
    "regular_unit_price, regular_revenue, discount, discount_value"
)

REGULAR_PRICE_AND_DISCOUNT = _with(*ECONOMICS_CTES, PRICED) + f"SELECT {PRICED_COLUMNS} FROM priced"

REGULAR_PRICE_AND_DISCOUNT_AS_WRITTEN = _with(*ECONOMICS_CTES, PRICED_AS_WRITTEN) + f"SELECT {PRICED_COLUMNS} FROM priced"

SIMULATE_REGULAR_PRICE = _with(*ECONOMICS_CTES, PRICED, SIMULATED) + """
SELECT order_day, sku, sold_sku, segment, in_promo, units, unit_price, simulated_price,
       simulated_price * CAST(units AS DOUBLE) AS simulated_revenue
FROM simulated"""

PRIOR_PERIOD_VALUES = _with(*ECONOMICS_CTES, PRICED, _lookback(False)) + "SELECT * FROM lookback"

PRIOR_PERIOD_VALUES_AS_WRITTEN = _with(*ECONOMICS_CTES, PRICED, _lookback(True)) + "SELECT * FROM lookback"

VALUE_AT_PRIOR_PRICES = _with(*ECONOMICS_CTES, PRICED, _lookback(False)) + """
SELECT p.order_day, p.sku, p.sold_sku, p.segment, p.is_pack, p.is_combo, p.units, lb.price_lw, lb.price_lm,
       CAST(lb.price_lw * p.units AS DECIMAL(18,2)) AS revenue_at_lw,
       CAST(lb.price_lm * p.units AS DECIMAL(18,2)) AS revenue_at_lm,
       CAST(lb.cost_lw * p.units AS DECIMAL(18,2)) AS cost_at_lw,
       CAST(lb.cost_lm * p.units AS DECIMAL(18,2)) AS cost_at_lm
FROM priced p JOIN lookback lb ON lb.sku = p.sku AND lb.segment = p.segment AND lb.is_pack = p.is_pack
  AND lb.is_combo = p.is_combo AND lb.order_day = p.order_day"""

# ------------------------------------------------------------------ competitor queries

CANDIDATES = """candidates AS (
  SELECT DISTINCT sku, description, their_sku, their_description, url, score FROM product_matches
  WHERE score IS NOT NULL),
no_components AS (
  SELECT * FROM candidates c WHERE NOT EXISTS (SELECT 1 FROM pack_components p WHERE p.component_sku = c.sku)),
eligible AS (
  SELECT DISTINCT c.*, CASE WHEN c.url LIKE '%alfamarket%' THEN 'Alfa' ELSE 'Beta' END AS competitor
  FROM no_components c
  WHERE c.sku IN (SELECT sku FROM products WHERE status IS NOT NULL AND status NOT IN ('YAPA', 'PACK'))
    AND c.description NOT LIKE '%YAPA%' AND c.description NOT LIKE '%+%'
    AND (c.description NOT LIKE '%PACK%' OR c.description LIKE '%DOYPACK%')),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(length(description) - length(their_description) AS INTEGER) AS diff,
           row_number() OVER (PARTITION BY sku ORDER BY length(description) - length(their_description), url,
                              their_sku, score DESC, their_description, description) AS rn
    FROM eligible) WHERE rn = 1)"""

LINKED = """scrape_rows AS (SELECT DISTINCT * FROM competitor_scrapes),
linked AS (
  SELECT l.sku, l.description, l.competitor, l.url, s.day, s.regular, s.current, s.card
  FROM (SELECT DISTINCT sku, description, competitor, url FROM curated_links) l
  LEFT JOIN scrape_rows s ON (s.site = 'alfa' AND s.url = l.url) OR (s.site = 'beta' AND s.url || '/' = l.url))"""

MATCHED_ROWS = """matched_rows AS (
  SELECT b.sku, s.day, b.competitor, s.regular, s.current, s.card
  FROM best b JOIN scrape_rows s ON s.url = b.url)"""


def _pivot(source: str, copy_card: bool = False) -> str:
    beta_card = "max(CASE WHEN competitor = 'Alfa' THEN card END)" if copy_card else (
        "max(CASE WHEN competitor = 'Beta' THEN card END)"
    )
    return f"""SELECT sku, day,
  max(CASE WHEN competitor = 'Alfa' THEN regular END) AS alfa_regular,
  max(CASE WHEN competitor = 'Alfa' THEN current END) AS alfa_current,
  max(CASE WHEN competitor = 'Alfa' THEN card END) AS alfa_card,
  max(CASE WHEN competitor = 'Beta' THEN regular END) AS beta_regular,
  max(CASE WHEN competitor = 'Beta' THEN current END) AS beta_current,
  {beta_card} AS beta_card
FROM ({source}) x WHERE day IS NOT NULL GROUP BY sku, day"""


UNION_MATCH_CANDIDATES = _with(CANDIDATES) + "SELECT * FROM candidates"
EXCLUDE_PACK_COMPONENTS = _with(CANDIDATES) + "SELECT * FROM no_components"
LABEL_COMPETITOR = """
SELECT DISTINCT url, CASE WHEN url LIKE '%alfamarket%' THEN 'Alfa' ELSE 'Beta' END AS competitor
FROM product_matches WHERE url IS NOT NULL"""
ELIGIBLE_MATCHES = _with(CANDIDATES) + "SELECT * FROM eligible"
BEST_MATCH = _with(CANDIDATES) + "SELECT * FROM best"
LINK_SCRAPED_PRICES = _with(LINKED) + "SELECT * FROM linked"
PIVOT_COMPETITOR_PRICES = _with(LINKED) + _pivot("SELECT sku, day, competitor, regular, current, card FROM linked")
PIVOT_COMPETITOR_PRICES_AS_WRITTEN = _with(LINKED) + _pivot(
    "SELECT sku, day, competitor, regular, current, card FROM linked", copy_card=True
)
MATCHED_COMPETITOR_PRICES = _with(CANDIDATES, LINKED, MATCHED_ROWS) + _pivot("SELECT * FROM matched_rows")
PRICES = """prices AS (""" + _pivot(
    "SELECT sku, day, competitor, regular, current, card FROM linked UNION ALL SELECT * FROM matched_rows"
) + ")"
COMPETITOR_DAILY_PRICES = _with(CANDIDATES, LINKED, MATCHED_ROWS, PRICES) + "SELECT * FROM prices"
PREVIEW_ROWS = COMPETITOR_DAILY_PRICES + " ORDER BY day, sku LIMIT 100"

PRICE_NAMES = ("alfa_regular", "alfa_current", "alfa_card", "beta_regular", "beta_current", "beta_card")
ATTACHED = """attached AS (
  SELECT p.*, """ + ", ".join(f"c.{n}" for n in PRICE_NAMES) + """
  FROM priced p LEFT JOIN prices c ON c.sku = p.sku AND c.day = p.order_day)"""
BANDED = """banded AS (
  SELECT * REPLACE (""" + ", ".join(
    f"CASE WHEN unit_price BETWEEN 0.5 * {n} AND 2 * {n} THEN {n} END AS {n}" for n in PRICE_NAMES
) + """) FROM attached)"""

ATTACH_COMPETITOR_PRICES = _with(*ECONOMICS_CTES, PRICED, CANDIDATES, LINKED, MATCHED_ROWS, PRICES, ATTACHED) + (
    "SELECT order_day, sku, sold_sku, segment, units, unit_price, discount, " + ", ".join(PRICE_NAMES) + " FROM attached"
)
PLAUSIBLE_COMPETITOR_PRICES = _with(
    *ECONOMICS_CTES, PRICED, CANDIDATES, LINKED, MATCHED_ROWS, PRICES, ATTACHED, BANDED
) + ("SELECT order_day, sku, sold_sku, segment, units, unit_price, discount, " + ", ".join(PRICE_NAMES) + " FROM banded")
COMPETITOR_REVENUE = _with(
    *ECONOMICS_CTES, PRICED, CANDIDATES, LINKED, MATCHED_ROWS, PRICES, ATTACHED, BANDED
) + (
    "SELECT order_day, sku, sold_sku, segment, units, "
    + ", ".join(f"CAST({n} * units AS DECIMAL(18,2)) AS {n}_revenue" for n in PRICE_NAMES)
    + " FROM banded"
)


def _index(c: str, kind: str) -> str:
    d = f"CAST({c}_regular - {c}_{kind} AS DECIMAL(18,2))"
    return f"CAST(1 - {_m(_hu(_c('discount') + ' * 100', _c(d)))} AS DECIMAL(18,2)) AS {c}_{kind}_index"


DISCOUNT_INDEX = _with(*ECONOMICS_CTES, PRICED, CANDIDATES, LINKED, MATCHED_ROWS, PRICES, ATTACHED, BANDED) + (
    "SELECT order_day, sku, sold_sku, segment, discount, "
    + ", ".join(
        f"CAST({c}_regular - {c}_{k} AS DECIMAL(18,2)) AS {c}_{k}_discount" for c in ("alfa", "beta") for k in ("current", "card")
    )
    + ", "
    + ", ".join(_index(c, k) for c in ("alfa", "beta") for k in ("current", "card"))
    + " FROM banded"
)

# ------------------------------------------------------------------ search queries

RECENT = """recent_search AS (
  SELECT DISTINCT * FROM app_events WHERE event_name = 'search'
    AND event_date BETWEEN DATE '2022-10-01' AND DATE '2022-10-31'),
recent_cart AS (
  SELECT DISTINCT * FROM app_events WHERE event_name = 'add_to_cart'
    AND event_date BETWEEN DATE '2022-10-01' AND DATE '2022-10-31')"""


def _param(name: str, col: str = "params") -> str:
    return (
        f"(CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' "
        f"THEN json_extract_string({col}, '$.{name}') END)"
    )


SEARCHES = f"""usable AS (
  SELECT *, {_param('ga_session_id')} AS session_id, {_norm(_param('search_term'))} AS term,
         CASE WHEN geo_country = 'Peru' AND geo_region = 'La Libertad' THEN 6
              WHEN geo_country = 'Peru' AND geo_region IS NOT NULL THEN 2 END AS facility_id
  FROM recent_search WHERE platform IN ('IOS', 'ANDROID')),
latest AS (
  SELECT session_id, platform, term, max(event_ts) AS event_ts
  FROM usable WHERE facility_id IS NOT NULL AND session_id IS NOT NULL AND term IS NOT NULL AND term <> ''
  GROUP BY ALL),
latest_fac AS (
  SELECT l.session_id, l.platform, l.term, l.event_ts, min(u.facility_id) AS facility_id
  FROM latest l JOIN usable u ON u.session_id = l.session_id AND u.platform = l.platform AND u.term = l.term
       AND u.event_ts = l.event_ts AND u.facility_id IS NOT NULL
  GROUP BY ALL),
final AS (
  SELECT session_id, event_ts, term, platform, facility_id FROM (
    SELECT *, lead(term) OVER (PARTITION BY session_id ORDER BY event_ts, term, platform) AS nxt FROM latest_fac)
  WHERE nxt IS NULL OR NOT (contains(nxt, term) OR contains(term, nxt)))"""

CARTS = f"""carts AS (
  SELECT {_param('ga_session_id')} AS session_id, event_ts,
         CASE WHEN platform IN ('IOS', 'ANDROID') THEN 'APP' ELSE platform END AS platform_group,
         trim(it.item_id) AS sku, upper(trim(it.item_name)) AS product, trim(it.quantity) AS quantity
  FROM (SELECT *, unnest(json_transform(items, '[{{"item_id":"VARCHAR","item_name":"VARCHAR","quantity":"VARCHAR"}}]')) AS it
        FROM recent_cart
        WHERE platform IS NOT NULL AND platform <> 'WEB' AND json_valid(items) AND json_type(items) = 'ARRAY'))"""

PAIRS = f"""catalog_products AS (
  SELECT DISTINCT sku, {_norm('description')} AS product FROM sku_catalog WHERE company = 'CASAPE'),
pairs AS (
  SELECT DISTINCT s.session_id, 'APP' AS platform, s.term, s.event_ts, s.facility_id, c.sku, k.product, c.quantity
  FROM final s JOIN carts c ON c.session_id = s.session_id JOIN catalog_products k ON k.sku = c.sku),
matched AS (SELECT * FROM pairs WHERE term <> '' AND product IS NOT NULL AND contains(product, term)),
term_counts AS (SELECT term, facility_id, count(*) AS term_count FROM matched GROUP BY ALL),
sku_qty AS (
  SELECT sku, facility_id, sum(try_cast(quantity AS BIGINT)) AS total_quantity FROM matched GROUP BY ALL),
apportion_base AS (
  SELECT DISTINCT m.term, t.term_count, m.sku, m.product, m.facility_id, q.total_quantity
  FROM matched m JOIN term_counts t ON t.term = m.term AND t.facility_id = m.facility_id
  JOIN sku_qty q ON q.sku = m.sku AND q.facility_id IS NOT DISTINCT FROM m.facility_id),
apportioned AS (
  SELECT term, facility_id, sku, product, term_count, total_quantity,
         {_m(_hu('total_quantity * 100', 'sum(total_quantity) OVER (PARTITION BY term)'))} AS share
  FROM apportion_base),
apportioned2 AS (SELECT *, CAST(term_count * share AS DECIMAL(18,2)) AS estimate FROM apportioned),
totals AS (
  SELECT product, sku, CAST(sum(estimate) AS DECIMAL(18,2)) AS estimated FROM apportioned2 GROUP BY ALL),
totals2 AS (
  SELECT *, CAST(CAST({_hu(_c('estimated') + ' * 10000', _c('sum(estimated) OVER ()'))} AS DECIMAL(38,0)) / 10000
                 AS DECIMAL(18,4)) AS share
  FROM totals),
ranked AS (
  SELECT *, CAST(sum(share) OVER (ORDER BY estimated DESC, sku ASC, product ASC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,4)) AS running_share
  FROM totals2),
pareto AS (
  SELECT * FROM ranked r WHERE NOT EXISTS (
    SELECT 1 FROM ranked r2 WHERE r2.running_share > 0.8 AND
      (r2.estimated > r.estimated OR (r2.estimated = r.estimated AND (r2.sku < r.sku OR (r2.sku = r.sku AND r2.product <= r.product))))))"""

SEARCH_CTES = (RECENT, SEARCHES, CARTS, PAIRS)

LATEST_SEARCH_PER_TERM = _with(*SEARCH_CTES) + "SELECT *, 'APP' AS platform_group FROM latest_fac"
DROP_REFINED_SEARCHES = _with(*SEARCH_CTES) + "SELECT * FROM final"
FLATTEN_CART_ITEMS = _with(*SEARCH_CTES) + "SELECT * FROM carts"
JOIN_SEARCH_TO_CART = _with(*SEARCH_CTES) + "SELECT * FROM pairs"
MATCH_TERMS_TO_PRODUCTS = _with(*SEARCH_CTES) + "SELECT * FROM matched"
COUNT_SEARCH_TERMS = _with(*SEARCH_CTES) + "SELECT * FROM term_counts"
APPORTION_SEARCHES = _with(*SEARCH_CTES) + (
    "SELECT term, facility_id, sku, product, term_count, total_quantity, share, estimate FROM apportioned2"
)
PRODUCT_SEARCH_TOTALS = _with(*SEARCH_CTES) + "SELECT * FROM totals2"
PARETO_CUT = _with(*SEARCH_CTES) + "SELECT * FROM pareto"
TOP_SEARCHED_PRODUCTS = _with(*SEARCH_CTES) + (
    "SELECT product, sku, 1 AS is_top_search, estimated AS estimated_searches FROM pareto"
)
TAGGED = """sec_promos AS (
  SELECT day, lower(state) AS st, sku, min(campaign) AS campaign FROM promotions WHERE feed = 'secondary' GROUP BY ALL),
tagged AS (
  SELECT p.session_id, p.term, p.event_ts, p.facility_id, p.sku, p.product, p.quantity, sp.campaign,
         CASE WHEN sp.campaign IS NOT NULL THEN 'Yes' ELSE 'No' END AS is_promo
  FROM pairs p LEFT JOIN sec_promos sp ON sp.day = CAST(timezone('UTC', p.event_ts) AS DATE) AND sp.sku = p.sku
    AND sp.st = lower(CASE WHEN p.facility_id = 6 THEN 'TRJ' ELSE 'LIMA' END))"""
TAG_SEARCH_PROMOS = _with(*SEARCH_CTES, TAGGED) + "SELECT * FROM tagged"
SEARCH_PROMO_SHARE = _with(*SEARCH_CTES, TAGGED) + """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, facility_id, count(*) AS pairs,
       sum(CASE WHEN is_promo = 'Yes' THEN 1 ELSE 0 END) AS promo_pairs,
       sum(CASE WHEN is_promo = 'Yes' THEN 1 ELSE 0 END) / count(*) AS promo_share
FROM tagged WHERE term <> '' AND product IS NOT NULL AND contains(product, term) GROUP BY ALL"""
SEARCH_DEMAND_BY_CATEGORY = _with(*SEARCH_CTES) + """
SELECT p.category, CAST(sum(a.estimate) AS DECIMAL(18,2)) AS estimated, count(DISTINCT a.term) AS terms,
       count(DISTINCT a.sku) AS skus
FROM apportioned2 a LEFT JOIN products p ON p.sku = a.sku GROUP BY p.category"""

UNMET_SEARCH_TERMS = _with(*SEARCH_CTES) + """
SELECT term, facility_id, count(*) AS searches, count(*) FILTER (NOT met) AS unmet,
       count(*) FILTER (NOT met) / count(*) AS unmet_share
FROM (SELECT f.term, f.facility_id, EXISTS (SELECT 1 FROM matched m WHERE m.session_id = f.session_id
             AND m.event_ts = f.event_ts AND m.term = f.term) AS met FROM final f) GROUP BY ALL"""

RECENT_EVENTS = _with(RECENT) + "SELECT * FROM recent_search"

NORMALIZE_TEXT = f"""
SELECT raw_term, {_norm('raw_term')} AS normalized FROM (
  SELECT DISTINCT {_param('search_term')} AS raw_term FROM app_events) WHERE raw_term IS NOT NULL"""

EXTRACT_EVENT_PARAMS = f"""
SELECT event_name, event_ts, params, {_param('ga_session_id')} AS session_id, {_param('search_term')} AS search_term
FROM (SELECT DISTINCT * FROM app_events)"""

CLASSIFY_APP_EVENTS = """
SELECT event_name, event_ts, platform,
       CASE WHEN platform IN ('IOS', 'ANDROID') THEN 'APP' ELSE platform END AS platform_group,
       CASE WHEN geo_country = 'Peru' AND geo_region = 'La Libertad' THEN 6
            WHEN geo_country = 'Peru' AND geo_region IS NOT NULL THEN 2 END AS facility_id,
       coalesce((event_name = 'search' AND platform IN ('IOS', 'ANDROID') AND geo_country = 'Peru'
                 AND geo_region IS NOT NULL)
                OR (event_name = 'add_to_cart' AND platform IS NOT NULL AND platform <> 'WEB'), false) AS usable,
       params
FROM (SELECT DISTINCT * FROM app_events)"""

FLAG_TOP_SEARCHED = _with(SCOPED, PACKS, *SEARCH_CTES) + """
, sold AS (
  SELECT DISTINCT coalesce(c.component_sku, l.sold_sku) AS sku
  FROM scoped l LEFT JOIN packs c ON c.pack_sku = l.sold_sku LEFT JOIN packs p ON p.pack_sku = l.item_pack_sku),
top AS (SELECT sku, max(estimated) AS est FROM pareto GROUP BY sku)
SELECT s.sku, CASE WHEN t.sku IS NOT NULL THEN 1 ELSE 0 END AS is_top_search,
       CAST(t.est AS DECIMAL(18,2)) AS estimated_searches
FROM sold s LEFT JOIN top t ON t.sku = s.sku WHERE s.sku IS NOT NULL"""

# ------------------------------------------------------------------ quality and analytics

LATE_ORDER_LINES_BY_DAY = """
SELECT CAST(created_at AS DATE) AS order_day, count(*) AS lines,
       sum(CASE WHEN CAST(loaded_at AS DATE) >= CAST(created_at AS DATE) + 2 THEN 1 ELSE 0 END) AS late_lines,
       max(CAST(loaded_at AS DATE)) AS last_load_day
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1"""

ORPHAN_SOLD_SKUS = """
SELECT l.sold_sku,
       CASE WHEN m.sku IS NULL THEN 'no_master' ELSE 'no_components' END AS reason,
       count(*) AS lines, CAST(sum(l.gross_value) AS DECIMAL(18,2)) AS gross
FROM (SELECT DISTINCT * FROM order_lines WHERE sold_sku IS NOT NULL) l
LEFT JOIN products m ON m.sku = l.sold_sku
WHERE m.sku IS NULL OR (m.status = 'PACK' AND l.sold_sku NOT IN (SELECT pack_sku FROM pack_components
                                                                   WHERE pack_sku IS NOT NULL))
GROUP BY 1, 2"""


def _quality(table: str, first: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows, "
        f"(SELECT count(*) FROM {table} WHERE {first} IS NULL) AS null_first"
    )


SOURCE_QUALITY_SUMMARY = "\nUNION ALL\n".join(
    _quality(t, f)
    for t, f in (
        ("order_lines", "order_id"), ("customer_tiers", "reseller_id"), ("app_events", "event_name"),
        ("products", "sku"), ("pack_components", "pack_sku"), ("promotions", "feed"), ("stock_daily", "day"),
        ("curated_links", "sku"), ("competitor_scrapes", "site"), ("product_matches", "sku"),
        ("cost_changes", "facility"), ("sku_catalog", "sku"),
    )
)

PRICE_ELASTICITY_BY_PRODUCT = _with(*ECONOMICS_CTES) + f""",
sums AS (
  SELECT sku, order_day, sum(units) AS units, sum(allocated_revenue) AS revenue FROM allocated
  WHERE is_pack = 0 AND sku IS NOT NULL AND units IS NOT NULL AND allocated_revenue IS NOT NULL GROUP BY ALL),
days AS (
  SELECT sku, units, {_m(_hu(_c("revenue"), "units"))} AS price
  FROM sums WHERE units > 0 AND revenue > 0)
SELECT sku, count(*) AS days, CAST(min(price) AS DECIMAL(18,2)) AS min_price, CAST(max(price) AS DECIMAL(18,2)) AS max_price,
       round(regr_slope(ln(units), ln(price)), 6) + 0.0 AS elasticity
FROM days WHERE price > 0 GROUP BY sku HAVING max(price) * 100 >= 105 * min(price)"""

MARGIN_BY_CATEGORY_MONTH = _with(*ECONOMICS_CTES) + """
SELECT CAST(date_trunc('month', order_day) AS DATE) AS month, category, segment,
       CAST(sum(allocated_revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(allocated_cost) AS DECIMAL(18,2)) AS cost,
       CAST(sum(CASE WHEN allocated_revenue IS NOT NULL AND allocated_cost IS NOT NULL
                     THEN allocated_revenue - allocated_cost END) AS DECIMAL(18,2)) AS margin,
       CAST(sum(CASE WHEN allocated_revenue IS NOT NULL AND allocated_cost IS NOT NULL
                     THEN allocated_revenue - allocated_cost END) AS DOUBLE)
         / nullif(CAST(sum(CASE WHEN allocated_revenue IS NOT NULL AND allocated_cost IS NOT NULL
                                THEN allocated_revenue END) AS DOUBLE), 0) AS margin_rate
FROM allocated GROUP BY ALL"""

PROMO_DEPTH_BY_CAMPAIGN = _with(*ECONOMICS_CTES, PRICED) + """
SELECT CAST(date_trunc('month', order_day) AS DATE) AS month, campaign, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(allocated_revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(regular_revenue) AS DECIMAL(18,2)) AS regular_revenue,
       CAST(sum(discount_value) AS DECIMAL(18,2)) AS discount_value,
       1 - CAST(sum(CASE WHEN allocated_revenue IS NOT NULL AND regular_revenue IS NOT NULL THEN allocated_revenue END) AS DOUBLE)
         / nullif(CAST(sum(CASE WHEN allocated_revenue IS NOT NULL AND regular_revenue IS NOT NULL
                                THEN regular_revenue END) AS DOUBLE), 0) AS depth
FROM priced WHERE in_promo = 1 GROUP BY ALL"""

COMPETITOR_PRICE_GAP_BY_CATEGORY = _with(
    *ECONOMICS_CTES, PRICED, CANDIDATES, LINKED, MATCHED_ROWS, PRICES, ATTACHED, BANDED
) + """
, long AS (
  SELECT order_day, category, units, allocated_revenue, 'alfa' AS competitor,
         CAST(alfa_current * units AS DECIMAL(18,2)) AS theirs FROM banded
  UNION ALL
  SELECT order_day, category, units, allocated_revenue, 'beta', CAST(beta_current * units AS DECIMAL(18,2)) FROM banded)
SELECT CAST(date_trunc('month', order_day) AS DATE) AS month, category, competitor, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(allocated_revenue) AS DECIMAL(18,2)) AS our_revenue, CAST(sum(theirs) AS DECIMAL(18,2)) AS their_revenue,
       CAST(sum(allocated_revenue) AS DOUBLE) / nullif(CAST(sum(theirs) AS DOUBLE), 0) AS price_index
FROM long WHERE theirs IS NOT NULL AND allocated_revenue IS NOT NULL GROUP BY ALL"""

ALL = {
    "scope_order_lines": SCOPE_ORDER_LINES,
    "scope_promos": SCOPE_PROMOS,
    "dedupe_promos": DEDUPE_PROMOS,
    "dedupe_promos_as_written": DEDUPE_PROMOS_AS_WRITTEN,
    "explode_packs": EXPLODE_PACKS,
    "enrich_products": ENRICH_PRODUCTS,
    "assign_segment": ASSIGN_SEGMENT,
    "attach_promos": ATTACH_PROMOS,
    "attach_stock_flags": ATTACH_STOCK_FLAGS,
    "coupon_aware_revenue": COUPON_AWARE_REVENUE,
    "cost_validity_intervals": COST_VALIDITY_INTERVALS,
    "attach_cost": ATTACH_COST,
    "daily_sales": DAILY_SALES,
    "net_unit_metrics": NET_UNIT_METRICS,
    "monthly_standalone_price": MONTHLY_STANDALONE_PRICE,
    "allocate_combos": ALLOCATE_COMBOS,
    "regular_price_and_discount": REGULAR_PRICE_AND_DISCOUNT,
    "regular_price_and_discount_as_written": REGULAR_PRICE_AND_DISCOUNT_AS_WRITTEN,
    "simulate_regular_price": SIMULATE_REGULAR_PRICE,
    "prior_period_values": PRIOR_PERIOD_VALUES,
    "prior_period_values_as_written": PRIOR_PERIOD_VALUES_AS_WRITTEN,
    "value_at_prior_prices": VALUE_AT_PRIOR_PRICES,
    "union_match_candidates": UNION_MATCH_CANDIDATES,
    "exclude_pack_components": EXCLUDE_PACK_COMPONENTS,
    "label_competitor": LABEL_COMPETITOR,
    "eligible_matches": ELIGIBLE_MATCHES,
    "best_match": BEST_MATCH,
    "link_scraped_prices": LINK_SCRAPED_PRICES,
    "pivot_competitor_prices": PIVOT_COMPETITOR_PRICES,
    "pivot_competitor_prices_as_written": PIVOT_COMPETITOR_PRICES_AS_WRITTEN,
    "matched_competitor_prices": MATCHED_COMPETITOR_PRICES,
    "competitor_daily_prices": COMPETITOR_DAILY_PRICES,
    "preview_rows": PREVIEW_ROWS,
    "attach_competitor_prices": ATTACH_COMPETITOR_PRICES,
    "plausible_competitor_prices": PLAUSIBLE_COMPETITOR_PRICES,
    "competitor_revenue": COMPETITOR_REVENUE,
    "discount_index": DISCOUNT_INDEX,
    "recent_events": RECENT_EVENTS,
    "classify_app_events": CLASSIFY_APP_EVENTS,
    "extract_event_params": EXTRACT_EVENT_PARAMS,
    "normalize_text": NORMALIZE_TEXT,
    "flatten_cart_items": FLATTEN_CART_ITEMS,
    "latest_search_per_term": LATEST_SEARCH_PER_TERM,
    "drop_refined_searches": DROP_REFINED_SEARCHES,
    "join_search_to_cart": JOIN_SEARCH_TO_CART,
    "tag_search_promos": TAG_SEARCH_PROMOS,
    "match_terms_to_products": MATCH_TERMS_TO_PRODUCTS,
    "count_search_terms": COUNT_SEARCH_TERMS,
    "apportion_searches": APPORTION_SEARCHES,
    "product_search_totals": PRODUCT_SEARCH_TOTALS,
    "pareto_cut": PARETO_CUT,
    "top_searched_products": TOP_SEARCHED_PRODUCTS,
    "flag_top_searched": FLAG_TOP_SEARCHED,
    "search_promo_share": SEARCH_PROMO_SHARE,
    "search_demand_by_category": SEARCH_DEMAND_BY_CATEGORY,
    "unmet_search_terms": UNMET_SEARCH_TERMS,
    "price_elasticity_by_product": PRICE_ELASTICITY_BY_PRODUCT,
    "late_order_lines_by_day": LATE_ORDER_LINES_BY_DAY,
    "orphan_sold_skus": ORPHAN_SOLD_SKUS,
    "source_quality_summary": SOURCE_QUALITY_SUMMARY,
    "margin_by_category_month": MARGIN_BY_CATEGORY_MONTH,
    "promo_depth_by_campaign": PROMO_DEPTH_BY_CAMPAIGN,
    "competitor_price_gap_by_category": COMPETITOR_PRICE_GAP_BY_CATEGORY,
}

# ------------------------------------------------------------------ loads and streams

INGEST_ORDER_LINES = """
SELECT DISTINCT *, CAST(created_at AS DATE) AS order_day FROM order_lines
WHERE sold_sku IS NOT NULL AND created_at IS NOT NULL AND quantity IS NOT NULL AND gross_value IS NOT NULL
  AND quantity >= 0 AND gross_value >= 0"""

INGEST_COMPETITOR_SCRAPES = """
SELECT DISTINCT * FROM competitor_scrapes
WHERE url IS NOT NULL AND day IS NOT NULL AND NOT (regular IS NULL AND current IS NULL AND card IS NULL)"""

INGEST_APP_EVENTS = f"""
SELECT event_name, event_date, event_ts, platform, geo_country, geo_region,
       json_extract_string(params, '$.ga_session_id') AS session_id,
       json_extract_string(params, '$.search_term') AS search_term,
       CASE WHEN items IS NOT NULL
            THEN json_transform(items, '[{{"item_id":"VARCHAR","item_name":"VARCHAR","quantity":"VARCHAR"}}]') END
         AS cart_items
FROM (SELECT DISTINCT * FROM app_events)
WHERE json_valid(params) AND json_type(params) = 'OBJECT'
  AND (items IS NULL OR (json_valid(items) AND json_type(items) = 'ARRAY'))"""

STREAM_CART_QUANTITIES = """
WITH ev AS (
  SELECT *, row_number() OVER () AS event_no FROM (SELECT DISTINCT * FROM app_events)
  WHERE event_name = 'add_to_cart' AND platform IS NOT NULL AND platform <> 'WEB'
    AND json_valid(items) AND json_type(items) = 'ARRAY'),
it AS (
  SELECT event_date, event_no,
         unnest(json_transform(items, '[{"item_id":"VARCHAR","item_name":"VARCHAR","quantity":"VARCHAR"}]')) AS i
  FROM ev),
rows AS (
  SELECT event_date, event_no, trim(i.item_id) AS sku, try_cast(trim(i.quantity) AS BIGINT) AS quantity FROM it)
SELECT event_date, sku, sum(quantity) AS quantity, count(DISTINCT event_no) AS cart_events
FROM rows WHERE sku IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL"""

STREAM_SEARCH_SESSIONS = f"""
WITH ev AS (
  SELECT event_date, {_param('ga_session_id')} AS session_id, {_norm(_param('search_term'))} AS term,
         row_number() OVER () AS event_no
  FROM (SELECT DISTINCT * FROM app_events) WHERE event_name = 'search' AND platform IN ('IOS', 'ANDROID'))
SELECT event_date, term, count(DISTINCT session_id) AS sessions, count(DISTINCT event_no) AS searches
FROM ev WHERE session_id IS NOT NULL AND term IS NOT NULL AND term <> '' GROUP BY ALL"""

# Exact distinct sessions per day; the approximate job must match it on days under 1,000 sessions.
EXACT_DAILY_SEARCH_SESSIONS = f"""
SELECT event_date, count(DISTINCT {_param('ga_session_id')}) AS sessions
FROM app_events WHERE event_name = 'search' AND {_param('ga_session_id')} IS NOT NULL GROUP BY ALL"""

ALL.update({
    "ingest_order_lines": INGEST_ORDER_LINES,
    "ingest_competitor_scrapes": INGEST_COMPETITOR_SCRAPES,
    "ingest_app_events": INGEST_APP_EVENTS,
    "stream_cart_quantities": STREAM_CART_QUANTITIES,
    "stream_search_sessions": STREAM_SEARCH_SESSIONS,
    "approx_daily_search_sessions": EXACT_DAILY_SEARCH_SESSIONS,
})

COMPETITOR_PRICE_COVERAGE = _with(
    *ECONOMICS_CTES, PRICED, CANDIDATES, LINKED, MATCHED_ROWS, PRICES, ATTACHED, BANDED
) + """
, long AS (
  SELECT order_day, units, 'alfa' AS competitor, alfa_current AS price FROM banded
  UNION ALL
  SELECT order_day, units, 'beta', beta_current FROM banded)
SELECT order_day, competitor, count(*) AS rows, sum(CASE WHEN price IS NOT NULL THEN 1 ELSE 0 END) AS priced_rows,
       sum(units) AS units, sum(CASE WHEN price IS NOT NULL THEN units END) AS priced_units,
       sum(CASE WHEN price IS NOT NULL THEN 1 ELSE 0 END) / count(*) AS row_coverage,
       CAST(sum(CASE WHEN price IS NOT NULL THEN units END) AS DOUBLE) / nullif(CAST(sum(units) AS DOUBLE), 0)
         AS unit_coverage
FROM long GROUP BY ALL"""

ALL["competitor_price_coverage"] = COMPETITOR_PRICE_COVERAGE

PROMO_LIFT_BY_PRODUCT = _with(*ECONOMICS_CTES[:-2]) + """
, per AS (
  SELECT CAST(date_trunc('month', order_day) AS DATE) AS month, sku,
         CAST(sum(CASE WHEN in_promo = 1 THEN units END) AS BIGINT) AS promo_units,
         CAST(sum(CASE WHEN in_promo <> 1 THEN units END) AS BIGINT) AS regular_units,
         count(DISTINCT CASE WHEN in_promo = 1 THEN order_day END) AS promo_days,
         count(DISTINCT CASE WHEN in_promo <> 1 THEN order_day END) AS regular_days
  FROM daily WHERE sku IS NOT NULL GROUP BY ALL)
SELECT *,
       CAST(coalesce(promo_units, 0) AS DOUBLE) / nullif(promo_days, 0) AS promo_daily_units,
       CAST(coalesce(regular_units, 0) AS DOUBLE) / nullif(regular_days, 0) AS regular_daily_units,
       (CAST(coalesce(promo_units, 0) AS DOUBLE) / nullif(promo_days, 0))
         / nullif(CAST(coalesce(regular_units, 0) AS DOUBLE) / nullif(regular_days, 0), 0) - 1 AS lift
FROM per"""

ALL["promo_lift_by_product"] = PROMO_LIFT_BY_PRODUCT

SCORE_MATCH_CANDIDATES = f"""
WITH ours AS (SELECT DISTINCT sku, description, list_distinct(list_filter(string_split({_norm('description')}, ' '), lambda x: x <> '')) AS w
              FROM products),
theirs AS (
  SELECT DISTINCT their_sku, their_description, url,
         list_distinct(list_filter(string_split({_norm('their_description')}, ' '), lambda x: x <> '')) AS v
  FROM product_matches),
pairs AS (SELECT *, len(list_intersect(w, v)) AS shared FROM ours, theirs WHERE len(w) > 0 AND len(v) > 0)
SELECT sku, description, their_sku, their_description, url, shared / (len(w) + len(v) - shared) AS score
FROM pairs WHERE shared / (len(w) + len(v) - shared) >= 0.5"""

ALL["score_match_candidates"] = SCORE_MATCH_CANDIDATES
