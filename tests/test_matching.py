"""Match scoring, page assignment and pack suggestions against versions that compare everything, on small tables made here."""

from __future__ import annotations

import itertools
import random

import pytest

from shelfscope.operators import baskets, competitors, matching

CANDIDATES = "sku string, description string, their_sku string, their_description string, url string, score double"


def some_texts(seed: int, n: int) -> list[str | None]:
    draw = random.Random(seed)
    words = ["LECHE", "leche", "Fresca", "1L", "light", "PACK", "café", "CAFE", "x", "6", "azul"]
    return [None, "", "!!!", "LECHE", *(" ".join(draw.choices(words, k=draw.randint(1, 7))) for _ in range(n))]


def words(text: str | None) -> set[str]:
    return set((text or "").upper().replace("É", "E").replace("!", "").split())


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_all_similar_descriptions_are_found(spark, threshold):
    ours = [(str(i), t, None) for i, t in enumerate(some_texts(1, 60))]
    theirs = [("0", "old", f"T{i}", t, f"https://x/{i}", 0.1) for i, t in enumerate(some_texts(2, 60))]
    products = spark.createDataFrame([*ours, ours[7]], "sku string, description string, status string")
    matches = spark.createDataFrame([*theirs, theirs[9]], CANDIDATES)
    expected = {}
    for (sku, a, _), (_, _, their, b, url, _) in itertools.product(ours, theirs):
        both, either = words(a) & words(b), words(a) | words(b)
        if both and len(both) / len(either) >= threshold:
            expected[sku, a, their, b, url] = len(both) / len(either)
    found = matching.score_match_candidates(products, matches, threshold).collect()
    assert {tuple(r)[:5]: r.score for r in found} == pytest.approx(expected) and len(found) == len(expected) > 0


def test_scored_candidates_feed_the_price_comparison(spark):
    products = spark.createDataFrame([("1", "Leche Fresca 1L", "ACTIVE")], "sku string, description string, status string")
    matches = spark.createDataFrame([("9", "x", "T", "LECHE FRESCA LIGHT 1L", "https://www.alfamarket.example/p", None)], CANDIDATES)
    scored = matching.score_match_candidates(products, matches)
    packs = spark.createDataFrame([], "pack_sku string, component_sku string, qty long, is_combo int")
    best = competitors.match_pipeline(scored, products, packs).first()
    assert (best.sku, best.their_sku, best.score, best.competitor) == ("1", "T", 0.75, "Alfa")


ELIGIBLE = "sku string, competitor string, url string, score double"


def test_pages_go_to_their_best_product(spark):
    rows = [("A", "Alfa", "p", 0.9), ("A", "Alfa", "q", 0.8), ("B", "Alfa", "p", 0.7), ("B", "Alfa", "q", 0.6)]
    found = matching.assign_competitor_pages(spark.createDataFrame(rows, ELIGIBLE)).collect()
    assert {(r.sku, r.url) for r in found} == {("A", "p"), ("B", "q")}


def test_assignment_is_that_of_choosing_in_order(spark):
    draw = random.Random(4)
    rows = [(str(draw.randint(0, 40)), c, f"{c}{draw.randint(0, 25)}", draw.randint(1, 9) / 10) for _ in range(400) for c in ("Alfa", "Beta")]
    odd = [(None, "Alfa", "Alfa1", 0.9), ("1", "Alfa", None, 0.9), ("1", "Alfa", "Alfa1", None), rows[0]]
    best: dict[tuple, float] = {}
    for sku, c, url, score in rows:
        best[sku, c, url] = max(score, best.get((sku, c, url), 0))
    skus, pages, expected = set(), set(), set()
    for (sku, c, url), score in sorted(best.items(), key=lambda x: (-x[1], x[0][0], x[0][2])):
        if (sku, c) not in skus and url not in pages:
            skus.add((sku, c))
            pages.add(url)
            expected.add((sku, c, url, score))
    frame = spark.createDataFrame([*rows, *odd], ELIGIBLE)
    assert {tuple(r) for r in matching.assign_competitor_pages(frame).collect()} == expected
    assert matching.assign_competitor_pages(frame.limit(0)).count() == 0


def test_packs_are_suggested_from_frequent_sets(spark):
    draw = random.Random(8)
    orders = {i: set(draw.sample("ABCDEFG", draw.randint(1, 4))) | ({"X", "Y", "Z"} if i % 5 == 0 else set()) for i in range(200)}
    rows = [(i, sku, 0) for i, skus in orders.items() for sku in skus] + [(2, "A", 0), (2, None, 0), (3, "P", 1), (900, "P", 1)]
    packs = spark.createDataFrame([("K", "X", 2), ("K", "Y", 1), ("K", "Y", 3)], "pack_sku string, component_sku string, qty long")
    n, expected = len(orders), {}
    for size in range(2, 8):
        for skus in itertools.combinations("ABCDEFGXYZ", size):
            count = sum(set(skus) <= x for x in orders.values())
            chance = 1.0
            for sku in skus:
                chance *= sum(sku in x for x in orders.values()) / n
            if count * 50 >= n and round(count / n / chance, 6) > 1 and skus != ("X", "Y"):
                expected[skus] = (count, count / n, round(count / n / chance, 6))
    units = spark.createDataFrame(rows, "order_id long, sku string, is_pack int")
    found = {tuple(r.skus): (r.orders, r.support, r.lift) for r in baskets.suggest_packs(units, packs, 50).collect()}
    assert found.keys() == expected.keys() and ("X", "Y", "Z") in found
    assert all(found[k] == pytest.approx(expected[k], abs=2e-6) for k in expected)
