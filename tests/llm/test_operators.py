"""Each corpus operator against a plain version in Python, over small tables with nulls, ties, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfscope.llm import (
    contamination, jobs, language, licenses, mixing, quality, search, sharding, similarity, suffixes,
)

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, node string, size string, shard string"


def words(text):
    return WORDS.findall("".join(x.lower() if x.isascii() else x for x in text or ""))


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(["ba", "te", "li", "no", "sur", "ek"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]


def texts() -> list[str | None]:
    """Made-up prose: copies, near copies, shared passages, very short and long texts."""
    base = [prose(i, 60) for i in range(8)]
    near = [base[0][:k] + ["new"] + base[0][k + 1 :] for k in (3, 20, 59)]
    shared = [prose(50 + i, 30) + base[1][:35] + prose(70 + i, 10) for i in range(3)]
    found = [" ".join(x) for x in [*base, *near, *shared, base[2], prose(99, 4000), ["tick", "tock"] * 90]]
    return [*found, found[0].upper() + "!", None, "", "!!!", "one two", "One, two", "é" * 120, found[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "xx", None if i % 5 == 0 else f"s{i % 3}", "a", "b", "c") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame, *columns):
    return {x["doc_id"]: tuple(x[c] for c in columns) for x in frame.select("doc_id", *columns).collect()}


def test_near_duplicates_are_those_of_all_pairs(docs, nothing):
    sets = {}
    for i, t in enumerate(texts()):
        w = words(t)
        sets[i * 3] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    expected = {}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        expected[i] = (min(seen), len(links[i]))
    assert by_id(similarity.near_duplicates(docs), "class_id", "n_links") == expected
    assert similarity.near_duplicates(nothing).count() == 0


def test_large_blocks_are_compared_tile_by_tile(docs, monkeypatch):
    whole = by_id(similarity.near_duplicates(docs), "class_id", "n_links")
    monkeypatch.setattr(similarity, "TILE", 2)
    assert by_id(similarity.near_duplicates(docs), "class_id", "n_links") == whole


def test_frequent_band_keys_connect_the_same_documents(docs, monkeypatch):
    expected = sorted(similarity.near_duplicates(docs).collect(), key=str)
    monkeypatch.setattr(similarity, "KEY_SAMPLE", 1.0)
    assert sorted(similarity.near_duplicates(docs).collect(), key=str) == expected


def test_repeated_windows_are_removed(docs, nothing):
    seen, expected = set(), {}
    for i, t in enumerate(texts()):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(x for x, y in zip(data, gone, strict=True) if not y)
        expected[i * 3] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    assert by_id(suffixes.remove_repeats(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
    assert suffixes.remove_repeats(nothing).count() == 0


def test_blind_trie_sorts():
    strings = list({bytes(random.Random(i).choices(b"ab", k=12)) for i in range(200)})
    assert [strings[i] for i in suffixes.blind_trie_order(strings)] == sorted(strings)


def test_benchmark_windows_are_found(spark, docs, nothing):
    source = texts()
    items = [(1, " ".join(source[1].split()[5:30])), (2, "tick tock"), (3, None), (4, "?"), (5, source[4].upper()), (2, "tick tock"), (6, "absent words here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(item))
    expected = {}
    for i, t in enumerate(source):
        w, hit, found = words(t), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        expected[i * 3] = (len(w), len(hit), sorted(found))
    assert by_id(contamination.contaminated_documents(docs, benchmark), "n_words", "n_hit", "item_ids") == expected
    assert contamination.contaminated_documents(nothing, benchmark).count() == 0
    assert sum(x[1] for x in by_id(contamination.contaminated_documents(docs, benchmark.limit(0)), "n_words", "n_hit").values()) == 0
    edited = spark.createDataFrame([(9, " ".join(w for k, w in enumerate(source[1].split()[5:30]) if k % 8))], "doc_id long, text string")
    assert contamination.proximity_matches(edited, benchmark, slop=4, share=0.6).select("item_id").distinct().collect() == [("1",)]


def test_edited_benchmark_passages_are_dropped_and_clean_documents_stay(spark, tmp_path):
    items = [(i, " ".join(prose(1000 + i, 40))) for i in range(5)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    edited = [" ".join("changed" if k % 8 == 4 else w for k, w in enumerate(t.split())) for _, t in items]
    rows = [(i, " ".join(prose(i, 300)) + (" " + edited[i] if i < 5 else "")) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(contamination.contaminated_documents(docs, spark.createDataFrame(items, "item_id long, text string")), "n_hit", "near_item_ids")
    assert found == {i: (0, [str(i)] if i < 5 else []) for i in range(60)}
    docs.write.parquet(str(tmp_path / "documents"))
    stored = spark.read.parquet(str(tmp_path / "documents"))
    assert sorted(by_id(corpus_pipeline.uncontaminated(spark, stored, str(tmp_path)))) == list(range(5, 60))


def test_pipeline_stages_judge_each_row_by_its_own_text(spark, tmp_path):
    """Clean and contaminated rows, and copies and others, that share an id or have none."""
    item, clean, other = (" ".join(prose(k, 40)) for k in (1, 2, 3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, t, "en") for i in (7, None) for t in (clean, f"{other} {item}")] + [(7, clean, "en"), (None, None, None), (8, "", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, row string").coalesce(1).write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    kept = corpus_pipeline.uncontaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.filter(~F.coalesce(F.col("text").contains(item), F.lit(False))).collect()))
    once = [x.text for x in corpus_pipeline.one_of_each(spark, docs, str(tmp_path)).collect()]
    assert sorted(once, key=str) == sorted([clean, f"{other} {item}", None, ""], key=str)


def test_pipeline_runs_from_documents_to_shards(spark, tmp_path):
    """Made-up documents in two made-up languages: one copy, one benchmark passage and one text without words go."""
    letters, item = {"aa": ["kra", "tuk", "zim"], "bb": ["élo", "mia", "suo"]}, " ".join(["tuk" + x for x in prose(5, 30)])
    texts = [(i, " ".join("".join(random.Random(f"{i} {k}").choices(letters[("aa", "bb")[i % 2]], k=3)) for k in range(60)), ("aa", "bb")[i % 2]) for i in range(80)]
    rows = [(i, t, lang, "s", len(t)) for i, t, lang in texts] + [(100, texts[4][1], "aa", "s", 1), (101, f"{texts[6][1][:80]} {item}", "aa", "s", 1), (102, "123 !", "aa", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    found = {x.text for x in out.collect()}
    assert {t for _, t, _ in texts} == found and {"shard", "slot"} <= set(out.columns)


def test_license_names_and_notices(spark, docs, nothing):
    notice = licenses.NOTICES["mit"].split()
    rows = [(1, "x " * 90 + " ".join(notice[3:])), (2, "Under the MIT License, or CC-BY; MIT license"), (3, None), (4, " ".join(notice[:20])), (5, "license mit")]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")), "n_words", "names", "notices")
    assert {x["label"] for x in found[1][2]} == {"mit"} and not found[1][1]
    assert sorted(found[2][1]) == [(2, "mit"), (5, "cc-by"), (7, "mit")]
    assert found[3] == (0, [], []) and not found[4][2] and not found[5][1]
    assert licenses.scan_licenses(docs).count() == docs.count() and licenses.scan_licenses(nothing).count() == 0


def test_nearest_vectors_are_exact(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.round(draw.normal(size=4), 1)], "x") for i in range(150)]
    rows += [(200, None, "x"), (300, [1.0, None, 0.0, 0.0], "x"), (400, [float("nan")] * 4, "x"), (500, [2.0, 1.0], "x"), (None, [1.0] * 4, "x"), rows[100]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, tile string")
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v, _ in rows[:150]}
    expected = set()
    for q in (0, 100):
        score = {i: sum(a * b for a, b in zip(v, whole[q], strict=True)) for i, v in whole.items() if i != q}
        expected |= {(q, k + 1, i, score[i]) for k, i in enumerate(sorted(score, key=lambda i: (-score[i], i))[:10])}
    assert set(map(tuple, search.top_k(vectors, F.col("vec_id") % 100 == 0).collect())) == expected
    assert search.top_k(vectors.limit(0), F.lit(True)).count() == 0
    large = search.inner_products(np.array([[2.0**40, 1.0]]), np.array([[2.0**40, 1.0], [3.0, 2.0**30]]))
    assert large.tolist() == [[2**63 - 1, 3 * 2**40 + 2**30]]


def test_mix_meets_budgets(docs, nothing):
    mix = mixing.mix_sources(docs).toPandas()
    assert (mix["taken"] <= 3 * mix["size"]).all() and len(mix) == docs.count()
    sources = mix.groupby(mix["source"].fillna("~")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sources["target"].sum() - sources["size"].sum()) < 1e-3 and (abs(sources["target"] - sources["taken"]) <= 1).all()
    assert (sources["target"] <= 3 * sources["size"] + 1e-6).all()
    assert all(list(p) == sorted(p) and all(0 <= t < 1 for t in p) for p in mix["positions"])
    assert mixing.mix_sources(nothing).count() == 0
    assert mixing.training_order(docs).columns == docs.columns


def test_training_order_keeps_rows_with_null_and_repeated_ids(spark):
    rows = [(None if i % 3 == 0 else i // 6, " ".join(prose(i, 20)), "s") for i in range(60)]
    rows += [rows[0], rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    read = [tuple(x) for x in mixing.training_order(docs).collect()]
    assert sorted(read, key=str) == sorted(rows, key=str)


def test_slots_follow_the_training_order(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "STRETCH", 3)
    mixing.training_order(docs).write.parquet(str(tmp_path / "mixed"))
    files = sorted((tmp_path / "mixed").glob("part-*.parquet"))
    order = [x["doc_id"] for f in files for x in spark.read.parquet(str(f)).collect()]
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    stored = (F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    moved = sharding.reshard(spark.read.parquet(str(tmp_path / "mixed")), size, F.col("doc_id") % 2, 3, order=stored).collect()
    for shard in range(3):
        rows = sorted((x["slot"], x["doc_id"]) for x in moved if x["shard"] == shard)
        ids = {i for _, i in rows}
        assert [k for k, _ in rows] == list(range(len(rows))) and [i for _, i in rows] == [i for i in order if i in ids]
    assert len(moved) == len(order)


def test_shards_are_even_and_gapless(docs, nothing, tmp_path):
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    moved = sharding.reshard(docs, size, F.col("doc_id") % 2, 4)
    rows = moved.select("doc_id", "shard", "slot", size.alias("bytes")).toPandas()
    assert sorted(rows["doc_id"]) == sorted(by_id(docs)) and (rows.groupby("shard")["slot"].max() + 1 == rows.groupby("shard").size()).all()
    assert sharding.reshard(nothing, size, F.lit(0), 4).count() == 0
    changed = sharding.rewrite_affected(moved, str(tmp_path / "shards"))
    assert changed.filter("rows_moved_in + rows_moved_out = 0").count() == 0
    even = sharding.deal_blocks({(0, i): 10 for i in range(30)} | {(1, i): 10 for i in range(10)}, 2)
    assert sum(even[0, i] != 0 for i in range(30)) == 10 and all(even[1, i] == 1 for i in range(10))


def test_cheapest_transfers():
    assert sharding.min_cost_flow([30, 10], [20, 20], lambda i, j: float(i != j)) == {(0, 0): 20, (0, 1): 10, (1, 1): 10}
    prices = [[4.0, 1.0], [2.0, 0.5]]
    flow = sharding.min_cost_flow([5, 5], [5, 5], lambda i, j: prices[i][j])
    assert sum(prices[i][j] * n for (i, j), n in flow.items()) == 15.0


def test_languages_of_held_out_texts(spark, nothing):
    letters = {"aa": ["kra", "tuk", "zim"], "bb": ["élo", "mia", "suo"]}
    rows = []
    for i in range(120):
        lang, draw = ("aa", "bb")[i % 2], random.Random(i)
        rows.append((i, " ".join("".join(draw.choices(letters[lang], k=3)) for _ in range(30)), lang if i < 80 else None))
    rows += [(500, None, "aa"), (501, "123 !!", "bb"), (502, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learnt = language.learn_dictionaries(docs)
    found = by_id(language.identify(docs, learnt, F.col("doc_id")), "lang_pred", "score", "accepted")
    assert all(found[i][0] == ("aa", "bb")[i % 2] and found[i][2] for i in range(80, 120))
    assert all(found[i] == ("und", 0.0, False) for i in (500, 501, 502))
    assert language.learn_dictionaries(nothing) == {} and language.identify(docs, {}, F.col("doc_id")).filter("lang_pred != 'und'").count() == 0


def test_quality_draw_prefers_the_target(spark, nothing):
    rows = [(i, " ".join(prose(i, 40)) if i % 2 else "zz## " * 40) for i in range(200)] + [(900, None), (901, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = by_id(quality.resample(docs, docs.filter("doc_id % 2 = 1 and doc_id < 100"), 0.5), "selected")
    chosen = {i for i, (yes,) in drawn.items() if yes}
    assert len(chosen) == 101 and len(chosen & set(range(1, 200, 2))) >= 95 and not chosen & {900, 901}
    assert quality.resample(nothing, nothing, 0.5).count() == 0


def test_toxic_documents_are_not_drawn(spark, tmp_path):
    """Made-up texts: every fourth has three made-up insults among 400 words and is labelled as toxic, though well written."""
    rows, labels = [], []
    for i in range(400):
        text = prose(i, 400)
        if i % 4 == 0:
            text[50], text[150], text[250] = "grobnik", "vlurp", "grobnik"
        rows.append((i, " ".join(text)))
        labels.append((i, 1, int(i % 4 == 0)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels[:200], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    drawn = [x["doc_id"] for x in jobs.quality_selection(spark, str(tmp_path)).filter("selected").collect()]
    assert len(drawn) == 300 and sum(i % 4 == 0 for i in drawn) <= 15


def test_texts_with_repeated_or_missing_ids_are_told_apart(spark):
    a, b, near = (" ".join(prose(i, 60)) for i in (1, 2, 3))
    rows = [(1, a), (1, a), (1, b), (2, a), (None, near), (None, near), (None, f"{near} more"), (3, b[:99]), (3, b[:99])]
    found = suffixes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = [bytes(x.kept).decode() for x in found]
    assert len(found) == len(rows)
    assert sorted(x for x in kept if len(x) > 99) == sorted([a, b, near]) or sorted(x for x in kept if len(x) > 99) == sorted([a, b, f"{near} more"])
    assert kept.count(b[:99]) == 2
    classes = similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(x.n_links for x in classes if x.doc_id is None) == [2, 2, 2]


def test_training_order_tells_rows_apart_by_where_their_nulls_stand(spark):
    rows = [(1, "some words here", "s", "x", None), (1, "some words here", "s", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, note string")
    assert sorted(map(tuple, mixing.training_order(docs).collect()), key=str) == sorted(rows, key=str)
