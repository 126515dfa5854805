import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm import mixing, packing, top_products


def test_targets_share_by_weight_up_to_the_limit():
    assert mixing.targets({"a": 100, "b": 100, None: 100}) == pytest.approx({"a": 187.5, "b": 75, None: 37.5})
    found = mixing.targets({"a": 10, "b": 100, "c": 100})
    assert found == pytest.approx({"a": 30, "b": 120, "c": 60})
    assert mixing.targets({}) == {} and mixing.targets({"a": 0}) == {"a": 0}


@pytest.fixture
def many_ranges(spark):
    """Small tables in as many ranges as large ones."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_mix_reaches_every_target(spark, many_ranges):
    rows = [(i, random.Random(i).choice(["a", "a", "b", "c", None]), i % 37, 0.5 + i % 2) for i in range(900)] + [(3, "a", None, None), (None, "b", 5, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    found = mixing.mix(spark, docs).collect()
    assert len(found) == len(rows)
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(int(target[s]) == taken[s] for s in target)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(spark, docs.repartition(7)).collect()))
    assert mixing.mix(spark, docs.limit(0)).count() == 0


def test_mixed_documents_are_whole_and_meet_their_targets(spark):
    rows = [(i, " ".join(f"w{j}" for j in range(i % 9)), "abc"[i % 3], i) for i in range(60)] + [(70, None, "a", 1)]
    rows.append((71, " ".join(f"v{j}" for j in range(200)), "b", 71))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mixed_documents(spark, docs)
    assert mixed.columns == docs.columns
    words, texts = defaultdict(int), {i: t for i, t, _, _ in rows}
    for r in mixed.collect():
        assert r["text"] == texts[r["doc_id"]]
        words[r["source"]] += len(r["text"].split())
    total = {s: sum(len((t or "").split()) for _, t, own, _ in rows if own == s) for s in "abc"}
    largest = {s: max(len((t or "").split()) for _, t, own, _ in rows if own == s) for s in "abc"}
    for source, target in mixing.targets(total).items():
        assert abs(words[source] - int(target)) <= largest[source] / 2


def test_best_fit_finds_the_tightest_bin_without_conflict():
    assert packing.best_fit([6, 5, 4, 3], ["a", "b", "b", "a"], [1, 2, 3, 4], 10) == [0, 1, 0, 1]
    assert packing.best_fit([5, 5, 5], [None] * 3, [1, 1, None], 10) == [0, 1, 1]


def test_packing_covers_each_document_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_ROWS", 100)
    rows = [(i, f"s{i % 7}", i % 90, (i * 37) % 260) for i in range(400)] + [(500, None, None, 10), (501, "s1", 1, None), (3, "s3", 3, 20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, cluster long, size int")
    found = packing.pack(docs, 100).collect()
    sizes, bins = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r["doc_id"]] += r["size"]
        bins[r["bin"]].append(r)
    expected = defaultdict(int)
    for i, _, _, n in rows:
        expected[i] += n or 0
    assert dict(sizes) == {i: n for i, n in expected.items() if n}
    marks = {i: (s, c) for i, s, c, _ in rows}
    for held in bins.values():
        assert sum(r["size"] for r in held) <= 100
        for k in (0, 1):
            own = [marks[r["doc_id"]][k] for r in held if marks[r["doc_id"]][k] is not None]
            assert len(own) == len(set(own))


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    words = [f"w{i}" for i in range(60)]
    changed = [*words[:30], "other", *words[31:]]
    texts = [" ".join(words), " ".join(changed), ", ".join(changed).upper(), " ".join(f"v{i}" for i in range(60)), None, None]
    rows = [(7 if i < 2 else i, f"s{i}", t) for i, t in enumerate(texts)]  # two rows share an id
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = packing.packed_sequences(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in found) == [2, 3, 7, 7]
    assert len({r["bin"] for r in found if r["doc_id"] != 3}) == 3 == len({r["bin"] for r in found})


@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_products_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(top_products, "BUCKET", 40)
    monkeypatch.setattr(top_products, "QUERIES", 7)
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(0, 9, (300, 6)) * np.exp(spread * rng.normal(size=(300, 1))))
    vectors[100:180] = vectors[5]  # many ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(400, None, 0), (420, [1.0, None], 0), (440, [float("nan")], 0), (None, [1.0], 0), (460, [], 0)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, score int")
    found = sorted(map(tuple, top_products.top_products(docs, F.col("vec_id") % 20 == 0, 8).collect()))
    vectors, ids = np.vstack([vectors, np.zeros(6)]), np.append(np.arange(300), 460)
    expected = []
    for q in np.flatnonzero(ids % 20 == 0):
        score = vectors @ vectors[q]
        order = [i for i in np.lexsort((ids, -score)) if i != q][:8]
        expected += [(ids[q], n + 1, ids[i], score[i]) for n, i in enumerate(order)]
    assert found == sorted(expected)


def test_products_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert top_products.top_products(docs, F.col("vec_id") % 20 == 0).count() == 0
