"""Near copies found by the forest against all pairs."""

import random

import numpy as np
import pytest

from farelake.llm import components, copy_forest
from tests.llm.test_components import _grouped
from tests.llm.test_duplicates import corpus, plain_groups


@pytest.mark.parametrize(("shingle", "percent"), [(5, 85), (3, 70)])
def test_forest_equals_all_pairs(spark, shingle, percent):
    rows = corpus(5)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in copy_forest.forest_copies(docs, shingle, percent).collect()}
    assert found == plain_groups(rows, shingle, percent)


def test_query_keeps_one_of_each_group(spark, tmp_path):
    """A crowd of near copies, and texts that share half their words with it."""
    random.seed(8)
    base = [f"w{random.randrange(10**6)}" for _ in range(120)]
    rows = []
    for i in range(150):
        words = list(base)
        words[random.randrange(120)] = f"new{i}"
        rows.append((i, " ".join(words if i % 3 else words[:60] + [f"own{i}x{j}" for j in range(60)])))
    rows += [(500, None), (501, ""), (502, "two words"), (503, "TWO  words")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in copy_forest.deduplicated(spark, str(tmp_path)).collect()}
    assert found == {i: (n, c, c == i) for i, (n, c) in plain_groups(rows, 5, 85).items()}


def test_rows_without_or_with_repeated_ids(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (None, "a b c d e f g h"), (3, None)], "doc_id long, text string")
    found = copy_forest.forest_copies(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 7), (3, 3), (7, 7), (7, 7)]
    assert copy_forest.forest_copies(docs.limit(0)).count() == 0


def test_signatures_agree_as_often_as_sets():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 2**63, 900).astype(np.uint64)
    sides = [np.append(shared, rng.integers(0, 2**63, 50).astype(np.uint64)) for _ in range(2)]
    prefixes, sketch = copy_forest.signatures(np.concatenate(sides), np.array([0, 950, 1900]))
    parts = prefixes.astype(">i8").view(">u2")
    assert abs((parts[0] == parts[1]).mean() - 0.9) < 0.1
    assert 128 - np.bitwise_count((sketch[0] ^ sketch[1]).view(np.uint64)).sum() >= copy_forest.least_agreement(85)


def test_places_get_the_smallest_node_they_reach():
    draw = random.Random(3)
    nodes = draw.sample(range(-(2**60), 2**60), 400)
    pairs = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(i + 1, i) for i in range(300, 399)]
    group = _grouped([(nodes[a], nodes[b]) for a, b in pairs])
    found = copy_forest.smallest_linked(np.array(nodes), *np.array(pairs).T)
    assert found.tolist() == [group.get(n, n) for n in nodes]


def test_a_crowd_of_near_copies_has_few_links(spark, monkeypatch):
    """Every tree links the whole crowd, but not each with links of its own."""
    count, saved = [], components.saved
    monkeypatch.setattr(components, "saved", lambda df: count.append(saved(df)) or count[-1])
    draw = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(400):
        words = list(base)
        words[draw.randrange(200)] = f"new{i}"
        texts.append((i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {r["component_id"] for r in copy_forest.forest_copies(docs, 5, 85).collect()} == {0}
    assert max(stars.count() for stars in count) < 1.5 * len(texts)
