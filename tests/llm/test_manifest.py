"""Manifests and proofs against a tree built in one piece."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from farelake.llm import manifest


def h(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, place):
    path = []
    for nodes in levels[:-1]:
        begin = place - place % 8
        path.append(("".join(nodes[begin:place]), "".join(nodes[place + 1 : begin + 8])))
        place //= 8
    return path


def plain_proofs(rows):
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: g.encode())
    trees = [tree([r[2] for r in groups[g]]) for g in names]
    top, out = tree([t[-1][0] for t in trees]), []
    for i, (name, levels) in enumerate(zip(names, trees)):
        for place, (doc_id, _, leaf, current) in enumerate(groups[name]):
            path, node = siblings(levels, place) + siblings(top, i), current
            for left, right in path:
                node = h(left + node + right)
            proof = h("".join(a + b for a, b in path))
            out.append((doc_id, leaf, levels[-1][0], top[-1][0], proof, node, node == top[-1][0]))
    return sorted(out)


@pytest.mark.parametrize("height", [1, 2, 4])
def test_proofs_equal_one_tree(spark, height):
    """Low superblocks send the same rows through several trees of trees."""
    random.seed(height)
    sizes = {"": 1, "=a": 64, "=b": 65, "=ä": 700, **{f"=g{i}": i for i in range(1, 12)}}
    rows = [(i, g, h(f"{g}{i}"), h(f"{g}{i}" if i % 3 else "changed")) for g, n in sizes.items() for i in range(n)]
    random.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, grp string, leaf string, current string")
    found = manifest.prove(frame.withColumn("place", F.lit("clash")).repartition(5), height).collect()
    assert sorted(map(tuple, found)) == plain_proofs(rows)


def test_rows_with_repeated_or_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, grp string, leaf string, current string"
    rows = [(None, "", "b", "b"), (4, "", "a", "a"), (4, "", "a", "a"), (None, "=x", "c", "d")]
    found = manifest.prove(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["verified"] for r in found) == [False, True, True, True]
    assert len({r["root"] for r in found}) == 1
    assert manifest.prove(spark.createDataFrame([], schema)).collect() == []


def test_row_digest(spark):
    row = spark.createDataFrame([(7, None, "é")], "a long, b string, c string")
    found = row.select(manifest.row_digest([F.col("a"), F.col("b"), F.col("c")])).first()[0]
    assert found == h("1:7-2:é")
