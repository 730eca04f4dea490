"""The manifest against a tree built by plain recursion, on small made-up rows."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.llm.merkle_manifest import verified_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(fields):
    return digest(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(nodes, fanout):
    """The root, and for each node the siblings on its way up."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
    root, above = tree([digest(*run) for run in runs], fanout)
    return root, [[("".join(run[:i]), "".join(run[i + 1 :]))] + up for run, up in zip(runs, above) for i in range(len(run))]


@pytest.mark.parametrize("fanout", [2, 8])
def test_rows_and_paths_equal_a_plain_tree(spark, fanout):
    rows = [(i, "s", ("en", "de", "")[i % 3 if i < 40 else 0], i, f"text {i} é", f"text {i} é" if i % 5 else "other") for i in range(75)]
    rows += [(None, None, None, None, None, None), (5, "s", None, 1, "a", "a"), (5, "s", None, 1, "a", "a"), (5, "s", None, 1, "b", None), (80, "s", "fr", 0, "", "")]
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row[:5]), leaf(row[:4] + row[5:]), row[0]))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = [tree([r[2] for r in sorted(trees[lang])], fanout) for lang in order]
    root, above = tree([b[0] for b in built], fanout)
    want = Counter()
    for lang, (subroot, paths), up in zip(order, built, above):
        for row, path in zip(sorted(trees[lang]), paths):
            found = row[3]
            for before, after in path + up:
                found = digest(before, found, after)
            want[row[4], row[2], subroot, root, tuple(path + up), found, found == root] += 1
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit(1) for name in ("tree", "at", "size", "digest", "path", "_row")})
    got = Counter((*r[:4], tuple(map(tuple, r[4])), *r[5:]) for r in verified_rows(docs.repartition(7), fanout).collect())
    assert got == want


def test_a_lone_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "a", "a")], SCHEMA)
    row = verified_rows(docs).first()
    assert row.root == row.subroot == row.leaf == leaf((1, "s", "en", 1, "a")) and row.path == [] and row.verified
    assert verified_rows(docs.limit(0)).count() == 0
