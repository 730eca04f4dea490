"""Parity signatures must let every pair of similar sets through and keep most others out."""

import numpy as np
import pyarrow as pa

from cadence.llm import jaccard_join
from cadence.llm.jaccard_join import SizeAwareKeys, alike_signatures, linked_sets, signature


def _components(n, pairs):
    label = list(range(n))
    for i, j in pairs:
        old, new = label[i], label[j]
        label = [new if x == old else x for x in label]
    return label


def test_similar_sets_stay_connected_and_strangers_apart():
    draw = np.random.default_rng(5)
    sets = []
    for size in (1, 2, 3, 9, 40, 63, 64, 65, 300, 1100):
        base = draw.integers(0, 2**64, size, np.uint64)
        for changed in (0, size // 12, size // 6, size // 3):
            sets.append(np.unique(np.concatenate([base[changed:], draw.integers(0, 2**64, changed // 2, np.uint64)])))
    keys = SizeAwareKeys(80)
    linked, alike = [], []
    classes = [keys.size_class(len(s)) for s in sets]
    for scheme in range(max(classes) + 2):
        members = sorted((i for i, c in enumerate(classes) if c in (scheme - 1, scheme)), key=lambda i: len(sets[i]))
        if members:
            found = alike_signatures(
                np.array([len(sets[i]) for i in members]), [signature(sets[i]) for i in members],
                sum(classes[i] < scheme for i in members), 80)
            alike += [(members[i], members[j]) for i, j in found]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 80 * (len(a) + len(b) - shared):
                linked.append((i, j))
    groups = _components(len(sets), alike)
    assert linked and all(groups[i] == groups[j] for i, j in linked)
    large = [i for i, s in enumerate(sets) if len(s) >= 150]
    assert len({groups[i] for i in large}) >= 2
    assert not {groups[i] for i in large if len(sets[i]) <= 300} & {groups[i] for i in large if len(sets[i]) > 600}


def test_families_connect_exactly_what_links_connect():
    draw = np.random.default_rng(11)
    bases = [draw.integers(0, 2**64, 60, np.uint64) for _ in range(4)]
    sets = []
    for _ in range(160):
        items = bases[draw.integers(0, 4)].copy()
        changed = draw.integers(0, 9)
        items[draw.choice(60, changed, replace=False)] = draw.integers(0, 2**64, changed, np.uint64)
        sets.append(np.unique(items[draw.integers(0, 6):]))
    sets += [bases[0][:1], bases[0][:1], bases[1][:2]]
    links = []
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 90 * (len(a) + len(b) - shared):
                links.append((i, j))
    forest = linked_sets(sets, 90)
    expected, found = _components(len(sets), links), _components(len(sets), forest)
    assert len(forest) == len(sets) - len(set(expected))
    assert len(set(zip(expected, found))) == len(set(expected)) == len(set(found)) > 4


def test_keys_are_held_for_few_documents_at_a_time(monkeypatch):
    texts = [f"one two three four five six {i % 4}" for i in range(10)]
    docs = pa.RecordBatch.from_pydict({"doc_id": list(range(10)), "text": texts, "text_key": list(range(10))})
    whole = pa.Table.from_batches(jaccard_join._keyed(iter([docs]), 2, 80)).to_pydict()
    monkeypatch.setattr(jaccard_join, "KEYED_DOCUMENTS", 3)
    parts = list(jaccard_join._keyed(iter([docs]), 2, 80))
    assert [len(part) for part in parts] == [3, 3, 3, 1]
    dealt = pa.Table.from_batches(parts).to_pydict()
    assert all(whole[name] == dealt[name] for name in ("doc_id", "n_shingles", "node", "size_class", "signature", "text_key"))
    assert {key for keys in whole["keys"] for key in keys} == {key for keys in dealt["keys"] for key in keys}
