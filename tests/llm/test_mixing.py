import random

import pytest

from helpers import documents, sentence
from ledgerline.llm.mixing import mix, mixing_plan


def shared_by_weight(sizes, weights=(1, 2, 3), most=3):
    """Deal out the total, then again what is above a limit, until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full = dict.fromkeys(names, 0.0), set()
    left = float(sum(sizes.values()))
    while left > 1e-9:
        open_ = [s for s in names if s not in full]
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in open_:
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                full.add(s)
    return target


def rows():
    rnd = random.Random(2)
    spread = {"b": 300, "B": 40, "é": 25, None: 60, "tiny": 1, "a": 200}
    found = [(sentence(rnd, rnd.choice([1, 5, 50, 400])), s) for s, n in spread.items() for _ in range(n)]
    found += [(None, "empty"), ("", "empty"), (None, None)]
    return [(i, t, s) for i, (t, s) in enumerate(found)]


def test_targets_and_what_is_taken(spark):
    data = rows()
    found = mixing_plan(documents(spark, data)).collect()
    sizes = {}
    for _, text, source in data:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = shared_by_weight(sizes)
    assert len(found) == len(data)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.size == len((data[r.doc_id][1] or "").split())
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 0.02 * want[source] + 5
    again = mixing_plan(documents(spark, data[::-1])).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in found}


def test_mix_repeats_whole_rows(spark):
    docs = documents(spark, rows())
    copies = {r.doc_id: r.copies for r in mixing_plan(docs).collect()}
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    found = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert found == {i: n for i, n in copies.items() if n}


def test_nothing_to_mix(spark):
    assert mixing_plan(documents(spark, [])).count() == 0
    assert [r.taken for r in mixing_plan(documents(spark, [(1, None, None)])).collect()] == [0]
