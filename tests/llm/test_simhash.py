import random

import xxhash
from pyspark.sql import functions as F

from helpers import documents, sentence
from ledgerline.llm.components import connected_components
from ledgerline.llm.simhash import fingerprint, near_duplicates, near_links


def components(links):
    """Union by hand: the smallest node that each node reaches."""
    root = {n: n for pair in links for n in pair}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in root}


def test_components_of_chains_stars_and_random_links(spark):
    rnd = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(50)] + [(7, 7)]
    links += [tuple(rnd.sample(range(1000, 1300), 2)) for _ in range(160)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == components([x for x in links if x[0] != x[1]])


def test_links_are_complete(spark):
    rnd = random.Random(4)
    prints = {rnd.getrandbits(64) for _ in range(40)}
    for p in list(prints):  # neighbours in 1 to 4 bits, and neighbours of these
        for _ in range(12):
            p ^= sum(1 << b for b in rnd.sample(range(64), rnd.randrange(1, 5)))
            prints.add(p)
    nodes = list(enumerate(p - (1 << 64) if p >> 63 else p for p in prints))
    found = {tuple(sorted(r)) for r in near_links(spark.createDataFrame(nodes, "node long, fp long")).collect()}
    signed = (1 << 64) - 1
    assert found == {(i, j) for i, a in nodes for j, b in nodes if i < j and ((a ^ b) & signed).bit_count() <= 2}
    assert len(found) > 50


def test_fingerprint_follows_its_definition():
    rnd = random.Random(5)
    for text in ["", " \t", "One", "one TWO", "É é A", sentence(rnd, 300), "a b c " * 40]:
        words = text.encode().lower().split()
        parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        assert fingerprint(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(None, 3) == 0


def test_near_duplicates_of_odd_rows(spark):
    rnd = random.Random(6)
    long = sentence(rnd, 3000)
    rows = [(5, long, None), (3, long + " end", None), (9, long.upper(), None), (8, None, None), (4, "", None), (6, "other text", None),
            (6, "other text", None)]
    found = near_duplicates(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (4, 4), (5, 3), (6, 6), (6, 6), (8, 4), (9, 3)]
    assert {r.fingerprint for r in found if r.doc_id in (4, 8)} == {"0" * 16}
    assert near_duplicates(documents(spark, [])).count() == 0
    assert near_duplicates(documents(spark, rows).filter(F.col("doc_id") == 6)).count() == 2
