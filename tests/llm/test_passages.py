import random
import re

from helpers import documents, sentence
from ledgerline.llm.decontamination import contamination
from ledgerline.llm.substring_dedup import remove_repeated_passages


def without_repeats(docs, window=50):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs.items()}
    first, out = {}, {}
    for i in sorted(words):
        for s in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][s:s + window]), i)
    for i, w in words.items():
        gone = [False] * len(w)
        for s in range(len(w) - window + 1):
            if first[tuple(w[s:s + window])] < i:
                gone[s:s + window] = [True] * window
        out[i] = len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)
    return out


def test_repeated_passages_equal_brute_force(spark):
    rnd = random.Random(8)
    shared = [sentence(rnd, n) for n in (49, 50, 51, 83, 84, 85, 400)]
    docs = {1: None, 2: "", 3: "la " * 300, 4: "la " * 120 + "end", 5: "a b " * 90}
    for i in range(6, 60):
        parts = [sentence(rnd, rnd.randrange(60))] + [x for _ in range(3) for x in (rnd.choice(shared), sentence(rnd, rnd.randrange(4)))]
        docs[i] = "\n".join(parts)
    for i in range(60, 80):  # near copies with one word changed
        words = docs[rnd.randrange(6, 60)].split()
        words[rnd.randrange(len(words))] = "changed"
        docs[i] = " ".join(words)
    found = remove_repeated_passages(documents(spark, [(i, t, None) for i, t in docs.items()])).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == without_repeats(docs)
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_contamination_equals_brute_force(spark):
    rnd = random.Random(9)
    items = [("a", sentence(rnd, 40, 30)), ("b", sentence(rnd, 13, 30)), ("c", sentence(rnd, 5, 30)), ("d", "Lone!"), ("e", "two words"),
             ("f", ""), ("g", None), ("a", "again here"), ("h", "the the the the the the the the the the the the the the")]
    docs = {1: None, 2: "", 3: "lone", 4: "the " * 40, 5: "Two, WORDS; and two words", 6: "two", 7: "É lone é"}
    for i in range(8, 70):
        cut = (rnd.choice(items)[1] or "").split()
        a = rnd.randrange(len(cut) + 1)
        docs[i] = f"{sentence(rnd, rnd.randrange(200), 30)}, {' '.join(cut[a:] if i % 3 else cut).upper()} {sentence(rnd, rnd.randrange(9), 30)}"

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))

    windows = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for s in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[s:s + n]), set()).add(item)
    table = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in contamination(documents(spark, [(i, t, None) for i, t in docs.items()]), table).collect()}
    assert found.keys() == docs.keys()
    for i, text in docs.items():
        w, hit, of = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for s in range(len(w) - n + 1):
                if named := windows.get(tuple(w[s:s + n])):
                    hit |= set(range(s, s + n))
                    of |= named
        r = found[i]
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(of)), text
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(w))


def test_contamination_without_a_benchmark_or_documents(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    row = contamination(documents(spark, [(1, "some text", None)]), none).first()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)
    some = spark.createDataFrame([("a", "some text")], "item_id string, text string")
    assert contamination(documents(spark, []), some).count() == 0


def test_contamination_of_a_very_long_text(spark):
    """Passages at both ends and across the stretches that a text is searched in."""
    rnd = random.Random(10)
    passage = sentence(rnd, 13)
    for before in (0, 1, 51, 52, 63, 64, 65, 100_000):
        text = " ".join(["x"] * before + [passage] + ["y"] * 70)
        row = contamination(documents(spark, [(1, text, None)]), spark.createDataFrame([("a", passage)], "item_id string, text string")).first()
        assert (row.n_words, row.n_hit, row["items"]) == (before + 83, 13, ["a"])
