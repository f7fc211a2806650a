import random

import numpy as np

from helpers import documents, sentence
from ledgerline.llm.toxicity import maximal_segments, score_toxicity, train_toxicity


def split_at_best(scores, begin, end):
    """Maximal segments by their definition: the best one, then the same on either side of it."""
    best = max(((sum(scores[a:b]), -(b - a), -a, a, b) for a in range(begin, end) for b in range(a + 1, end + 1)), default=None)
    if best is None or best[0] <= 0:
        return []
    return split_at_best(scores, begin, best[3]) + [best[3:]] + split_at_best(scores, best[4], end)


def test_segments_equal_their_definition():
    rnd = random.Random(1)
    for _ in range(300):
        scores = [rnd.choice([-3.17, -1.03, -0.51, 0.77, 2.11, 1.31]) + rnd.random() / 1000 for _ in range(rnd.randrange(18))]
        assert [(a, b) for a, b, _ in maximal_segments(np.array(scores))] == split_at_best(scores, 0, len(scores))


# Made up: stand-ins for insults.
BAD = ["zorgish", "zorgly", "blagful", "blagfully"]


def corpus(rnd, n):
    rows, labels = [], []
    for i in range(n):
        words, toxic = sentence(rnd, rnd.randrange(5, 200)).replace("w", "w" * 3).translate(str.maketrans("0123456789", "abcdefghij")).split(), i % 4 == 0
        if toxic:
            for _ in range(3):
                words.insert(rnd.randrange(len(words)), rnd.choice(BAD))
        rows.append((i, " ".join(words), None))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_texts_are_told_apart(spark):
    rows, labels = corpus(random.Random(2), 900)
    docs = documents(spark, rows)
    marks = spark.createDataFrame(labels[:600] + [(5000, 1), (601, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, marks)
    extra = documents(spark, [(9001, None, None), (9002, "", None), (9003, "calm words " * 30000, None), (9003, "zorgish", None)])
    found = score_toxicity(docs.unionByName(extra), model).collect()
    assert len(found) == 904 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    right = [r.predicted == labels[r.doc_id][1] for r in found if 600 <= r.doc_id < 900]
    assert np.mean(right) >= 0.95
    assert all(r.predicted == 0 for r in found if r.doc_id in (9001, 9002))
    begin, end, _ = model.passages("www aaa www blagful zorgly zorgish www aaa")[0]
    assert (begin, end) == (3, 6)


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, [(1, "some text", None)])
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.predicted for r in score_toxicity(docs, model).collect()] == [0]
    assert score_toxicity(documents(spark, []), model).count() == 0
