import random
from collections import Counter

import pytest

import corpus_pipeline
from helpers import sentence

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark; "zorgish" is a made-up stand-in for an insult."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    items = [(f"b{i}", sentence(random.Random(i), 40, 9000)) for i in range(3)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def labelled(rnd):
    return [(i, sentence(rnd, 30) + (" zorgish" * 3 if i % 2 == 0 else ""), "a") for i in range(400)]


def texts(df):
    return Counter(r.text for r in df.collect())


def test_toxic_rows_are_judged_by_themselves(spark, folder):
    rnd = random.Random(5)
    calm, rude = [sentence(rnd, 30) for _ in range(4)], [sentence(rnd, 30) + " zorgish" * 3 for _ in range(2)]
    extra = [(None, calm[0], "a"), (None, calm[1], "a"), (None, rude[0], "a"), (901, calm[2], "a"), (901, rude[1], "a"),
             (902, calm[3], "a"), (902, calm[3], "a")]
    left = texts(corpus_pipeline.drop_toxic(spark, spark.createDataFrame(labelled(rnd) + extra, SCHEMA), folder))
    assert [left[t] for t in calm] == [1, 1, 1, 2] and not any(left[t] for t in rude)


def test_one_row_of_each_group_of_duplicates_stays(spark, folder):
    rnd = random.Random(6)
    a, b, c, d = (sentence(rnd, 60) for _ in range(4))
    rows = [(7, a, "a"), (7, a, "a"), (3, a, "b"), (3, a, "b"), (None, a, "a"), (None, b, "a"), (None, b, "a"), (None, c, "a"), (3, d, "a")]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), folder).collect()
    assert sorted((r.text, r.doc_id, r.source) for r in left) == sorted([(a, 3, "b"), (b, None, "a"), (c, None, "a"), (d, 3, "a")])


def test_contaminated_rows_are_judged_by_themselves(spark, folder):
    rnd = random.Random(7)
    clean, copied = [sentence(rnd, 60) for _ in range(2)], sentence(random.Random(1), 40, 9000)
    rows = [(None, clean[0], "a"), (None, copied, "a"), (5, clean[1], "a"), (5, copied, "a")]
    left = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert texts(left) == Counter(clean) and left.columns == ["doc_id", "text", "source"]


def test_documents_without_id_are_mixed_one_by_one(spark, folder):
    rows = [(None, f"{source} {i} words", source) for source in "abc" for i in range(300)]
    found = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), folder)
    sizes = Counter(r.source for r in found.collect())
    assert all(abs(sizes[s] - 150 * w) <= 15 for s, w in zip("abc", (1, 2, 3)))
