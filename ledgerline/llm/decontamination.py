"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of ``WINDOW`` words, and a window is a set of
shingles.  For a document to contain a window, it must hold every shingle of it, so
it is enough to look for the one that is rarest in the documents.  A first pass counts
the shingles; a second joins only the rarest one of each window.  Where that
occurs, its place in the window says where the window would start and end.  The
words in between are then compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.materialize import materialize

WINDOW = 13
SHINGLE = 3
STRETCH = 64
# What is sent to every task at once: so many different windows, with so many characters.
WINDOWS_AT_ONCE = 200_000
CHARACTERS_AT_ONCE = 32_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Runs of digits, letters and all characters beyond ASCII, with A-Z lowered."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.array_remove(F.split(lowered, _NO_WORD), "")


def _computed(rows: DataFrame, words: Column, *keep: str) -> DataFrame:
    """``keep`` and ``words``, one row each.  The generator makes sure that the words are made
    once per row; a plain column could be merged into, and run for, each use of it."""
    return rows.select(*keep, F.explode(F.array(words)).alias("words"))


def _shingles(length: int) -> Callable[[Column, Column], Column]:
    """For ``transform`` over ``words``: a hash of the words from each place on."""
    return lambda word, i: F.xxhash64(F.lit(length), word, *[F.get("words", i + k) for k in range(1, length)])


def _windows(items: DataFrame) -> DataFrame:
    """``item_id, length, shingle_words, window``: every window of every item, once per item.

    An item of fewer than ``WINDOW`` words, but not none, is one window."""
    rows = _computed(items.select(F.col("item_id").cast("string"), F.col("text").cast("string")),
                     _words(F.col("text")), "item_id").filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    rows = rows.select("item_id", "words", length.alias("length"))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    return (rows.select("item_id", "words", "length", starts.alias("at"))
            .select("item_id", "length", F.least("length", F.lit(SHINGLE)).alias("shingle_words"),
                    F.slice("words", F.col("at"), F.col("length")).alias("window")).distinct())


def _places(windows: DataFrame, lengths: list[int]) -> DataFrame:
    """``window, length, shingle, place``: each window's shingles and where they start in it."""
    parts = []
    for n in lengths:
        own = windows.filter(F.col("shingle_words") == n).select("window", "length").distinct()
        own = own.select("window", "length", F.explode(F.array("window")).alias("words"))
        hashes = F.slice(F.transform("words", _shingles(n)), F.lit(1), F.col("length") - n + 1)
        parts.append(own.select("window", "length", F.posexplode(hashes).alias("place", "shingle")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rarest(rows: DataFrame, places: DataFrame, lengths: list[int]) -> DataFrame:
    """``window, length, k, place``: the shingle ``k`` of each window that is rarest in the documents.

    A window with a shingle that no document holds is left out."""
    known = F.broadcast(places.select(F.col("shingle").alias("k")).distinct())
    hashes = F.concat(*[F.transform("words", _shingles(n)) for n in lengths])
    seen = rows.select(F.explode(hashes).alias("shingle")).join(known, F.col("shingle") == F.col("k")).groupBy("k").count()
    return (places.join(seen, F.col("shingle") == F.col("k"), "left")
            .groupBy("window", "length")
            .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "shingle", "place")).alias("r"))
            .filter("r.n > 0").select("window", "length", F.col("r.shingle").alias("k"), F.col("r.place").alias("place")))


def _stretches(rows: DataFrame) -> DataFrame:
    """``doc_id, n_words, start, first, words``: texts in stretches of ``STRETCH`` words from ``start`` on.

    ``words`` begins earlier, at ``first``, and ends later, so that it holds every window that has a
    shingle in the stretch.  Later steps copy a row per shingle, which so costs the same in any text."""
    around = WINDOW - 1
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STRETCH))

    def stretch(start: Column) -> Column:
        first = F.greatest(start - around, F.lit(0))
        return F.struct(start.alias("start"), first.alias("first"),
                        F.slice("words", first + 1, F.lit(STRETCH + 2 * around)).alias("words"))

    return (rows.select("doc_id", F.size("words").alias("n_words"), F.explode(F.transform(starts, stretch)).alias("s"))
            .select("doc_id", "n_words", "s.*"))


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, n_words, item_id, begin, length``: where the windows occur, and one row of NULLs for each document."""
    lengths = [r[0] for r in windows.select("shingle_words").distinct().orderBy("shingle_words").collect()]
    rows = _computed(docs, _words(F.col("text")), "doc_id")
    own = [F.lit(None).cast(t).alias(c) for c, t in (("item_id", "string"), ("begin", "int"), ("length", "int"))]
    if not lengths:
        return rows.select("doc_id", F.size("words").alias("n_words"), *own)
    prefix = F.broadcast(materialize(_rarest(rows, materialize(_places(windows, lengths)), lengths)))
    skipped = F.col("start") - F.col("first")
    hashes = [F.slice(F.transform("words", _shingles(n)), skipped + 1, F.lit(STRETCH)) for n in lengths]
    # One more entry in a text's first stretch reports the document itself.
    document = F.when(F.col("start") == 0, F.array(F.lit(None).cast("long"))).otherwise(F.array().cast("array<long>"))
    in_stretch = F.greatest(F.least(F.size("words") - skipped, F.lit(STRETCH)), F.lit(1))
    begin = F.col("start") + F.pmod(F.col("at"), in_stretch) - F.col("place")
    fits = (begin >= 0) & (begin + F.col("length") <= F.col("n_words"))
    same = F.slice("words", F.greatest(begin - F.col("first"), F.lit(0)) + 1, F.col("length")) == F.col("window")
    found = (_stretches(rows).select("*", F.posexplode(F.concat(*hashes, document)).alias("at", "shingle"))
             .join(prefix, F.col("shingle") == F.col("k"), "left")
             .filter(F.col("shingle").isNull() | (F.col("k").isNotNull() & fits & same))
             .select("doc_id", "n_words", "window", begin.alias("begin"), "length"))
    items = windows.select(F.col("window").alias("w"), "item_id")
    return found.join(items, F.col("window") == F.col("w"), "left").select("doc_id", "n_words", "item_id", "begin", "length")


def contamination(docs: DataFrame, benchmark: DataFrame, least_one_in: int = 20, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Which benchmark items every document holds passages of, and how much of it they cover.

    ``benchmark`` has ``item_id`` and ``text``.  A document word is hit if it lies in an
    occurrence of a window; a document is contaminated if it has hits and they are at
    least one in ``least_one_in`` of its words.  A large benchmark is searched in blocks of about
    ``WINDOWS_AT_ONCE`` windows, each in two passes over the documents.  A NULL text
    has no words.  Documents need distinct IDs; rows of one ID are judged together.
    Returns ``doc_id, n_words, n_hit, items, contaminated``; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    windows = materialize(_windows(benchmark))
    size = (windows.select("window").distinct()
            .agg(F.count("*"), F.coalesce(F.sum(F.length(F.concat_ws(" ", "window"))), F.lit(0))).first())
    blocks = max(1, -(-size[0] // WINDOWS_AT_ONCE), -(-size[1] // CHARACTERS_AT_ONCE))
    found = None
    for block in range(blocks):
        part = windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        hits = _occurrences(rows, part)
        found = hits if found is None else found.unionByName(hits)
    spans = (found.groupBy("doc_id", "begin").agg(F.max("length").alias("length"), F.max("n_words").alias("n_words"),
                                                  F.collect_set("item_id").alias("items")))
    earlier = Window.partitionBy("doc_id").orderBy(F.col("begin").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("begin") + F.col("length")
    new = F.greatest(end - F.greatest("begin", F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0))
    n_hit = F.coalesce(F.sum("new"), F.lit(0)).cast("long")
    return (spans.withColumn("new", new).groupBy("doc_id")
            .agg(F.max("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * least_one_in >= F.col("n_words"))))
