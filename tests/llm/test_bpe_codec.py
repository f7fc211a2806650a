import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from ledgerline.llm.bpe_codec import PieceEncoder, decode_ids, encode_texts
from helpers import TOKENIZER, documents

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equals_the_library_both_ways(spark):
    rnd = random.Random(5)
    # Made up: texts of odd characters, special strings and repeated syllables.
    odd = ["é", "é", "ß", "İ", "ΑΣ", "中文", "\x1c", "\x85", " ", "😀", "'s", "'LL", "ᲊ", "͸",
           "<|endoftext|>", "<|startoftext|", "a", "aa", "A", "ing.", "tion", " ", " ", "\n", "42", "..", "!?", ","]
    texts = ["".join(rnd.choices(odd, k=rnd.randrange(1, 40))) for _ in range(500)]
    texts += ["".join(rnd.choices("aaabeinrst", k=rnd.randrange(1, 60))) for _ in range(500)]
    texts += ["word " * 60_000, "x" * 20_000, "", None, " \t", texts[0], texts[0]]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(None, "no id", "a"), (3, texts[3], "a")]
    library = Tokenizer.from_file(WORDS)
    want = []
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), array("I", ids).tobytes(), library.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id, r.n_tokens, bytes(r.ids), r.decoded)
           for r in decode_ids(encode_texts(documents(spark, rows), WORDS), WORDS).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_every_prefix_has_the_encoding_that_merging_gives():
    """A small vocabulary with repeated letters, where equal merges compete."""
    merges = [("a", "a"), ("a", "b"), ("aa", "a"), ("aa", "aa"), ("b", "ab"), ("b", "aa"), ("ab", "ab")]
    vocab = {t: i for i, t in enumerate(["a", "b", *(x + y for x, y in merges)])}
    encoder, names = PieceEncoder(vocab, merges), list(vocab)

    def merged(word):
        symbols = list(word)
        for left, right in merges:  # later merges need what earlier ones make
            place = 0
            while place < len(symbols) - 1:
                if (symbols[place], symbols[place + 1]) == (left, right):
                    symbols[place:place + 2] = [left + right]
                place += 1
        return symbols

    for number in range(1, 1 << 11):
        word = bin(number)[3:].translate({48: "a", 49: "b"})
        assert [names[i] for i in encoder.encode(word)] == merged(word)


def test_no_rows_and_other_tokenizers(spark):
    assert decode_ids(encode_texts(documents(spark, []), WORDS), WORDS).count() == 0
    with pytest.raises(ValueError):
        encode_texts(documents(spark, [(1, "a", "b")]), TOKENIZER).count()
