import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from helpers import TOKENIZER, documents
from ledgerline.llm.token_counts import TokenCounter, count_tokens
from ledgerline.llm.token_files import decode_ranks, encode_ranks, token_file_index, write_token_files

# Made up: white space of all kinds, special strings, contractions, marks and rare letters.
PARTS = [" ", "  ", "\n", "\t", "\x85", "\xa0", " ", "　", "\x1c", "a", "the", "It's", "'ll", "é", "ß",
         "12", "²", "!", "a.", ".", ",", "_.", "<|endoftext|>", "<|endof", "\U0001f600", "न", "word"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    mixed = ["".join(rnd.choice(PARTS) for _ in range(rnd.randrange(15))) for _ in range(3000)]
    return [None, "", " ", "a" * 5000, "word " * 9000, *mixed]


def expected_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(library, texts):
    counter = TokenCounter(open(TOKENIZER, encoding="utf-8").read())
    assert [counter.count(t or "") for t in texts] == [len(expected_ids(library, t)) for t in texts]


def test_count_tokens_over_a_table(spark, library, texts):
    texts = texts[:60]
    rows = count_tokens(documents(spark, [(i, t, None) for i, t in enumerate(texts)]), TOKENIZER).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(expected_ids(library, text)))
        assert r.over_limit == (r.n_tokens > 1024)
    assert len(rows) == len(texts)


def test_byte_code_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        control, data = encode_ranks(ranks[:n])
        assert len(control) == -(-n // 4)
        assert decode_ranks(control, data, n).tolist() == ranks[:n].tolist()


def test_files_read_back_in_document_order(spark, library, texts, tmp_path):
    rows = [(i * 5 % 301 - 20, t) for i, t in enumerate(texts[:301])]
    docs = documents(spark, [(i, t, None) for i, t in rows] + [(500, "twice", None)] * 2)
    write_token_files(docs, TOKENIZER, str(tmp_path / "files"))
    found = sorted(token_file_index(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    start = 0
    for (doc_id, text), r in zip(sorted(rows + [(500, "twice")] * 2, key=lambda r: r[0]), found, strict=True):
        ids = [*expected_ids(library, text), 0]
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_tables(spark, tmp_path):
    none = documents(spark, [])
    assert count_tokens(none, TOKENIZER).count() == 0
    write_token_files(none, TOKENIZER, str(tmp_path / "files"))
    assert token_file_index(spark, str(tmp_path / "files")).count() == 0
