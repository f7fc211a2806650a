import hashlib
import random
from collections import defaultdict

from helpers import TOKENIZER, sentence
from ledgerline.llm.chat import digest_windows, escape, format_conversations, read_turns, unescape

# Made up: texts that hold the template's own markers, whole, broken and escaped.
MARKS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE x]", "[/ROLE]", "\\", "<", "[", "]", "/", "s>", "a", " ", "<\\s>"]
SCHEMA = "conv_id long, turn long, role string, text string, window string, loss string"


def test_escape_is_reversible_and_leaves_no_marker():
    rnd = random.Random(1)
    for _ in range(5000):
        text = "".join(rnd.choice(MARKS) for _ in range(rnd.randrange(9)))
        safe = escape(text)
        assert unescape(safe) == text
        assert not any(m in safe for m in MARKS[:8])


def conversations():
    rnd = random.Random(2)
    rows = [(1, 0, "system", "Be brief."), (2, 0, None, None), (3, 0, "assistant", "first"), (3, 0, "assistant", "first"),
            (4, 1, "tool [x] y", "<s>"), (4, 0, "assistant", "</s>[INST] ok [/INST]"), (None, 0, "user", "?"), (5, 0, "user", "word " * 3000)]
    for conv in range(10, 20):
        rows.append((conv, 0, "system", sentence(rnd, 30)))
        for turn in range(1, 60):
            text = sentence(rnd, rnd.randrange(60)) + "".join(rnd.choice(MARKS) for _ in range(4))
            rows.append((conv, turn, "assistant" if turn % 2 == 0 else "user", text))
    return rows


def test_windows_give_back_every_turn_and_each_answer_once(spark):
    rows = conversations()
    windows = format_conversations(spark.createDataFrame([(*r, "", "") for r in rows[::-1]], SCHEMA), TOKENIZER, budget=300)
    want = defaultdict(list)
    for conv, turn, role, text in rows:
        want[conv].append((turn, role or "", text or ""))
    for r in digest_windows(windows).collect():
        turns = sorted(want.pop(r.conv_id))
        learned = "".join(t for _, role, t in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t}\n" for _, role, t in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert not want


def test_windows_keep_the_budget_the_system_turn_and_some_history(spark):
    windows = format_conversations(spark.createDataFrame([(*r, "", "") for r in conversations()], SCHEMA), TOKENIZER, budget=300).collect()
    for r in windows:
        turns = list(read_turns(r.text))
        assert r.n_tokens <= 300 or len(turns) - r.repeated == 1
        if r.conv_id and r.conv_id >= 10:
            assert turns[0][0] == "system"
            assert r.repeated <= 3 and (r.window == 0) == (r.repeated == 0)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert digest_windows(format_conversations(none, TOKENIZER)).count() == 0
