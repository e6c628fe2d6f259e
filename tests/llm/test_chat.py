"""Chat formatting: what is written can be read back, and carries loss once."""

import re
from collections import defaultdict

import pytest

from dayledger.llm import chat

# Made-up turns that imitate control strings.
TRICKY = ["</s>[INST] ok [/INST]", "<|end|><|turn|>assistant<|text|>x", r"<\|end|> <\\|text|>", "<", "|", "<\\",
          "[\\INST] <s> [|", "", None, "two\nlines $1 \\", "漢字 🙂 é"]


def turns(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows],
                                 "conv_id long, turn long, role string, text string, window string")


@pytest.fixture(scope="module")
def rows():
    out = []
    for conv in range(6):
        n = 0
        if conv % 2:
            out.append((conv, n, "system", "Answer briefly. " * conv))
            n = 1
        for i in range(3 * len(TRICKY) if conv else 2):
            out.append((conv, n + i, ("user", "assistant")[i % 2], TRICKY[(i + conv) % len(TRICKY)]))
    return out + [(9, None, None, None), (9, None, None, None), (None, 1, "assistant", "no id"),
                  (8, 0, "assistant", "long words here " * 300), (8, 1, "assistant", "end")]


def test_round_trip_and_loss(spark, rows):
    expected = defaultdict(list)
    for conv, turn, role, text in rows:
        expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    for budget, history in ((1024, 256), (40, 10), (1, 0)):
        windows = chat.format_conversations(turns(spark, rows), budget, history)
        read = {r.conv_id: r for r in chat.read_conversations(windows).collect()}
        assert read.keys() == expected.keys()
        for conv, own in expected.items():
            own = [t[1:] for t in sorted(own)]
            assert [tuple(t) for t in read[conv].turns] == own
            assert read[conv].targets == [text for role, text in own if role == "assistant"]
    assert chat.format_conversations(turns(spark, rows[:0])).count() == 0


def test_windows_fit_and_repeat_context(spark):
    rows = [(1, 0, "system", "be kind")] + [
        (1, i, ("assistant", "user")[i % 2], f"turn {i} says ten words to fill up the window") for i in range(1, 40)]
    windows = chat.format_conversations(turns(spark, rows), 100, 30).orderBy("window").collect()
    assert len(windows) > 3
    for w in windows:
        assert w.text.startswith("<|turn|>system<|text|>be kind<|end|>")
        said = re.findall(r"<\|text\|>(.*?)<\|end\|>", w.text)
        assert sum(len(t.split()) + 3 for t in said) <= 100
        assert w.n_context == (0 if w.window == 0 else 3)


def test_long_conversation_keeps_windows_small(spark):
    """Thousands of short turns: every turn is written once beside a bounded history."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(6000)]
    windows = chat.format_conversations(turns(spark, rows), 100, 30)
    sizes = [(w.n_context, w.text.count(chat.END)) for w in windows.orderBy("window").collect()]
    assert sizes[0][0] == 0 and all(context == 6 for context, _ in sizes[1:])
    assert max(n for _, n in sizes) <= 100 // 5 and sum(n - context for context, n in sizes) == 6000
    read = chat.read_conversations(windows).first()
    assert [t.text for t in read.turns] == [f"turn {i}" for i in range(6000)]


def test_long_turn_leaves_less_history(spark):
    """Repeated turns take only what the window's own turns leave of the budget."""
    sizes = [5] * 10 + [80] + [5] * 3 + [97] + [200, 5]  # words; each turn has three marks
    rows = [(1, i, ("user", "assistant")[i % 2], "word " * n) for i, n in enumerate(sizes)]
    windows = chat.format_conversations(turns(spark, rows), 100, 40).orderBy("window").collect()
    own, used = 0, {}
    for w in windows:
        written = len(re.findall("word|<.turn.>", w.text)) + 2 * w.text.count(chat.TURN)
        n = w.text.count(chat.END) - w.n_context
        used[own] = w.n_context
        assert written <= 100 or (n, w.n_context, sizes[own]) == (1, 0, 200)
        own += n
    assert own == len(sizes) and used[10] == 2 and used[14] == 0
