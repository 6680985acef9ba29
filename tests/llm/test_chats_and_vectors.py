"""Chat windows and exact search against plain versions."""

import hashlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from paydecl.llm import chat, search


@given(st.lists(st.sampled_from([*chat.CONTROL, "\\", "<", "[", "|", "a", "\n"]), max_size=12).map("".join))
def test_escaping_can_be_undone_and_hides_control_strings(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(string in chat.escape(text) for string in chat.CONTROL)
    assert chat.unescape_role(chat.escape_role(text)) == text and "\n" not in chat.escape_role(text)


def test_windows_hold_each_turn_once(spark):
    # these turns are made up for the test
    turns = [(1, 0, "system", "be brief", 2)] + [(1, k, "assistant" if k % 2 == 0 else "user", f"turn {k} <s>", 10) for k in range(1, 12)]
    turns += [(2, 0, None, None, None), (None, 0, "assistant", "alone", 1), (3, 1, "assistant", "long", 500), (3, 1, "assistant", "long", 500)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, tokens long")
    windows = chat.format_chats(rows, budget=45, history=12)
    first = [r for r in windows.collect() if r.conv_id == 1]
    assert len(first) > 2 and all("be brief" in r.text for r in first)
    assert all(r.repeated == 2 for r in first if r.window)
    found = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv_id in (1, 2, 3, None):
        own = [(role or "", text or "") for c, _, role, text, _ in turns if c == conv_id]
        target = "".join(text for role, text in own if role == "assistant")
        assert found[conv_id].n_turns == len(own)
        assert found[conv_id].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (found[conv_id].loss_chars, found[conv_id].loss_sha256) == (len(target), hashlib.sha256(target.encode()).hexdigest())
    assert chat.read_back(chat.format_chats(rows.limit(0))).count() == 0


def test_long_conversations_are_formatted_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH", 20)
    # these turns are made up for the test
    turns = [(c, k, "system" if k == 0 else "assistant" if k % 2 else "user", f"turn {k:03}", 5) for c in (1, None) for k in range(97)]
    turns += [(2, k, "user", f"turn {k:03}", 5) for k in range(15, 45)] + [(2, None, "assistant", "no turn", 1)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, tokens long")
    windows = chat.format_chats(rows, budget=40, history=12)
    for r in windows.where("conv_id = 1 or conv_id is null").collect():
        found = [int(text[-3:]) for _, text in chat.TURN.findall(r.text)]
        new = found[r.repeated]
        assert found == ([0, *range(max(1, new - 2), new)] if new else []) + list(range(new, found[-1] + 1))
    read = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv_id in (1, None, 2):
        own = sorted((t for t in turns if t[0] == conv_id), key=lambda t: -1 if t[1] is None else t[1])
        assert read[conv_id].turns_sha256 == hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in own).encode()).hexdigest()
        assert read[conv_id].loss_chars == sum(len(t[3]) for t in own if t[2] == "assistant")


def test_search_is_exact(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = np.round(rng.normal(size=(300, 40)), 1)
    vectors[50:90] = vectors[7]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1001, [None] * 40), (1002, [float("nan")] * 40), (1003, [1.0]), (100, [float("inf")] * 40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search.top_k(table.where("vec_id % 100 = 0"), table).collect()
    whole = np.floor(1024 * vectors).astype(int)
    expected = []
    for q in (0, 100, 200):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(300), -scores)) if k != q][:10]
        expected += [(q, rank, k, scores[k]) for rank, k in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == expected
    assert search.top_k(table.limit(0), table).count() == 0
