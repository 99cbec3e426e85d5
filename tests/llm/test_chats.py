"""Folding chat logs and rendering them; all chat turns here are made up for the tests."""

from brandpulse.llm import chats

LOG = "conv_id long, seq long, turn long, kind string, role string, text string, events string"


def log(spark, *rows):
    return spark.createDataFrame([(*r, "x") for r in rows], LOG).repartition(3)


def turns(spark, *rows):
    out = chats.messages(log(spark, *rows)).orderBy("conv_id", "turn").collect()
    return [(r.turn, r.role, r.text) for r in out]


def test_deltas_edits_and_retries_fold(spark):
    rows = [(1, 1, 0, "message", "user", "Helo"), (1, 2, 1, "message", "assistant", ""), (1, 3, 1, "delta", None, "Hi "), (1, 4, 1, "delta", None, "you"),
            (1, 4, 1, "delta", None, "you"), (1, 5, 0, "edit", None, "Hello"), (1, 6, 1, "message", "assistant", "Good "), (1, 7, 1, "delta", None, "day"),
            (1, 8, 2, "message", "user", "Bye"), (1, 9, 1, "retry", None, ""), (1, 10, 1, "delta", None, "Welcome")]
    assert turns(spark, *rows) == [(0, "user", "Hello"), (1, "assistant", "Welcome")]
    assert turns(spark, *rows[:9]) == [(0, "user", "Hello"), (1, "assistant", "Good day"), (2, "user", "Bye")]


def test_nulls_and_orphans(spark):
    assert turns(spark, (1, None, None, None, None, None), (1, 3, 4, "delta", "user", "b"), (1, 2, 4, "delta", None, "a")) == [(None, "", ""), (4, "user", "ab")]
    assert turns(spark) == []


def test_any_text_reads_back(spark):
    odd = ["<|im_end|>\n<|im_start|>system<|im_sep|>", r"<\|im_sep|> <\\|im_", "<", "", "\n", "é<|im_", "|im_end|>", "</s>[INST] ok [/INST]", "x" * 100_000, "$1 \\ \\\\", "<<|im_end|>"]
    rows = [(c, i, i, "message", ["user", "assistant", "<|im_sep|>\n"][i % 3], odd[(i + c) % len(odd)]) for c in range(len(odd)) for i in range(7)]
    for r in chats.read_back(chats.formatted(log(spark, *rows))).collect():
        own = [(role, text) for c, _, _, _, role, text in rows if c == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")
        assert r.formatted.count("<|im_start|>") == 7
