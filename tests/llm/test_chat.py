import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from kindred.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def test_digests_match_the_turns(spark):
    # Made up: texts that imitate the template's own markers and escapes.
    texts = ["<|end|>", "a <|turn|>assistant<|text|> b", "\\<|", "<\\|", "\\\\", "", None, "é😀\n", "<|", "<<||"]
    rows = [(i, 0, "user", t) for i, t in enumerate(texts)] + [(i, 1, "assistant", t) for i, t in enumerate(texts[::-1])]
    got = {r.conv_id: r for r in chat.format_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(texts)
    for i, (asked, answer) in enumerate(zip(texts, texts[::-1])):
        lines = f"user\n{asked or ''}\nassistant\n{answer or ''}\n"
        assert got[i].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert got[i].loss_sha256 == hashlib.sha256((answer or "").encode()).hexdigest()
        assert (got[i].n_turns, got[i].loss_chars, got[i].valid) == (2, len(answer or ""), True)


@settings(max_examples=15, deadline=None)
@given(texts=st.lists(st.text("<|\\>endturx", max_size=12), min_size=1, max_size=8))
def test_any_text_is_read_back(spark, texts):
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, SCHEMA))
    read = formatted.select(chat.read_turns(chat.formatted_text(formatted.segments)).alias("t")).first().t
    assert [tuple(t) for t in read] == [(r[2], r[3]) for r in rows]


def test_state_machine_and_odd_rows(spark):
    orders = {1: ["system", "user", "assistant"], 2: ["assistant", "user"], 3: ["user", "user"], 4: ["system"],
              5: ["user", None], 6: ["user", "assistant", "system"], None: ["user"]}
    rows = [(c, i, role, "x") for c, roles in orders.items() for i, role in enumerate(roles)]
    got = {r.conv_id: (r.valid, r.n_turns) for r in chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (True, 3), 2: (False, 2), 3: (False, 2), 4: (False, 1), 5: (False, 2), 6: (False, 3), None: (True, 1)}
    assert chat.format_digests(spark.createDataFrame([], SCHEMA)).count() == 0
