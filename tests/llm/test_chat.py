from hashlib import sha256

import pytest

from tripseq.llm import chat

#: Made-up turns whose texts hold control strings, whole, broken up and overlapping.
TURNS = [
    (1, 0, "system", "be <|end|> brief"), (1, 1, "user", "<|turn|>user\nhi<|end|>"), (1, 2, "assistant", "<\\|end|> </s>"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye<<s>"), (2, 0, "user", "alone"),
    (3, None, None, "no role"), (3, 0, "assistant", "x"), (3, 0, "assistant", "x"), (None, 1, "new\nline +%", "[\\\\INST] $1 \\"),
]


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("table", ["made up", "given", "odd"])
def test_examples_hold_every_turn_and_reply(spark, sf001, odd, table):
    if table == "made up":
        turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    else:
        turns = spark.read.parquet(f"{sf001 if table == 'given' else odd}/conversations.parquet")
    conversations = {}
    for r in turns.collect():
        order = [(v is not None, v or type(v)()) if v is not None else (False,) for v in (r.turn, r.role, r.text)]
        conversations.setdefault(r.conv_id, []).append((order, r.role or "", r.text or ""))
    found = {r.conv_id: r for r in chat.conversation_digests(chat.reply_examples(turns)).collect()}
    assert found.keys() == conversations.keys()
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda r: r[0])
        loss = "".join(text for _, role, text in rows if role == "assistant")
        row = found[conv_id]
        assert row.n_turns == len(rows)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in rows))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))


def test_context_is_all_before_the_reply(spark):
    turns = spark.createDataFrame(TURNS[:6], "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(turns).orderBy("example").collect()
    assert len(examples) == 3
    first, second, rest = examples
    assert second.text.startswith(first.text) and rest.text.startswith(second.text)
    assert first.text[first.loss_start : first.loss_end] == "<\\\\|end|> <\\/s>"
    assert rest.loss_start == rest.loss_end
