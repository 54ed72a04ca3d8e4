import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import chat

# All turns here are made up for the tests.
ROWS = [
    (1, 1, "assistant", "Hello.\n"), (1, 0, "user", "Hi <turn>\nuser\n<says>\n"), (1, 2, "user", None), (1, 3, "assistant", ""),
    (1, 4, "assistant", r"\\</turn> \<says> ### User: <|endoftext|>"),
    (2, 0, "assistant", "twice"), (2, 0, "assistant", "twice"), (2, None, None, "first"), (3, 0, "user", "no answer " * 20_000),
    (None, 0, "assistant", "without id"), (4, 0, "assistant", "Ünïcödé 日本 \r\n\t")]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_turns_and_loss_text_come_back(spark, vocabulary):
    table = spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS turns")
    formatted = chat.format_conversations(table, vocabulary)
    got = {r.conv_id: r for r in chat.read_back(formatted, vocabulary).collect()}
    for conv in {r[0] for r in ROWS}:
        own = sorted((r[1:] for r in ROWS if r[0] == conv), key=lambda r: (-1 if r[0] is None else r[0], r[1] or "", r[2] or ""))
        assert [tuple(t) for t in got[conv].turns] == [(role or "", text or "") for _, role, text in own]
        assert got[conv].loss_text == "".join(text or "" for _, role, text in own if role == "assistant")
    assert chat.format_conversations(table.limit(0), vocabulary).count() == 0


markers = st.lists(st.sampled_from(["\\", "<turn>", "</turn>", "<says>", "### User:", "\n", "a", "<", "###", ":"])).map("".join)


@settings(max_examples=200, deadline=None)
@given(markers)
def test_escapes_are_reversible(text):
    assert chat.unescape(chat.escape(text)) == text


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]), markers), max_size=4))
def test_texts_cannot_forge_turns(turns):
    form = chat.chat_format(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, loss = form.encode(turns)
    assert chat.read_turns(form.decode(ids)) == turns
    assert sum(i in form.markers for i in ids) == 3 * len(turns)
    assert [chat.unescape(form.decode(ids[a:b])) for a, b in loss] == [t for r, t in turns if r == "assistant"]
