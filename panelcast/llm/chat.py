r"""Formatting conversations for training, token by token, with a loss mask.

Each role and text is encoded on its own and reserved ids are put between them, so no text can
turn into a control token.  The formatted string marks turns as

    <turn>
    role
    <says>
    text
    </turn>

and a marker inside a role or text gets one more backslash in front, which reading takes away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The markers of the formatted string; their ids follow the vocabulary's in this order.
TURN, SAYS, END = "<turn>\n", "\n<says>\n", "\n</turn>\n"
# Also escaped: the heading that many chat formats use for a turn.
_CONTROL = re.compile(r"(\\*)(</?turn>|<says>|### ?[A-Za-z]+:)")
_ESCAPED = re.compile(r"\\(\\*)(</?turn>|<says>|### ?[A-Za-z]+:)")


def escape(text: str) -> str:
    r"""One more backslash before every marker, after those it already has."""
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class ChatFormat:
    """Turns (role, text) to ids and back; ``path`` is a byte-level vocabulary, so no text is lost."""

    def __init__(self, path: str, loss_role: str = "assistant"):
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.tokenizer.encode_special_tokens = True
        self.loss_role = loss_role
        first = self.tokenizer.get_vocab_size()
        self.turn, self.says, self.end = range(first, first + 3)
        self.markers = {self.turn: TURN, self.says: SAYS, self.end: END}

    def encode(self, turns: list[tuple[str, str]]) -> tuple[list[int], list[tuple[int, int]]]:
        """The ids of a conversation and the spans of them that training should predict."""
        encoded = self.tokenizer.encode_batch_fast([escape(x) for turn in turns for x in turn], add_special_tokens=False)
        segments: list[list[int]] = []
        for role, text in zip(encoded[::2], encoded[1::2]):
            segments += [[self.turn], role.ids, [self.says], text.ids, [self.end]]
        starts = [0, *accumulate(map(len, segments))]
        loss = [(starts[5 * k + 3], starts[5 * k + 4]) for k, (role, _) in enumerate(turns) if role == self.loss_role]
        return [i for segment in segments for i in segment], loss

    def decode(self, ids: list[int]) -> str:
        """The formatted string, or part of it."""
        out, part = [], []
        for i in ids:
            if i in self.markers:
                out += [self.tokenizer.decode(part, skip_special_tokens=False), self.markers[i]]
                part = []
            else:
                part.append(i)
        return "".join([*out, self.tokenizer.decode(part, skip_special_tokens=False)])


_TURNS = re.compile(r"(?<!\\)<turn>\n(.*?)\n(?<!\\)<says>\n(.*?)\n(?<!\\)</turn>\n", re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted string was made from."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


@cache
def chat_format(path: str) -> ChatFormat:
    """One format per Python worker, kept from task to task."""
    return ChatFormat(path)


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Per conversation: conv_id, ids (array<int>) and loss (array of start, end in ids).

    ``conversations`` has a row per turn: conv_id, turn, role, text.  Turns go in order of
    ``turn``; equal ones by role and text, NULL ones first.  A NULL role or text is empty.
    Rows without conv_id form one conversation; repeated rows are repeated turns.  A
    conversation is one training example, so its turns are gathered in one row; other columns
    are not read.  ``tokenizer`` is a file that executors can read.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        form = chat_format(tokenizer)
        kind = pa.struct([("ids", pa.list_(pa.int32())),
                          ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        for batch in batches:
            out = []
            for turns in batch:
                ids, loss = form.encode([(x["role"], x["text"]) for x in turns.as_py()])
                out.append({"ids": ids, "loss": [{"start": a, "end": b} for a, b in loss]})
            yield pa.array(out, kind)

    kind = "ids array<int>, loss array<struct<start: int, end: int>>"
    encoded = F.arrow_udf(encode, kind).asNondeterministic()("turns")
    return whole.select("conv_id", encoded.alias("encoded")).select("conv_id", "encoded.*")


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What the ids say: conv_id, formatted, turns (array of role, text) and loss_text.

    ``formatted`` comes from :func:`format_conversations`.  ``loss_text`` is the text under the
    loss mask, without escapes.
    """
    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        form = chat_format(tokenizer)
        kind = pa.struct([("formatted", pa.string()),
                          ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                          ("loss_text", pa.string())])
        for all_ids, losses in batches:
            out = []
            for ids, loss in zip(all_ids.to_pylist(), losses.to_pylist()):
                text = form.decode(ids)
                out.append({
                    "formatted": text, "turns": [{"role": r, "text": t} for r, t in read_turns(text)],
                    "loss_text": "".join(unescape(form.decode(ids[x["start"]:x["end"]])) for x in loss)})
            yield pa.array(out, kind)

    kind = "formatted string, turns array<struct<role: string, text: string>>, loss_text string"
    decoded = F.arrow_udf(decode, kind).asNondeterministic()("ids", "loss")
    return formatted.select("conv_id", decoded.alias("decoded")).select("conv_id", "decoded.*")
