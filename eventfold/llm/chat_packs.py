"""Format conversations for training and pack those that begin alike into shared token streams.

Conversations are sorted by their turns. Each run of neighbours becomes one pack: a prefix tree written depth-first,
so turns that several conversations begin with are emitted once. A turn carries the position of its first token
within its own conversation and the earlier stretches of the pack that it may attend to, which are its ancestors.
Attention never crosses packs, so a shared beginning is repeated once per pack. Tokens are characters here.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.conversations import MARK, gather_turns, in_batches, turn_mark
from eventfold.llm.conversation_trie import shared_turns

START, END = "<|im_start|>", "<|im_end|>"
#: A pack is closed once it holds this many characters or conversations. Conversations are never cut.
PACK_CHARS = 1 << 18
PACK_CONVERSATIONS = 4096

_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)

SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
PACK = pa.schema([
    ("tokens", pa.string()),
    ("segments", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()), ("attends", pa.list_(SPAN))]))),
    ("loss", pa.list_(SPAN)),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", pa.int64())])))])
PACK_DDL = ("tokens string, segments array<struct<start: long, end: long, position: long, attends: array<struct<start: long, end: long>>>>, "
            "loss array<struct<start: long, end: long>>, conversations array<struct<conv_id: long, segment: long>>")
CHAT = pa.schema([
    ("conv_id", pa.int64()), ("formatted", pa.string()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.list_(pa.string()))])
CHAT_DDL = "conv_id long, formatted string, turns array<struct<role: string, text: string>>, learned array<string>"


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, also into those that have some already, so that no text holds a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text begins and ends. Line breaks in roles are escaped as well."""
    head = START + escape(role).replace("%", "%25").replace("\n", "%0A") + "\n"
    body = escape(text)
    return head + body + END + "\n", len(head), len(head) + len(body)


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)) for role, text in _TURN.findall(formatted)]


class Pack:
    """A prefix tree of conversations that arrive in sorted order, written depth-first."""

    def __init__(self):
        self.pieces, self.segments, self.loss, self.conversations = [], [], [], []
        self.size, self.path, self.open = 0, "", []

    def add(self, conv_id: int, path: str, turns: list[dict]) -> None:
        del self.open[shared_turns(self.path, path):]
        self.path = path
        for turn in turns[len(self.open):]:
            self._emit(turn["role"], turn["text"])
        self.conversations.append((conv_id, self.open[-1] if self.open else None))

    def _emit(self, role: str, text: str) -> None:
        piece, begin, end = format_turn(role, text)
        start, attends, position = self.size, [], 0
        if self.open:
            parent = self.segments[self.open[-1]]
            position = parent[2] + parent[1] - parent[0]
            attends = parent[3]
            if attends and attends[-1][1] == parent[0]:
                attends = [*attends[:-1], (attends[-1][0], parent[1])]
            else:
                attends = [*attends, parent[:2]]
        if role == "assistant":
            self.loss.append((start + begin, start + end))
        self.open.append(len(self.segments))
        self.segments.append((start, start + len(piece), position, attends))
        self.pieces.append(piece)
        self.size += len(piece)

    def row(self) -> tuple[int, tuple]:
        return self.size, ("".join(self.pieces), self.segments, self.loss, self.conversations)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packs() -> Iterator[tuple[int, tuple]]:
        pack = Pack()
        for batch in batches:
            for conv_id, path, turns in zip(*batch.columns):
                pack.add(conv_id.as_py(), path.as_py(), turns.as_py())
                if pack.size >= PACK_CHARS or len(pack.conversations) >= PACK_CONVERSATIONS:
                    yield pack.row()
                    pack = Pack()
        if pack.conversations:
            yield pack.row()

    return in_batches(packs(), PACK)


def pack_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                       role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Format all conversations and pack them; one row per pack.

    ``tokens`` is the stream. ``segments`` has one entry per emitted turn: where it lies in the stream, the
    ``position`` of its first token in its conversation, and ``attends``, the stretches of the stream before it that
    it may see; within itself a turn is read from left to right. ``loss`` lists the stretches to learn from: the texts of
    assistant turns. ``conversations`` names the last segment of each conversation.

    NULL roles and texts count as empty. Turns without a number come first, those with the same number in the order
    of role and text, and repeated rows are turns of their own. Rows without an id are left out; no rows give no
    packs. Texts of any length stay whole, control strings in them are escaped. Ids must be whole numbers.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    gathered = gather_turns(turns, {"role": role, "text": text}, None, id_column, turn_column)
    path = F.array_join(F.transform("turns", lambda t: turn_mark(t["role"], t["text"])), "")
    rows = gathered.select(F.col(id_column).cast("long").alias("id"), path.alias("path"),
                           F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    return rows.repartitionByRange("path", "id").sortWithinPartitions("path", "id").mapInArrow(_pack, PACK_DDL)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def chats() -> Iterator[tuple[int, tuple]]:
        for batch in batches:
            for row in zip(*batch.columns):
                tokens, segments, loss, conversations = (column.as_py() for column in row)
                starts = [span["start"] for span in loss]
                last, found = None, ()
                for conversation in conversations:
                    if conversation["segment"] != last:
                        last = conversation["segment"]
                        found = _conversation(tokens, segments[last], loss, starts)
                    yield 3 * len(found[0]), (conversation["conv_id"], *found)

    return in_batches(chats(), CHAT)


def _conversation(tokens: str, segment: dict, loss: list[dict], starts: list[int]) -> tuple[str, list, list[str]]:
    """What the last turn of a conversation sees, itself included, and the texts under the loss mask there."""
    seen = [*segment["attends"], segment]
    formatted = "".join(tokens[span["start"]: span["end"]] for span in seen)
    if segment["position"] != sum(span["end"] - span["start"] for span in segment["attends"]):
        raise ValueError("positions don't follow the visible tokens")
    learned = [unescape(tokens[text["start"]: text["end"]]) for span in seen
               for text in loss[bisect_left(starts, span["start"]): bisect_left(starts, span["end"])]]
    return formatted, parse_chat(formatted), learned


def read_conversations(packs: DataFrame) -> DataFrame:
    """Read conversations back from packs by positions and attention alone.

    Returns per conversation: its id, the ``formatted`` text, its ``turns`` and ``learned``, the texts to learn from.
    """
    return packs.mapInArrow(_read, CHAT_DDL)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Pack conversations, read them back from the packs and sum up what came back."""
    read = read_conversations(pack_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
