"""Chat transcripts for training, with a loss mask, from a declarative template.

A template names the control strings around a turn, the order of roles it accepts (a
finite-state machine whose states are roles) and the roles whose text is learned. Texts are
escaped so that none can contain a control string, and the escape can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, turn order and learned roles of a transcript format.

    ``follows`` maps each state to the roles that may come next; ``None`` is the state before
    the first turn, and otherwise the state is the last role. ``ends`` holds the roles that a
    complete conversation may end with.
    """

    open_turn: str = "<turn "
    close_header: str = ">\n"
    close_turn: str = "</turn>\n"
    follows: dict = field(default_factory=lambda: {
        None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)

    def escape(self, text: str) -> str:
        """Double every backslash and break every control string after its first character."""
        marks = "|".join(re.escape(s.strip()) for s in (self.open_turn, self.close_turn))
        return re.sub(rf"\\|{marks}", lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)

    def unescape(self, text: str) -> str:
        """The text that :meth:`escape` was given."""
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The strings that a turn adds to the transcript, each with its loss flag."""
        name = self.escape(role).replace(">", "\\>")
        return [(self.open_turn + name + self.close_header, False), (self.escape(text), role in self.learned),
                (self.close_turn, False)]

    def parse(self, transcript: str) -> list[tuple[str, str]]:
        """Roles and texts of a transcript."""
        turn = re.compile(rf"{re.escape(self.open_turn)}((?:[^>\\]|\\.)*){re.escape(self.close_header)}"
                          rf"(.*?){re.escape(self.close_turn)}", re.S)
        return [(self.unescape(role), self.unescape(text)) for role, text in turn.findall(transcript)]


SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def format_turns(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The transcript of every conversation, one row per turn: ``conv_id``, ``position`` (from
    0), ``segments`` (strings with their ``loss`` flags, to be joined in order) and
    ``accepted`` (whether the role may follow the turns before it).

    Turns are ordered by ``turn``, then ``role`` and ``text``, nulls first; a null role or text
    is empty. Turns out of order are formatted too, and the order is checked on from there;
    repeated rows are repeated turns. Rows with a null ``conv_id`` form one conversation. All
    turns of a conversation pass through one task in sequence, one at a time, so a long
    conversation needs time but no memory. An empty table gives an empty result.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state = object(), 0, None
        for batch in batches:
            positions, segments, accepted = [], [], []
            for conv_id, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text"))):
                role = role or ""
                if conv_id != current:
                    current, position, state = conv_id, 0, None
                positions.append(position)
                accepted.append(role in template.follows.get(state, ()))
                segments.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text or "")])
                position, state = position + 1, role
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(positions, pa.int64()), pa.array(segments, SEGMENTS),
                 pa.array(accepted, pa.bool_())], ["conv_id", "position", "segments", "accepted"])

    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        build, "conv_id long, position long, segments array<struct<text: string, loss: boolean>>, accepted boolean")


def transcript_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read transcripts back and describe each conversation: ``conv_id``, ``n_turns``,
    ``turns_sha256`` (of role, line feed, text, line feed for each turn), ``loss_chars`` and
    ``loss_sha256`` (of the unescaped text under the loss mask), ``formatted_chars``, and
    ``valid`` (every turn accepted, and the last one may end a conversation).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                            ("valid", pa.bool_())])
        row, turns, learned, role = None, None, None, None

        def finished() -> dict:
            return row | {"turns_sha256": turns.hexdigest(), "loss_sha256": learned.hexdigest(),
                          "valid": row["valid"] and role in template.ends}

        for batch in batches:
            done = []
            for turn in batch.to_pylist():
                if turn["position"] == 0:
                    if row:
                        done.append(finished())
                    row = {"conv_id": turn["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "valid": True}
                    turns, learned = hashlib.sha256(), hashlib.sha256()
                transcript = "".join(s["text"] for s in turn["segments"])
                for role, text in template.parse(transcript):
                    turns.update(f"{role}\n{text}\n".encode())
                    row["n_turns"] += 1
                for segment in turn["segments"]:
                    if segment["loss"]:
                        text = template.unescape(segment["text"])
                        learned.update(text.encode())
                        row["loss_chars"] += len(text)
                row["formatted_chars"] += len(transcript)
                row["valid"] &= turn["accepted"]
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if row:
            yield pa.RecordBatch.from_pylist([finished()], schema)

    return formatted.sortWithinPartitions("conv_id", "position").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, valid boolean")
