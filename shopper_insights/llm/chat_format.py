"""Conversations as marked-up training text, with placeholders for attachments and the spans that count as loss."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shopper_insights.llm.texts import column

#: What the template writes: the start of a turn (its role follows), of its content, and its end.
TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Strings that common chat models read as control tokens, which texts must not pass on either.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
CONTROL = (TURN, CONTENT, END, *PLACEHOLDERS.values(), *FOREIGN)

#: A control string whose first character is followed by any number of backslashes.
GUARDED = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
#: Parts of formatted text: one turn, and the placeholders in its content.
ONE_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(CONTENT)}(.*?){re.escape(END)}", re.DOTALL)

#: One part of a turn's content. ``width`` and ``height`` are an image's pixels, ``seconds`` an audio's length, ``pages`` a document's.
PART = "struct<type: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>"
PATCH_PIXELS = 28
AUDIO_TOKENS_A_SECOND = 25
PAGE_TOKENS = 1024

FORMATTED = (
    "conv_id long, turn long, formatted string, chars long, loss array<struct<start: long, end: long>>, "
    "attachments array<struct<position: long, type: string, reference: string, tokens: long>>"
)
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """``text`` with a backslash after the first character of every control string, so that none is left."""
    return GUARDED.sub(lambda found: found[0][0] + "\\" + found[0][1:], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return GUARDED.sub(lambda found: found[0][0] + found[0][1:].removeprefix("\\"), text)


class Flattener:
    """Visits the typed parts of one turn and writes them down in order."""

    def __init__(self, role: str, learned: bool):
        self.pieces = [TURN, escape(role), CONTENT]
        self.chars = sum(map(len, self.pieces))
        self.learned = learned
        self.loss: list[dict] = []
        self.attachments: list[dict] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.chars += len(text)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        start = self.chars
        self.write(escape(part["text"] or ""))
        if self.learned and self.chars > start:
            self.loss.append({"start": start, "end": self.chars})

    def visit_image(self, part: dict) -> None:
        self.attach(part, math.prod(max(1, math.ceil((part[side] or 0) / PATCH_PIXELS)) for side in ("width", "height")))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, max(1, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_A_SECOND)))

    def visit_document(self, part: dict) -> None:
        self.attach(part, max(1, part["pages"] or 0) * PAGE_TOKENS)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"no such part of a chat turn: {part['type']}")

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"position": self.chars, "type": part["type"], "reference": part["reference"], "tokens": tokens})
        self.write(PLACEHOLDERS[part["type"]])


def format_chats(turns: DataFrame, learned_roles: tuple[str, ...] = ("assistant",), parts: str = "parts") -> DataFrame:
    """Every turn (``conv_id``, ``turn``, ``role``) as training text; a conversation is its turns' texts in order.

    ``parts`` holds a turn's content, an array of ``PART``. Texts are written with their control strings escaped, each
    attachment as a placeholder. Returns the ``formatted`` text and its length, and by their places in it the spans of
    text to learn (``loss``, only for ``learned_roles``) and the ``attachments`` with the tokens each will take.

    Null roles, contents and texts count as empty ones, a part without a type as text; an unknown type is an error.
    Repeated rows are formatted once each, other columns are not read, and an empty table gives an empty result.
    """
    schema = to_arrow_schema(T._parse_datatype_string(FORMATTED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for turn in batch.to_pylist():
                made = Flattener(turn["role"] or "", turn["role"] in learned_roles)
                for part in turn["parts"] or ():
                    made.visit(part or {"type": "text", "text": ""})
                made.write(END)
                rows.append({
                    "conv_id": turn["conv_id"], "turn": turn["turn"], "formatted": "".join(made.pieces), "chars": made.chars,
                    "loss": made.loss, "attachments": made.attachments,
                })
            yield pa.RecordBatch.from_pylist(rows, schema)

    source = turns.select(
        column("conv_id").cast("long").alias("conv_id"), column("turn").cast("long").alias("turn"),
        column("role").cast("string").alias("role"), column(parts).cast(f"array<{PART}>").alias("parts"),
    )
    return source.mapInArrow(run, FORMATTED)


class Reader:
    """Reads the turns of one conversation back, one after the other, and keeps only digests and lengths."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def read(self, formatted: str, loss: list[dict]) -> None:
        self.chars += len(formatted)
        for role, content in ONE_TURN.findall(formatted):
            self.n_turns += 1
            self.turns.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
        for span in loss:
            learned = unescape(formatted[span["start"] : span["end"]])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars,
        }


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, parsed from their text: one row of digests for each ``conv_id``.

    ``turns_sha256`` covers role, line end, content and line end of every turn by rising ``turn`` (null first, ties by
    text), ``loss_sha256`` all text to learn. Turns are read in order, one at a time, so a task's memory doesn't
    grow with a conversation. Rows without an id form one conversation.
    """
    schema = to_arrow_schema(T._parse_datatype_string(DIGESTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for conv_id, text, loss in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if reader is None or reader.conv_id != conv_id:
                    done += [reader.row()] if reader else []
                    reader = Reader(conv_id)
                reader.read(text, loss)
            yield pa.RecordBatch.from_pylist(done, schema)
        if reader:
            yield pa.RecordBatch.from_pylist([reader.row()], schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss").mapInArrow(run, DIGESTS)


def text_part(text: str):
    """A turn's content that is one text."""
    return F.array(F.struct(F.lit("text").alias("type"), column(text).alias("text"), *(F.lit(None).alias(n) for n in ("reference", "width", "height", "seconds", "pages"))))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of conversations of plain text turns, read back from their formatted text."""
    return read_back(format_chats(turns.withColumn("parts", text_part("text"))))
