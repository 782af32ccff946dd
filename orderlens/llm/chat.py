"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context, and only the
reply is trainable. A conversation that does not end with a reply gets a closing example without a
trainable part, so that the examples hold every turn.

Turns are written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with another
line break. A ``<|`` inside a text is written ``<\\|``, with one backslash more than the text had, so
that no text can end its turn, and reading takes the backslash away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
BATCH_CHARS = 8 << 20

EXAMPLES = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()),
                      ("loss_start", pa.int64()), ("loss_end", pa.int64())])


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def role_name(role: str) -> str:
    """A role on one line."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def read_role(name: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of an example's turns."""
    return [(read_role(role), unescape(said)) for role, said in TURN.findall(text)]


def examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_end`` for each assistant turn.

    ``conversations`` has ``conv_id, turn, role, text``. Turns follow ``turn``, ties ``role`` and
    ``text``; repeated rows are turns too. A null text or role is empty, null turns come first, and
    rows without ``conv_id`` make one conversation. The trainable part is ``text`` from
    ``loss_start`` to ``loss_end`` (code points); both are equal in an example without one.

    Rows reach a task sorted, and only one conversation's text so far is held in memory.
    Examples are numbered from 0 and leave a partition in order of ``conv_id`` and ``example``.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(_expand, "conv_id long, example long, text string, loss_start long, "
                                    "loss_end long")


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, size = [], 0
    for row in _examples(batches):
        out.append(row)
        size += len(row["text"])
        if size >= BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(out, EXAMPLES)
            out, size = [], 0
    yield pa.RecordBatch.from_pylist(out, EXAMPLES)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    current, text, number, open_ = object(), "", 0, False
    for batch in batches:
        for conv, role, said in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")),
                                    strict=True):
            if conv != current:
                if open_:
                    yield _row(current, number, text, len(text), len(text))
                current, text, number = conv, "", 0
            text += f"{START}{role_name(role)}\n"
            begin = len(text)
            text += escape(said)
            end = len(text)
            text += END
            open_ = role != "assistant"
            if not open_:
                yield _row(conv, number, text, begin, end)
                number += 1
    if open_:
        yield _row(current, number, text, len(text), len(text))


def _row(conv: int | None, number: int, text: str, begin: int, end: int) -> dict:
    return {"conv_id": conv, "example": number, "text": text, "loss_start": begin, "loss_end": end}
