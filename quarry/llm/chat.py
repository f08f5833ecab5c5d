"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it are
the context, and only that reply is trainable. Turns are framed by control strings;
where a text itself holds one, it is escaped in a way that can be undone, so a
message can't pose as another turn.

Spark sorts the turns of a conversation into one task, which reads them as a stream. It
holds the conversation so far, as the next example contains it anyway, and no
other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
REPLY = "assistant"
CONTROL = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<(\\*)\\\|")
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
EXAMPLES = "conv_id string, example int, context string, target string, closing string"
BATCH_CHARS = 4_000_000


def escape(text: str) -> str:
    """One more backslash between each ``<`` and ``|``, so that no control string is left."""
    return CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role stands in a line of its own, so line ends are written as ``\\n``."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def with_ids_as(df: DataFrame, kind: str) -> DataFrame:
    """Ids pass through Python as text, since pandas turns long numbers beside a null into doubles."""
    return df.withColumn("conv_id", F.col("conv_id").cast(kind))


def format_chats(turns: DataFrame) -> DataFrame:
    """Examples of ``turns`` (conv_id, turn, role, text): conv_id, example, context, target, closing.

    The formatted text is context + target + closing, and the loss mask covers ``target``. Examples of a
    conversation are numbered in the order of its turns and stay together in one
    partition, in that order. Turns after the last reply, or of a conversation without one,
    make a last example without a target (null), so that nothing is lost; leave it out for training.

    Null texts and roles are empty. Turns with the same number are ordered by role and text, a null
    number comes first, repeated rows are repeated turns, and each row with a null conv_id
    is a conversation of its own.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, prefix, waiting, number = object(), [], False, 0
        out, size = [], 0

        def rest() -> None:
            if waiting:
                out.append((conversation, number, "".join(prefix), None, ""))

        for pdf in batches:
            for conv, role, text in zip(pdf["conv_id"], pdf["role"], pdf["text"]):
                if conv is None or conv != conversation:
                    rest()
                    conversation, prefix, waiting, number = conv, [], False, 0
                head, body, tail = f"{START}{escape_role(role)}\n", escape(text), f"{END}\n"
                waiting = role != REPLY
                if not waiting:
                    context = "".join(prefix) + head
                    prefix = [context]
                    out.append((conv, number, context, body, tail))
                    size += len(context) + len(body)
                    number += 1
                    head = ""
                prefix.append(head + body + tail)
                if size > BATCH_CHARS:
                    yield pd.DataFrame(out, columns=["conv_id", "example", "context", "target", "closing"])
                    out, size = [], 0
        rest()
        if out:
            yield pd.DataFrame(out, columns=["conv_id", "example", "context", "target", "closing"])

    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    spread = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    rows = rows.repartition("conv_id", spread).sortWithinPartitions("conv_id", "turn", "role", "text")
    return with_ids_as(with_ids_as(rows.select("conv_id", "role", "text"), "string").mapInPandas(run, EXAMPLES), "long")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted text."""
    return [(unescape_role(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


def chat_digests(examples: DataFrame) -> DataFrame:
    """What the examples of ``format_chats`` hold, read back: one row per conversation.

    The last example contains all turns. The targets, one after the other, are the text that training learns.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, last = None, ""

        def row() -> dict:
            turns = parse_turns(last)
            digest = sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode())
            return {"conv_id": held["conv_id"], "n_turns": len(turns), "turns_sha256": digest.hexdigest(),
                    "loss_chars": held["loss_chars"], "loss_sha256": held["loss"].hexdigest(),
                    "formatted_chars": held["chars"], "n_examples": held["n"]}

        for pdf in batches:
            rows = []
            for r in pdf.itertuples():
                if r.example == 0:
                    if held:
                        rows.append(row())
                    held = {"conv_id": r.conv_id, "loss": sha256(), "loss_chars": 0, "chars": 0, "n": 0}
                target = r.target or ""
                last = r.context + target + r.closing
                learned = unescape(target)
                held["loss"].update(learned.encode())
                held["loss_chars"] += len(learned)
                held["chars"] += len(last)
                held["n"] += 1
            if rows:
                yield pd.DataFrame(rows)
        if held:
            yield pd.DataFrame([row()])

    columns = ("conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long, n_examples long")
    return with_ids_as(with_ids_as(examples, "string").mapInPandas(run, columns), "long")
