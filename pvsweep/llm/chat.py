"""Formatting conversations for training: segments of text, each with its loss flag.

A template declares the markers around a turn, the roles that may follow each other and the
roles whose text is learned. A finite-state machine walks the turns of a conversation in order,
checks each role against the template and emits the turn's segments.

Turns are sorted on disk and streamed, so a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "conv_id long, turn_no long, in_order boolean, segments array<struct<text:string,loss:boolean>>"


@dataclass(frozen=True)
class Template:
    """Markers of a turn, allowed next roles by state, and the roles whose text is learned.

    Markers start with ``<|``. ``next_roles`` maps a state, which is the role of the last turn
    or an empty string at the start, to the roles that may come next.
    """

    open: str = "<|im_start|>"
    after_role: str = "\n"
    close: str = "<|im_end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    next_roles: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )


CHAT = Template()


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, with any backslashes already between, so that none is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def turn_segments(role: str, text: str, template: Template = CHAT) -> list[dict]:
    """One turn as segments. The role is written as in a URL, so it can hold no marker either."""
    return [
        {"text": template.open + quote(role, safe="") + template.after_role, "loss": False},
        {"text": escape(text), "loss": role in template.learned},
        {"text": template.close, "loss": False},
    ]


def read_turns(formatted: str, template: Template = CHAT) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns that a formatted text holds."""
    turn = re.escape(template.open) + "(.*?)" + re.escape(template.after_role) + "(.*?)" + re.escape(template.close)
    return [(unquote(role), unescape(text)) for role, text in re.findall(turn, formatted, re.DOTALL)]


def format_conversations(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """Rows of ``conv_id, turn, role, text`` as one row of segments per turn, in order.

    ``turn_no`` counts from 0 and ``in_order`` tells whether the role may follow the one before.
    Turns out of order are formatted all the same. Turns sort by ``turn``, then role and text, nulls
    first; repeated rows are turns of their own. A null role or text is empty. Other columns are
    ignored, and an empty table gives an empty result. Rows of a conversation stay together, in order.
    """

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, state, turn_no = None, "", 0
        for frame in frames:
            numbers, in_order, segments = [], [], []
            for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"]):
                if conv_id != conversation:
                    conversation, state, turn_no = conv_id, "", 0
                numbers.append(turn_no)
                in_order.append(role in template.next_roles.get(state, ()))
                segments.append(turn_segments(role, text, template))
                state, turn_no = role, turn_no + 1
            yield pd.DataFrame({"conv_id": frame["conv_id"], "turn_no": numbers, "in_order": in_order, "segments": segments})

    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInPandas(walk, SEGMENTS)


def conversation_digests(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """What the formatted conversations hold, read back from their segments.

    Per conversation: its turns and their digest, the length and digest of all text under the
    loss flag, the length of the formatted text, and whether all turns are in order.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = None
        done: list[tuple] = []

        def closed():
            return (now, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars, valid)

        for frame in frames:
            for conv_id, in_order, segments in zip(frame["conv_id"], frame["in_order"], frame["segments"]):
                if conv_id != now:
                    if now is not None:
                        done.append(closed())
                    now, n_turns, loss_chars, formatted_chars, valid = conv_id, 0, 0, 0, True
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                formatted = "".join(s["text"] for s in segments)
                for role, text in read_turns(formatted, template):
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                learned = "".join(unescape(s["text"]) for s in segments if s["loss"])
                loss.update(learned.encode())
                loss_chars += len(learned)
                formatted_chars += len(formatted)
                valid &= bool(in_order)
            yield pd.DataFrame(done, columns=names)
            done = []
        if now is not None:
            yield pd.DataFrame([closed()], columns=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    return format_conversations(conversations, template).mapInPandas(digest, schema)
