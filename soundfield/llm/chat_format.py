r"""Chat transcripts as training text, proved by reading them back.

A conversation becomes ``<|im_start|>role\ntext<|im_end|>\n`` for each turn. Every
turn is first rendered as it is and parsed again. To the parser any ``<|`` begins
a control string, wherever it stands, as it does to a tokenizer. Where it thus
recovers something else than the turn, the content is escaped: one backslash more
behind the ``<`` of any ``<|``, which the parser takes away again.

Turns are ordered by number, then role and text. Null roles and texts count as
empty, and repeated rows are turns of their own. Rows without a conversation id
form one conversation. A conversation is one training example and so one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

_MARK = re.compile(r"<(\\*n?\|)")
_ESCAPED = re.compile(r"<\\(\\*n?\|)")
#: The same as SQL, for texts cut out of a transcript.
ESCAPED_SQL = r"<\\(\\*n?\|)"
_TURN = re.compile(re.escape(START) + r"((?:[^\n<]|<(?!\|))*)\n([^<]*(?:<(?!\|)[^<]*)*)" + re.escape(END) + "\n")


def escape(content: str) -> str:
    return _MARK.sub(r"<\\\1", content)


def unescape(content: str) -> str:
    return _ESCAPED.sub(r"<\1", content)


def parse(transcript: str) -> list[tuple[str, str]] | None:
    """The turns of a transcript, or None if it does not follow the template."""
    turns, at = [], 0
    while at < len(transcript):
        turn = _TURN.match(transcript, at)
        if turn is None:
            return None
        turns.append((unescape(turn[1].replace("<n|", "\n")), unescape(turn[2])))
        at = turn.end()
    return turns


def render(role: str, text: str) -> tuple[str, int]:
    """A turn that parses back to itself, and where its text begins."""
    for head, body in ((role, text), (role, escape(text)), (escape(role).replace("\n", "<n|"), escape(text))):
        turn = f"{START}{head}\n{body}{END}\n"
        if parse(turn) == [(role, text)]:
            return turn, len(START) + len(head) + 1
    raise ValueError("a turn does not survive the round trip")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
    for batch in batches:
        transcripts, recovered, learned = [], [], []
        for turns in batch["turns"].to_pylist():
            parts, spans, at = [], [], 0
            for turn in turns:
                part, begin = render(turn["role"], turn["text"])
                if turn["role"] == LEARNED_ROLE:
                    spans.append({"start": at + begin, "length": len(part) - begin - len(END) - 1})
                parts.append(part)
                at += len(part)
            transcripts.append("".join(parts))
            recovered.append([{"role": role, "text": text} for role, text in parse(transcripts[-1])])
            learned.append(spans)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(transcripts, pa.string()), pa.array(recovered, turn_type), pa.array(learned, span_type)],
                                         names=["conv_id", "transcript", "turns", "learned"])


def format_chats(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` -> ``conv_id, transcript, turns, learned``.

    ``turns`` are those parsed from the transcript; ``learned`` are the spans of
    it, in code points, that a model is to learn: what the assistant says.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .mapInArrow(_format, "conv_id long, transcript string, turns array<struct<role: string, text: string>>, learned array<struct<start: int, length: int>>"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Lengths and digests of all that can be read back from the transcripts."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("learned", lambda s: F.regexp_replace(F.substring("transcript", s["start"] + 1, s["length"]), ESCAPED_SQL, "<$1")), "")
    return (format_chats(turns).withColumn("said", said).withColumn("loss", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2("said", 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("transcript").cast("long").alias("formatted_chars")))
