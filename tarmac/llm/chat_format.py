"""Chat formatting: recover who speaks in a transcript and render canonical turns.

A transcript is a sequence of text rows, each with an optional speaker marker. A hidden
Markov model over the lines, whose states are the roles, reads markers (a ``role`` field
or a label such as "User:" at the start of a line) and features of the lines, and the
Viterbi path gives every line its role. Neighbouring lines of one role in one row form a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrowmap import map_batches

ROLES = ("system", "user", "assistant")
#: Names that transcripts give the roles.
SPEAKERS = {"system": 0, "instructions": 0, "user": 1, "human": 1, "customer": 1, "prompter": 1,
            "assistant": 2, "bot": 2, "ai": 2, "model": 2, "agent": 2, "gpt": 2}
#: Turn numbers of a conversation that one task decodes together.
CHUNK = 1024

_LABEL = re.compile(r"\s*(?:([A-Za-z]+)\s*:|#+\s*([A-Za-z]+)\s*(?::|$)|<\|([A-Za-z]+)\|>|\[([A-Za-z]+)\]:?)\s*")


def _scores(chances: list) -> np.ndarray:
    """Log chances in thousandths, as integers: their sums are exact in any order."""
    return np.rint(1000 * np.log(chances)).astype(np.int64)


#: Chance of each role to open a conversation, to go on with the next line of a row
#: (row: from, column: to), and to speak in the next row.
_FIRST = _scores([0.2, 0.75, 0.05])
_SAME_ROW = _scores([[0.998, 0.001, 0.001], [0.001, 0.998, 0.001], [0.001, 0.001, 0.998]])
_NEXT_ROW = _scores([[0.02, 0.93, 0.05], [0.01, 0.07, 0.92], [0.01, 0.92, 0.07]])
#: Chance of a marker's role to be the true one, or another one.
_MARKED = _scores([0.998, 0.001])
#: Chance of a row's length in steps of four (up to 16, 64, 256, 1024, more characters) by role.
_LENGTH = _scores([[0.05, 0.25, 0.55, 0.14, 0.01], [0.06, 0.27, 0.5, 0.16, 0.01], [0.02, 0.08, 0.2, 0.4, 0.3]])
#: Chance of a row that asks a question, or doesn't.
_ASKS = _scores([[0.05, 0.95], [0.4, 0.6], [0.15, 0.85]])


@dataclass
class Lines:
    """The lines of some rows: text as it is and without its label, evidence, and place."""

    texts: list[tuple[str, str]] = field(default_factory=list)
    labels: list[int | None] = field(default_factory=list)
    emissions: list[np.ndarray] = field(default_factory=list)
    new_row: list[bool] = field(default_factory=list)
    owner: list[int] = field(default_factory=list)


def split_marker(line: str) -> tuple[int | None, str]:
    """The role that a speaker label at the start of a line names, and the line without it."""
    found = _LABEL.match(line)
    role = SPEAKERS.get(found[found.lastindex].lower()) if found else None
    return (None, line) if role is None else (role, line[found.end():])


def read_lines(markers: list[str | None], texts: list[str | None]) -> Lines:
    """Lines of these rows with the evidence for each role.

    A role that the row itself names counts for all its lines; labels are then part of the
    text, but for one at the very start that repeats the row's own marker. In other rows a
    label is evidence for the line's role and may begin a new turn.
    """
    out = Lines()
    for row, (marker, text) in enumerate(zip(markers, texts)):
        text, marker = text or "", (marker or "").strip().lower()
        length = min(max(len(text).bit_length() - 3, 0) // 2, 4)
        told = SPEAKERS.get(marker)
        for position, line in enumerate(text.split("\n")):
            role, rest = split_marker(line) if told is None or position == 0 else (None, line)
            if told is not None and role is not None and marker not in line[:len(line) - len(rest)].lower():
                role, rest = None, line
            chance = np.zeros(3, dtype=np.int64)
            if position == 0:
                chance = _LENGTH[:, length] + _ASKS[:, 0 if "?" in text else 1]
            known = role if told is None else told
            if known is not None:
                chance = chance + np.where(np.arange(3) == known, *_MARKED)
            out.texts.append((line, rest))
            out.labels.append(role)
            out.emissions.append(chance)
            out.new_row.append(position == 0 or role is not None)
            out.owner.append(row)
    return out


def viterbi(lines: Lines, before: int | None = None, end: int | None = None) -> list[int]:
    """Most likely roles of the lines, given the role ``before`` them and that of their ``end`` where known."""
    best, back = (_FIRST if before is None else _NEXT_ROW[before]) + lines.emissions[0], []
    for emission, new_row in zip(lines.emissions[1:], lines.new_row[1:]):
        moves = best[:, None] + (_NEXT_ROW if new_row else _SAME_ROW)
        back.append(moves.argmax(axis=0))
        best = moves.max(axis=0) + emission
    path = [int(best.argmax()) if end is None else end]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def path_scores(lines: Lines) -> np.ndarray:
    """Score of the best path through the lines to each last role (columns).

    Rows are the role before the lines; the last row is for lines that open a conversation.
    """
    best = np.vstack([_NEXT_ROW, _FIRST]) + lines.emissions[0]
    for emission, new_row in zip(lines.emissions[1:], lines.new_row[1:]):
        best = (best[:, :, None] + (_NEXT_ROW if new_row else _SAME_ROW)).max(axis=1) + emission
    return best


def parse_rows(markers: list[str | None], texts: list[str | None], before: int | None = None,
               end: int | None = None) -> list[list[tuple[str, str]]]:
    """Turns, as (role, text), of each row of one conversation in order."""
    turns: list[list[tuple[str, list[str]]]] = [[] for _ in texts]
    if not texts:
        return []
    lines = read_lines(markers, texts)
    for (line, rest), label, role, row in zip(lines.texts, lines.labels, viterbi(lines, before, end), lines.owner):
        text = rest if label == role else line
        if turns[row] and turns[row][-1][0] == ROLES[role]:
            turns[row][-1][1].append(text)
        else:
            turns[row].append((ROLES[role], [text]))
    return [[(role, "\n".join(part)) for role, part in own] for own in turns]


def render(role: str, text: str) -> str:
    """One canonical turn; its own delimiters inside the text are broken up."""
    return f"<|{role}|>\n{text.strip().replace('<|', '< |')}\n<|end|>\n"


def _runs(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[list[tuple]]:
    """Neighbouring rows with the same conversation and chunk (the first two columns)."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns)))
    return (list(run) for _, run in groupby(rows, key=lambda row: row[:2]))


def _chunk_ends(rows: DataFrame) -> DataFrame:
    """Roles before and at the end of each chunk, on the best path through its whole conversation.

    Only conversations of several chunks are read. Each chunk is summed up as its best scores
    between roles; one pass over these few numbers goes forward through a conversation, and
    one goes back, both in constant memory.
    """
    chunks = rows.select("conv_id", "chunk").distinct()
    several = chunks.groupBy("conv_id").agg(F.count("*").alias("chunks")).where("chunks > 1").select("conv_id")
    long_rows = rows.join(chunks.join(several, "conv_id", "left_semi"), ["conv_id", "chunk"], "left_semi")

    def sum_up(batches: Iterator[pa.RecordBatch]):
        for run in _runs(batches, ("conv_id", "chunk", "marker", "text")):
            scores = path_scores(read_lines([r[2] for r in run], [r[3] for r in run]))
            yield {"conv_id": [run[0][0]], "chunk": [run[0][1]], "scores": [scores.ravel().tolist()]}

    def forward(batches: Iterator[pa.RecordBatch]):
        conv, best = None, None
        for batch in batches:
            out = []
            for own, scores in zip(batch["conv_id"].to_pylist(), batch["scores"].to_pylist()):
                scores = np.array(scores).reshape(4, 3)
                if own != conv:
                    conv, best, came = own, scores[3], [None] * 3
                else:
                    paths = best[:, None] + scores[:3]
                    best, came = paths.max(axis=0), paths.argmax(axis=0).tolist()
                out.append((came, int(best.argmax())))
            yield {"conv_id": batch["conv_id"], "chunk": batch["chunk"], "came": [o[0] for o in out], "last": [o[1] for o in out]}

    def back(batches: Iterator[pa.RecordBatch]):
        conv, before = None, None
        for batch in batches:
            out = []
            for own, came, last in zip(*(batch[c].to_pylist() for c in ("conv_id", "came", "last"))):
                end = before if own == conv else last
                conv, before = own, came[end]
                out.append((before, end))
            yield {"conv_id": batch["conv_id"], "chunk": batch["chunk"], "before": [o[0] for o in out], "end": [o[1] for o in out]}

    sums = map_batches(long_rows.repartition("conv_id", "chunk").sortWithinPartitions("conv_id", "chunk", *_ORDER), sum_up,
                       "conv_id long, chunk long, scores array<long>")
    best = map_batches(sums.repartition("conv_id").sortWithinPartitions("conv_id", "chunk"), forward,
                       "conv_id long, chunk long, came array<int>, last int")
    return map_batches(best.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("chunk")), back,
                       "conv_id long, chunk long, before int, end int")


_ORDER = ("turn", "marker", "text")


def format_chats(transcripts: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Recover roles and render the turns of whole conversations.

    Returns one row per recovered turn: ``conv_id``, ``turn`` (of its row), ``part`` (its
    place within the row), ``role``, ``text`` and ``rendered``. Rows are ordered by turn,
    then role and text; a NULL text is an empty turn, and repeated rows stay. A row without
    a conversation or turn number has no neighbours and is decoded by itself. Tasks decode
    ``CHUNK`` turn numbers each, along the best path through the whole conversation.
    """
    rows = transcripts.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                              F.col(role_col).cast("string").alias("marker"), F.col(text_col).alias("text"))
    placed = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    rows = rows.withColumn("chunk", F.when(placed, F.floor(F.col("turn") / CHUNK)))
    ends = _chunk_ends(rows.where(placed))
    # The two roles of a chunk travel as one more row, ahead of its turns.
    both = (rows.where(placed).withColumns({"before": F.lit(None).cast("int"), "end": F.lit(None).cast("int")})
            .unionByName(ends, allowMissingColumns=True)
            .repartition("conv_id", "chunk").sortWithinPartitions("conv_id", "chunk", F.col("end").isNull(), *_ORDER))

    def decode(batches: Iterator[pa.RecordBatch]):
        for run in _runs(batches, ("conv_id", "chunk", "turn", "marker", "text", "before", "end")):
            before, end = run[0][5:]
            yield _turns(run if end is None else run[1:], before, end)

    def decode_alone(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "chunk", "turn", "marker", "text"))):
                yield _turns([row])

    schema = "conv_id long, turn long, part int, role string, text string, rendered string"
    return map_batches(both, decode, schema).unionByName(map_batches(rows.where(~placed), decode_alone, schema))


def _turns(rows: list[tuple], before: int | None = None, end: int | None = None) -> dict[str, list]:
    out = [(row[0], row[2], part, role, text, render(role, text))
           for row, turns in zip(rows, parse_rows([r[3] for r in rows], [r[4] for r in rows], before, end))
           for part, (role, text) in enumerate(turns)]
    return dict(zip(("conv_id", "turn", "part", "role", "text", "rendered"), map(list, zip(*out))))
