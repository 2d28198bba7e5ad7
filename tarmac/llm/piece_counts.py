"""Token counts by heap-driven merging, without making any ids.

The symbols of a piece of text form a linked list. A heap yields the adjacent pair whose
joined piece has the best rank, the pair is joined, and its new neighbours enter the heap.
The count is the number of first symbols minus the merges; symbols outside the vocabulary
count their bytes.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrowmap import map_batches

#: The sign that stands for a space in pieces.
BLANK = "▁"
#: Stretches whose counts a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCounter:
    """Counts the tokens that a sentencepiece BPE model gives a text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.model.get_piece_size())
        special = (self.model.is_control, self.model.is_unknown, self.model.is_byte)
        self.scores = {self.model.id_to_piece(i): self.model.get_score(i) for i in every
                       if not any(kind(i) for kind in special)}
        self.falls_back = any(self.model.is_byte(i) for i in every)
        # No piece has a blank after another character, or a line feed beside anything, so
        # merges never cross these places and each stretch between them can be counted alone.
        inner = [p for p in self.scores if BLANK in p.lstrip(BLANK) or "\n" in p and len(p) > 1]
        self.stretches = re.compile(rf"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+" if not inner else r"(?s).+")
        self.known: dict[str, int] = {}

    def count_stretch(self, stretch: str) -> int:
        scores = self.scores
        symbols = list(stretch)
        after = list(range(1, len(symbols))) + [-1]
        before = list(range(-1, len(symbols) - 1))
        heap = [(-scores[pair], i, pair) for i in range(len(symbols) - 1)
                if (pair := symbols[i] + symbols[i + 1]) in scores]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if not symbols[left] or right < 0 or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged since
            merges += 1
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            for i, j in ((before[left], left), (left, after[left])):
                if i >= 0 and j >= 0 and (joined := symbols[i] + symbols[j]) in scores:
                    heapq.heappush(heap, (-scores[joined], i, joined))
        count = len(stretch) - merges
        if self.falls_back:
            count += sum(len(s.encode()) - 1 for s in symbols if s and s not in scores)
        if len(stretch) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[stretch] = count
        return count

    def count(self, text: str) -> int:
        known, count = self.known.get, self.count_stretch
        return sum([known(s) or count(s) for s in self.stretches.findall(self.model.normalize(text))])


_counters: dict[str, PieceCounter] = {}


def _counter(path: str, model: Broadcast) -> PieceCounter:
    """One counter per worker process and model file."""
    if path not in _counters:
        _counters.clear()
        _counters[path] = PieceCounter(model.value)
    return _counters[path]


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 model_path: str | None = None) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text; NULL counts as empty.

    ``model_path`` is a sentencepiece BPE model that the driver can read (default:
    ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``). No begin, end or special tokens are
    added, and the text of special tokens is ordinary text.
    """
    path = model_path or default_model_path()
    with open(path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pa.RecordBatch]):
        counter = _counter(path, model)
        for batch in batches:
            yield {"id": batch["id"], "n_bytes": batch["n_bytes"],
                   "n_tokens": [counter.count(text.as_py() or "") for text in batch["text"]]}

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    return map_batches(rows, work, "id long, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
