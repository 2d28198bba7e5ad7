"""Byte-level BPE encoding by dynamic programming over prefixes.

For every prefix of a word's bytes exactly one token can end its encoding: the one that
forms a valid pair with the last token of the prefix before it. Storing that token per
prefix encodes in one pass, lets bytes be appended without looking back, and after an
edit only the prefixes from the edit on are worked out again. A pair of tokens is valid
when merging their joined bytes by rank gives back just these two.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrowmap import replace_column

#: How texts are split before encoding; every match is encoded on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split between stretches of a blank and no white space, which no match crosses.
STRETCH = r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+"
NEVER = 1 << 40
#: Stretches whose ids and pairs of tokens that a task remembers; beyond that they start afresh.
REMEMBERED, PAIRS = 300_000, 300_000


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token, blank, rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Prefixes:
    """The last token of every prefix of a byte string, kept up to date through edits."""

    def __init__(self, codec: PrefixBpe, octets: bytes = b""):
        self.codec, self.octets = codec, b""
        self.last: list[int] = []
        self.append(octets)

    def append(self, octets: bytes) -> None:
        """Add bytes at the end; known prefixes stay as they are."""
        start = len(self.octets)
        self.octets += octets
        self.codec.extend(self.octets, self.last, start)

    def replace(self, start: int, end: int, octets: bytes) -> None:
        """Replace bytes ``start`` to ``end``; only prefixes beyond ``start`` are worked out again."""
        self.octets = self.octets[:start] + octets + self.octets[end:]
        del self.last[start:]
        self.codec.extend(self.octets, self.last, start)

    def ids(self) -> list[int]:
        """Walk back from the whole string over its last tokens."""
        ids, end = [], len(self.octets)
        while end:
            ids.append(self.last[end - 1])
            end -= len(self.codec.tokens[ids[-1]])
        return ids[::-1]


class PrefixBpe:
    """Encoder and decoder for one table of ranks, which must hold all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.grown: dict[int, tuple[list, list] | None] = {}
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT)
        self.stretches = re.compile(STRETCH)

    def merged(self, octets: bytes, below: int = NEVER) -> list[int]:
        """Merge the adjacent parts of lowest joint rank while it is less than ``below``."""
        parts = [octets[i:i + 1] for i in range(len(octets))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def edges(self, token: int) -> tuple[list, list] | None:
        """How the last and the first part of a token grow while it is merged.

        Each part comes with the rank of the merge that swallows it. None if merging the
        token's bytes gives other tokens, so that it never occurs.
        """
        if token not in self.grown:
            parts = self.merged(self.tokens[token], below=token)
            if len(parts) == 1:  # a single byte
                self.grown[token] = ([(self.tokens[token], NEVER)], [(self.tokens[token], NEVER)])
            elif len(parts) == 2 and self.edges(parts[0]) and self.edges(parts[1]):
                ends, starts = self.edges(parts[1])[0], self.edges(parts[0])[1]
                whole = [(self.tokens[token], NEVER)]
                self.grown[token] = ([*ends[:-1], (ends[-1][0], token), *whole],
                                     [*starts[:-1], (starts[-1][0], token), *whole])
            else:
                self.grown[token] = None
        return self.grown[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding (-1: whether it can stand first).

        It can't if, at some time while both are merged from bytes, the parts that touch
        would join each other before one of them is swallowed by its own token.
        """
        if len(self.pairs) >= PAIRS:
            self.pairs.clear()
        valid = self.edges(right) is not None and (left < 0 or not self.joins(left, right))
        self.pairs[left, right] = valid
        return valid

    def joins(self, left: int, right: int) -> bool:
        ends, starts, i, j = self.edges(left)[0], self.edges(right)[1], 0, 0
        while True:
            (end, end_gone), (start, start_gone) = ends[i], starts[j]
            rank = self.ranks.get(end + start, NEVER)
            # Of equal ranks the leftmost pair merges first.
            if rank < end_gone and rank <= start_gone and rank != NEVER:
                return True
            if end_gone == start_gone == NEVER:
                return False
            if end_gone <= start_gone:
                i += 1
            else:
                j += 1

    def extend(self, octets: bytes, last: list[int], start: int) -> None:
        """Find the last token of each prefix that ends beyond ``start``."""
        ranks, pairs, fits = self.ranks.get, self.pairs, self.fits
        for end in range(start + 1, len(octets) + 1):
            for begin in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = ranks(octets[begin:end])
                if token is None:
                    continue
                before = last[begin - 1] if begin else -1
                valid = pairs.get((before, token))
                if valid or valid is None and fits(before, token):
                    last.append(token)
                    break

    def encode_stretch(self, stretch: str) -> bytes:
        words = self.split.findall(stretch)
        if len(words) > 1:
            ids = b"".join([self.known.get(word) or self.encode_stretch(word) for word in words])
        else:
            ids = np.array(Prefixes(self, stretch.encode()).ids(), dtype="<u4").tobytes()
        if len(stretch) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        known, encode = self.known.get, self.encode_stretch
        return b"".join([known(s) or encode(s) for s in self.stretches.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


_codecs: dict[str, PrefixBpe] = {}


def _codec(path: str, ranks: Broadcast) -> PrefixBpe:
    """One codec per task and rank file; tasks drop it at their end, as workers outlive them."""
    if path not in _codecs:
        _codecs[path] = PrefixBpe(ranks.value)
    return _codecs[path]


def _share(df: DataFrame, path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(read_ranks(path))


def encode_texts(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None, check: bool = False) -> DataFrame:
    """``docs`` with its texts replaced by ``ids`` (binary: little-endian unsigned 32-bit token ids).

    Whole texts are encoded without special tokens; NULL counts as empty and gives no ids.
    An existing column ``ids`` is replaced. ``ranks_path`` is a rank file that the driver
    can read (default: ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``). With ``check``, the ids
    are decoded again at once and ``exact`` tells whether that gives the very text.
    """
    path = ranks_path or default_ranks_path()
    ranks = _share(docs, path)

    def encode(texts: pa.Array) -> list[bytes] | pa.Array:
        codec = _codec(path, ranks)
        ids = [codec.encode(text.as_py() or "") for text in texts]
        if not check:
            return ids
        exact = [codec.decode(packed) == (text.as_py() or "").encode() for packed, text in zip(ids, texts)]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(exact)], ["packed", "exact"])

    kind = "struct<packed: binary, exact: boolean>" if check else "binary"
    coded = replace_column(docs, text_col, "ids", kind, encode, finish=_codecs.clear)
    return coded.withColumns({"exact": F.col("ids.exact"), "ids": F.col("ids.packed")}) if check else coded


def decode_ids(docs: DataFrame, ids_col: str = "ids", ranks_path: str | None = None,
               keep_ids: bool = False) -> DataFrame:
    """``docs`` with ``decoded`` (binary: the bytes of the tokens) made from its ids; NULL gives none.

    The ids go unless ``keep_ids`` says otherwise.
    """
    path = ranks_path or default_ranks_path()
    ranks = _share(docs, path)

    def decode(ids: pa.Array) -> list[bytes]:
        codec = _codec(path, ranks)
        return [codec.decode(packed.as_py() or b"") for packed in ids]

    return replace_column(docs, ids_col, "decoded", "binary", decode, keep_ids, finish=_codecs.clear)
