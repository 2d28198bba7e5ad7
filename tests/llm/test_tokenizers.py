"""Both tokenizer operators against the libraries they must agree with."""

from __future__ import annotations

import os
import random
import re
import struct

import numpy as np
import pytest
import sentencepiece
import tiktoken

from tarmac.llm.byte_bpe import Prefixes, PrefixBpe, decode_ids, default_ranks_path, encode_texts, read_ranks
from tarmac.llm.piece_counts import count_tokens, default_model_path

#: Made-up texts with white space, special strings, control characters and many scripts.
ODD = ["", "a", " ", "  ", " " * 300, "h" * 3000, "\n\n\t x  ", "é漢字🙂🙂 <|endoftext|>", "\0\x01\x1c\x1f a\x85b", "don't  we'll",
       "▁▁ ▁a", "x\r\n  {\r\n", "<s> </s><unk>", "word " * 5000, "a b   c"]


def texts():
    rng = random.Random(5)
    return ODD + ["".join(rng.choices("abcé 'st\n漢🙂1,▁\x1c", k=rng.randint(1, 60))) for _ in range(1500)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(texts())) + [(-1, None)]
    return spark.createDataFrame([(i, t, 3) for i, t in rows], "doc_id long, text string, ids int")


def test_ids_equal_the_library_and_decode_exactly(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "README.md")) as readme:
        pattern = re.search(r'PATTERN = r"""(.*)"""', readme.read())[1]
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=read_ranks(default_ranks_path()), special_tokens={})
    encoded = encode_texts(docs)
    assert encoded.columns == ["doc_id", "ids"]
    both = {r.doc_id: (r.ids, r.decoded) for r in decode_ids(encoded, keep_ids=True).collect()}
    assert both.pop(-1) == (b"", b"")
    for i, text in enumerate(texts()):
        ids = library.encode_ordinary(text)
        assert both[i] == (struct.pack(f"<{len(ids)}I", *ids), text.encode()), text


def test_checked_ids_are_the_same(docs):
    checked = encode_texts(docs.withColumn("exact", docs.ids), check=True)
    assert checked.columns == ["doc_id", "exact", "ids"] and checked.where("exact is null or not exact").isEmpty()
    assert checked.select("doc_id", "ids").exceptAll(encode_texts(docs)).isEmpty()


def test_edits_and_appends_equal_encoding_anew():
    codec, rng = PrefixBpe(read_ranks(default_ranks_path())), random.Random(1)
    for _ in range(200):
        word = "".join(rng.choices("thereing", k=rng.randint(1, 30))).encode()
        prefixes = Prefixes(codec, word[:5])
        prefixes.append(word[5:])
        assert prefixes.ids() == codec.merged(word)
        a, b = sorted(rng.choices(range(len(word) + 1), k=2))
        prefixes.replace(a, b, b"tion")
        assert prefixes.ids() == codec.merged(word[:a] + b"tion" + word[b:])


def test_counts_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model_path())
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs).collect()}
    assert counts.pop(-1) == (0, 0)
    assert counts == {i: (len(t.encode()), len(library.encode(t))) for i, t in enumerate(texts())}
