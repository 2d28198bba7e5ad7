"""Main text of web pages, with a suffix array per host to find its templates.

Pages are cut into blocks of text. The token streams of a host's pages are put in a row and
their suffixes sorted, which brings repeated runs together; the different pages of the whole
host that each one stands on are counted. Runs of unlabelled text outside an article that a real
share of the pages repeats, or that stand in the articles of most pages, are boilerplate and
go; other runs stay. Text in elements that say what they are (menus, footers, adverts,
comments, ...) always goes.
"""

from __future__ import annotations

import hashlib
import html
import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrowmap import map_batches
from tarmac.llm.wordhash import find_words, mix, text_slices
from tarmac.session import new_run_path
from tarmac.sources.stages import checkpoint_stage

#: Tokens of a run that must be repeated.
RUN = 8
#: A run is boilerplate on this share of a host's different pages, and on this many: in an article, and elsewhere.
MOST, LEAST = 0.5, 8
SHARE, FEW = 0.2, 4

#: Tokens that a suffix array holds, and texts that it holds at least if its host has more of them.
CHUNK, CHUNK_PAGES = 2_000_000, 50
#: Bytes of text that are packed together.
PACKED = 16_000_000

ARTICLE, NEUTRAL, LABELLED = 2, 1, 0
#: Comments, elements without text of the article, and tags. Controls that are never closed end at the next
#: block. No tag holds an open bracket outside quotes, so that a search for its end stops at the next tag.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^<>]*>
    |<(?:(?P<raw>script|style|title|noscript|template|textarea|svg|iframe)(?![\w-]).*?(?:</(?P=raw)\s*>|\Z)
        |(?P<control>select|button|object)(?![\w-])(?:(?:(?!<(?P=control)(?![\w-])).)*?</(?P=control)\s*>
            |.*?(?=</?(?:p|div|article|section|main|h[1-6]|[uod]l|li|table|blockquote|pre|figure|header|footer)(?![\w-])|\Z)))
    |<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^'"<>]|"[^"]*"|'[^']*')*+)>""", re.S | re.I | re.X)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp"
                    " small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("address article aside div footer form header main nav section ul ol dl table figure"
                        " blockquote details dialog".split())
_LABELLED_TAGS = frozenset("nav footer aside form dialog".split())
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Whole names in class, id and role attributes of something other than the article.
_LABEL = re.compile(r"""ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|menu
    |modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social
    |sponsor\w*|subscribe|widget|ad-(?:banner|container|slot)|comments?-(?:area|list|section)|cookie-(?:banner|notice)
    |related-(?:articles|posts)|share-buttons|(?:page|site)-footer""", re.I | re.X)


def _labelled(attributes: str) -> bool:
    return any(_LABEL.fullmatch(name) for found in _NAMES.finditer(attributes) for name in "".join(found.groups("")).split())


def _article_holders(tags: list[re.Match]) -> set[int]:
    """Positions in ``tags`` of main elements, of the longest article and of all containers around them.

    Shorter articles may be comments or teasers, which the containers around them tell.
    """
    open_tags: list[tuple[str, int]] = []
    count, around = Counter(), {}  # open containers by name, and the container around each one
    found, longest = [], (-1, None)

    def close(end: int):
        nonlocal longest
        name, at = open_tags.pop()
        count[name] -= 1
        if name == "article" and end - tags[at].end() > longest[0]:
            longest = end - tags[at].end(), at

    for at, tag in enumerate(tags):
        name = (tag["name"] or "").lower()
        if name not in _CONTAINERS:
            continue
        if not tag["end"]:
            around[at] = open_tags[-1][1] if open_tags else None
            open_tags.append((name, at))
            count[name] += 1
            if name == "main":
                found.append(at)
        elif count[name]:
            while open_tags[-1][0] != name:
                close(tag.start())
            close(tag.start())
    while open_tags:
        close(len(tags[-1].string))
    holders: set[int] = set()
    for at in [*found, longest[1]]:
        while at is not None and at not in holders:
            holders.add(at)
            at = around[at]
    return holders


def page_blocks(page: str) -> tuple[list[str], list[int]]:
    """Blocks of text in page order, white space made single, and where each one stands."""
    blocks, places, words = [], [], []
    open_tags: list[tuple[str, int]] = []
    count = Counter()
    place, position = NEUTRAL, 0

    def close_block():
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            blocks.append(text)
            places.append(place)
        words.clear()

    tags = list(_TAG.finditer(page))
    holders = _article_holders(tags)
    for at, tag in enumerate(tags):
        words.append(page[position:tag.start()])
        position = tag.end()
        name = (tag["name"] or "").lower()
        if name in _INLINE:
            if name == "br":
                words.append(" ")
            continue
        if not (name or tag["raw"] or tag["control"]):  # comments split nothing
            continue
        close_block()
        if name not in _CONTAINERS:
            continue
        if tag["end"]:
            known = None
            while count[name] and known != name:
                known, place = open_tags.pop()
                count[known] -= 1
            continue
        open_tags.append((name, place))
        count[name] += 1
        if place != LABELLED:
            if at not in holders and (name in _LABELLED_TAGS or name == "header" and place != ARTICLE or _labelled(tag["attributes"])):
                place = LABELLED
            elif name == "article" or name == "main":
                place = ARTICLE
    words.append(page[position:])
    close_block()
    return blocks, places


_FACTORS = mix(np.arange(1, RUN + 1, dtype=np.uint64)) | np.uint64(1)


def block_tokens(blocks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all blocks in a row, and how many each block has."""
    found = [(words.hashes, np.diff(words.bounds)) for _, octets, offsets in text_slices(pa.array(blocks, pa.string()))
             for words in [find_words(octets, offsets)]]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    tokens, sizes = (np.concatenate(part) for part in zip(*found))
    return tokens, sizes


def token_runs(tokens: np.ndarray) -> np.ndarray:
    """Hash of the run of ``RUN`` tokens that begins at each token."""
    runs = np.zeros(max(len(tokens) - RUN + 1, 0), dtype=np.uint64)
    for j in range(RUN):
        runs += tokens[j:j + len(runs)] * _FACTORS[j]
    return mix(runs).view(np.int64)


def main_text(blocks: list[str], places: list[int], common: dict[int, np.ndarray]) -> str:
    """The blocks without the tokens that the ``common`` runs of their place cover."""
    tokens, sizes = block_tokens(blocks)
    runs, covered = token_runs(tokens), {}
    for place, known in common.items():
        covered[place] = np.zeros(len(tokens), dtype=bool)
        starts = np.flatnonzero(np.isin(runs, known))
        for shift in range(RUN):
            covered[place][starts + shift] = True
    kept, at = [], 0
    for block, place, size in zip(blocks, places, sizes):
        gone = covered[place][at:at + size]
        at += size
        if size and gone.all():
            continue
        kept.append(" ".join(word for word, out in zip(block.split(" "), gone) if not out) if gone.any() else block)
    return "\n\n".join(kept)


def _parse(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        found = {"content": [], "tokens": [], "blocks": [], "places": []}
        for page in batch["html"]:
            unlabelled = [(block, place) for block, place in zip(*page_blocks(page.as_py() or "")) if place != LABELLED]
            blocks = [block for block, _ in unlabelled]
            tokens = block_tokens(blocks)[0]
            digest = hashlib.blake2b(tokens.tobytes(), digest_size=8).digest()
            found["tokens"].append(len(tokens))
            found["content"].append(int.from_bytes(digest, "little", signed=True))
            found["blocks"].append(blocks)
            found["places"].append([place for _, place in unlabelled])
        yield {name: batch[name] for name in ("row", "page_id", "url", "host")} | found


def pack_texts(pages: DataFrame, chunks: dict[int, int]) -> DataFrame:
    """The different texts of all pages, packed by ``host`` and ``chunk``.

    ``chunks`` says into how many chunks a host's texts are dealt, if more than one. Copies fall
    into the same chunk, and each text is packed once per task.
    """
    def pack(batches: Iterator[pa.RecordBatch]):
        seen: set[tuple[int, int]] = set()
        held: dict[tuple[int, int], list[tuple[int, bytes]]] = {}
        size = 0
        for last, batch in itertools.chain(((False, b) for b in batches), [(True, None)]):
            if batch is not None:
                for host, content, blocks in zip(*(batch[c] for c in ("host", "content", "blocks"))):
                    key = host.as_py(), content.as_py()
                    if key not in seen:
                        seen.add(key)
                        text = " ".join(blocks.as_py()).encode()
                        held.setdefault((key[0], key[1] % chunks.get(key[0], 1)), []).append((key[1], text))
                        size += len(text)
            if last or size > PACKED:
                for (host, chunk), texts in held.items():
                    octets = b"".join(text for _, text in texts)
                    yield {"host": [host], "chunk": [chunk], "octets": [len(octets)],
                           "contents": [np.array([content for content, _ in texts], np.int64).tobytes()],
                           "ends": [np.cumsum([len(text) for _, text in texts], dtype=np.int64).tobytes()],
                           "texts": [pa.compress(octets, "zstd", asbytes=True)]}
                held, size = {}, 0

    return map_batches(pages.select("host", "content", "blocks"), pack,
                       "host long, chunk long, octets long, contents binary, ends binary, texts binary")


def repeated_runs(tokens: np.ndarray, pages: np.ndarray, least: float) -> np.ndarray:
    """First positions of the runs of ``RUN`` tokens that stand on ``least`` different pages or more.

    ``tokens`` are those of all pages in a row and ``pages`` tells whose they are, in ascending order.
    All suffixes are sorted by their first ``RUN`` tokens, twice as deep in each step, so that equal
    runs are neighbours. A longer repeated passage is a chain of such runs.
    """
    if len(tokens) < RUN:
        return np.zeros(0, np.int64)
    ranks, depth = np.unique(tokens, return_inverse=True)[1], 1
    while depth < RUN:
        pairs = ranks[:-depth] * (int(ranks.max()) + 1) + ranks[depth:]
        ranks, depth = np.unique(pairs, return_inverse=True)[1], 2 * depth
    inside = np.flatnonzero(pages[:len(ranks)] == pages[RUN - 1:])
    suffixes = inside[np.argsort(ranks[inside], kind="stable")]
    if not len(suffixes):
        return suffixes
    run, page = ranks[suffixes], pages[suffixes]
    first = np.concatenate([[True], run[1:] != run[:-1]])
    starts = np.flatnonzero(first)
    different = np.add.reduceat(first | np.concatenate([[True], page[1:] != page[:-1]]), starts, dtype=np.int64)
    return suffixes[starts[different >= least]]


def _search_chunks(chunks: dict[int, int]):
    """Runs that a share of the texts of one chunk repeat; the rows of a chunk arrive one after the other."""
    def search(host: int, texts: dict[int, bytes]):
        tokens, sizes = block_tokens([text.decode() for text in texts.values()])
        # The slack keeps runs that stand on exactly this share. A host in one piece has no more pages elsewhere.
        least = max(SHARE * len(texts) - 1e-6, 1 if host in chunks else FEW)
        starts = repeated_runs(tokens, np.repeat(np.arange(len(texts)), sizes), least)
        found = np.unique(token_runs(tokens)[starts])
        return {"host": np.full(len(found), host), "run": found}

    def work(batches: Iterator[pa.RecordBatch]):
        current, texts = None, {}
        for batch in batches:
            for host, chunk, contents, ends, packed, size in zip(*(batch[c].to_pylist() for c in (
                    "host", "chunk", "contents", "ends", "texts", "octets"))):
                if (host, chunk) != current:
                    if texts:
                        yield search(current[0], texts)
                    current, texts = (host, chunk), {}
                octets, start = pa.decompress(packed, size, "zstd", asbytes=True), 0
                for content, end in zip(np.frombuffer(contents, np.int64).tolist(), np.frombuffer(ends, np.int64).tolist()):
                    texts.setdefault(content, octets[start:end])
                    start = end
        if texts:
            yield search(current[0], texts)
    return work


def _runs_found(batches: Iterator[pa.RecordBatch]):
    """Which of its host's ``candidates`` stand on each page; equal pages of a task only once."""
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        found = {"host": [], "content": [], "runs": []}
        for host, content, blocks, candidates in zip(*(batch[c] for c in ("host", "content", "blocks", "candidates"))):
            key = host.as_py(), content.as_py()
            if key in seen:
                continue
            seen.add(key)
            runs = token_runs(block_tokens(blocks.as_py())[0])
            found["host"].append(key[0])
            found["content"].append(key[1])
            found["runs"].append(np.unique(runs[np.isin(runs, candidates.values.to_numpy())]))
        yield found


def common_runs(parsed: DataFrame) -> DataFrame:
    """Per ``host`` the runs that are boilerplate outside articles (``neutral``) and in them (``article``).

    A large host is searched in chunks. What stands on a share of all its texts stands on that
    share of at least one chunk, so no run is missed; all that are found are then counted over
    the whole host. Pages with the same text count once, so copies don't make it boilerplate.
    """
    sizes = (parsed.groupBy("host", "content").agg(F.max("tokens").alias("tokens"))
             .groupBy("host").agg(F.count("*").alias("size"), F.sum("tokens").alias("tokens")))
    sizes = checkpoint_stage(sizes, "host-sizes")
    # At most one host for every CHUNK tokens of the table.
    large = sizes.where((F.col("tokens") > CHUNK) & (F.col("size") >= 2 * CHUNK_PAGES)).collect()
    chunks = {r.host: min(-(-r.tokens // CHUNK), r.size // CHUNK_PAGES) for r in large}
    texts = pack_texts(parsed, chunks).repartition("host", "chunk").sortWithinPartitions("host", "chunk")
    candidates = checkpoint_stage(map_batches(texts, _search_chunks(chunks), "host long, run long")
                                  .groupBy("host").agg(F.collect_set("run").alias("candidates")), "repeated-runs")
    found = map_batches(parsed.join(candidates, "host").select("host", "content", "blocks", "candidates"), _runs_found,
                        "host long, content long, runs array<long>")
    counts = (found.where(F.size("runs") > 0).dropDuplicates(["host", "content"])
              .select("host", F.explode("runs").alias("run")).groupBy("host", "run").agg(F.count("*").alias("pages")))
    most = (F.col("pages") >= LEAST) & (F.col("pages") >= MOST * F.col("size"))
    return (counts.join(sizes, "host").where((F.col("pages") >= FEW) & (F.col("pages") >= SHARE * F.col("size"))).groupBy("host")
            .agg(F.collect_list("run").alias("neutral"), F.collect_list(F.when(most, F.col("run"))).alias("article")))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    A NULL or blank page has an empty text. Each page is compared with all pages of its
    host. Pages without a url are
    compared with each other.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url_col), r"^[a-z][a-z0-9+.-]*://([^/?#]+)", 1), F.lit(""))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("page_id"),
                        F.col(url_col).alias("url"), F.xxhash64(host).alias("host"), F.col(html_col).alias("html"))
    path = new_run_path(pages.sparkSession, "page-blocks")
    map_batches(rows, _parse, "row long, page_id long, url string, host long, content long, tokens long, "
                              "blocks array<string>, places array<int>").write.option("compression", "zstd").parquet(path)
    parsed = pages.sparkSession.read.parquet(path)
    # Written first, so that the planner knows its size and broadcasts it only if it is small.
    common = checkpoint_stage(common_runs(parsed), "common-runs")

    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = []
            for blocks, places, neutral, article in zip(*(batch[c] for c in ("blocks", "places", "neutral", "article"))):
                known = {place: runs.values.to_numpy() if runs.is_valid else np.zeros(0, np.int64)
                         for place, runs in ((NEUTRAL, neutral), (ARTICLE, article))}
                texts.append(main_text(blocks.as_py(), places.as_py(), known))
            yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    return map_batches(parsed.join(common, "host", "left").select("page_id", "url", "blocks", "places", "neutral", "article"),
                       work, "page_id long, url string, text string")
