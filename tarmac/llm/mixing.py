"""Mixing a corpus to target domain weights with soft domain membership.

A classifier fitted on a labelled table predicts how far each document belongs to each
domain. Nonnegative document rates are then fitted by projected-gradient least squares, so
that the expected tokens per domain match the target mix while rates stay near one. Each
step sends one number per domain to the driver; rates are recomputed from the steps so
far, so no task holds state that a lost executor could take with it.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.arrowmap import map_batches
from tarmac.llm.counters import sum_by_class
from tarmac.llm.wordhash import FOLD, find_words, text_slices
from tarmac.sources.stages import checkpoint_stage

#: Labelled rows that the classifier is fitted on at most, chosen by a hash of the id.
LABELLED_ROWS = 20_000
#: Slots for hashed words and for shares (capitals, symbols, distinct words) and length.
WORDS, STEPS = 1 << 18, 20
SLOTS = WORDS + 4 * STEPS
#: Chi-square score a slot needs to count as evidence (per labelled row, and at least), and
#: how much more often than elsewhere one domain must use it.
ASSOCIATION, LEAST_ASSOCIATION, LIFT = 0.0165, 30.0, 3.0
#: Weight of keeping rates near one, the error of a domain's total (as a share of all tokens) to
#: stop at, and steps within which the error must fall for the fit to go on.
KEEP_NEAR_ONE, CLOSE, PATIENCE = 1e-3, 1e-3, 10

_CAPITAL = np.isin(np.arange(256), np.arange(65, 91)).astype(np.int64)
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>!@^~=+_{}[]\\/", np.uint8)).astype(np.int64)


@dataclass
class DomainModel:
    domains: list[str]
    weights: np.ndarray  # slots x domains
    base: np.ndarray


def evidence_slots(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row, number of words and distinct evidence slots of each text."""
    for first, octets, offsets in text_slices(texts):
        words = find_words(FOLD[octets], offsets)
        capitals, symbols = (np.concatenate([[0], np.cumsum(kind[octets])]) for kind in (_CAPITAL, _SYMBOL))
        for row in range(len(offsets) - 1):
            a, b = offsets[row], offsets[row + 1]
            hashes = words.hashes[words.bounds[row]:words.bounds[row + 1]]
            distinct, n = np.unique(hashes), len(hashes)
            shares = np.array([(capitals[b] - capitals[a]) / max(b - a, 1), min((symbols[b] - symbols[a]) / max(n, 1), 1),
                               len(distinct) / max(n, 1), min(n.bit_length(), STEPS - 1) / STEPS])
            steps = np.minimum((shares * STEPS + 1e-9).astype(np.int64), STEPS - 1) + WORDS + STEPS * np.arange(4)
            yield first + row, n, np.concatenate([np.unique((distinct & np.uint64(WORDS - 1)).astype(np.int64)), steps])


def fit_domains(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rows: int = LABELLED_ROWS) -> DomainModel:
    """Learn domains from ``labels`` (``id_col``, ``domain``) joined with the whole texts of ``docs``.

    At most ``rows`` labelled rows are used, the first by a hash of their id; a fifth of
    them only calibrates the posteriors. Labels that are NULL or without a document don't
    count.
    """
    def count(batch: pa.RecordBatch):
        names = batch["domain"].to_pylist()
        for row, _, slots in evidence_slots(batch["text"]):
            yield names[row], np.append(slots, SLOTS)

    chosen = (labels.where(F.col("domain").isNotNull()).select(F.col(id_col).alias("id"), "domain")
              .orderBy(F.xxhash64("id"), "id", "domain").limit(rows)
              .withColumn("held", F.pmod(F.xxhash64("id", F.lit("held")), F.lit(5)) == 0))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = sum_by_class(texts.join(F.broadcast(chosen.where("not held")), "id").select("domain", "text"), SLOTS + 1, count)
    domains = sorted(counts)
    if not domains:
        return DomainModel([], np.zeros((SLOTS, 0), np.float32), np.zeros(0))
    table = np.array([counts[d] for d in domains], dtype=np.float64)
    sizes, table = table[:, SLOTS], table[:, :SLOTS]
    total = table.sum(axis=0)
    expected = sizes[:, None] / sizes.sum() * total
    association = ((table - expected) ** 2 / np.maximum(expected, 1e-9)).sum(axis=0)
    chance = np.minimum((table + 1.5 * total / sizes.sum() + 0.05) / (sizes[:, None] + 1.6), 0.999)
    telling = (association > max(LEAST_ASSOCIATION, ASSOCIATION * sizes.sum())) \
        & (chance.max(axis=0) > LIFT * (total + 0.1) / sizes.sum())
    # Only what a text holds counts: hundreds of words missing together say little more than one.
    weights = np.where(telling, np.log(chance), 0)
    base = np.log(sizes / sizes.sum())
    model = DomainModel(domains, weights.T.astype(np.float32), base)
    held = texts.join(F.broadcast(chosen.where("held")), "id").where(F.col("domain").isin(domains))
    known = domain_posteriors(held, model, "id", "text", keep=["domain"]).select("domain", "posterior").collect()
    if known:
        scores = np.log(np.maximum([r.posterior for r in known], 1e-300))
        slope, shift = calibrate(scores, np.array([domains.index(r.domain) for r in known]))
        model = DomainModel(domains, slope * model.weights, slope * base + shift)
    return model


def calibrate(scores: np.ndarray, truth: np.ndarray) -> tuple[float, np.ndarray]:
    """Slope and shift per domain that make ``scores`` (rows x domains) log chances of the true domains.

    Newton's method for a logistic regression of one slope and as many shifts as domains,
    held near one and zero where there are few rows.
    """
    rows, domains = scores.shape
    start = np.append(1.0, np.zeros(domains))
    inputs = np.concatenate([scores[:, :, None], np.broadcast_to(np.eye(domains), (rows, domains, domains))], axis=2)

    def loss(at: np.ndarray) -> tuple[float, np.ndarray]:
        odds = inputs @ at
        odds = odds - odds.max(axis=1, keepdims=True)
        odds -= np.log(np.exp(odds).sum(axis=1, keepdims=True))
        return ((at - start) ** 2).sum() / 2 - odds[np.arange(rows), truth].sum(), np.exp(odds)

    fitted, (now, chance) = start, loss(start)
    while True:
        means = np.einsum("nd,ndk->nk", chance, inputs)
        slope = means.sum(axis=0) - inputs[np.arange(rows), truth].sum(axis=0) + fitted - start
        bend = np.einsum("nd,ndk,ndl->kl", chance, inputs, inputs) - means.T @ means + np.eye(domains + 1)
        step = np.linalg.solve(bend, slope)
        while (tried := loss(fitted - step))[0] > now and np.abs(step).max() > 1e-9:
            step /= 2
        if now - tried[0] < 1e-6:
            return fitted[0], fitted[1:]
        fitted, (now, chance) = fitted - step, tried


def domain_posteriors(docs: DataFrame, model: DomainModel, id_col: str = "doc_id", text_col: str = "text",
                      keep: Sequence[str] = ()) -> DataFrame:
    """``id_col``, ``n_tokens`` (words), ``posterior`` (one share per domain) and ``keep`` (text columns) of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]):
        model = shared.value
        for batch in batches:
            sizes, scores = np.zeros(len(batch), np.int64), np.zeros((len(batch), len(model.domains)))
            for row, n, slots in evidence_slots(batch["text"]):
                sizes[row] = n
                # Words go together, so many pieces of evidence count less than their sum.
                found = model.weights[slots]
                pieces = max(np.count_nonzero(found.any(axis=1)), 1)
                scores[row] = model.base + found.sum(axis=0, dtype=np.float64) / np.sqrt(pieces)
            if model.domains:
                scores = np.exp(scores - scores.max(axis=1, keepdims=True))
                scores /= scores.sum(axis=1, keepdims=True)
            yield {"id": batch["id"], "n_tokens": sizes, "posterior": scores.tolist()} | {c: batch[c] for c in keep}

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), *keep)
    schema = ", ".join(["id long, n_tokens long, posterior array<double>", *[f"`{c}` string" for c in keep]])
    return map_batches(rows, work, schema).withColumnRenamed("id", id_col)


def _rates(posterior: np.ndarray, steps: list[np.ndarray], unwanted: np.ndarray) -> np.ndarray:
    """Replay the projected-gradient steps for these documents; those of ``unwanted`` domains have none."""
    rates = np.ones(len(posterior))
    for slope in steps:
        rates = np.maximum(0, rates - (posterior @ slope + KEEP_NEAR_ONE * (rates - 1)) / (1 + KEEP_NEAR_ONE))
    return np.where(unwanted[posterior.argmax(axis=1)], 0, rates) if unwanted.any() else rates


def _columns(batch: pa.RecordBatch, domains: int) -> tuple[np.ndarray, np.ndarray]:
    return batch["n_tokens"].to_numpy(), batch["posterior"].flatten().to_numpy().reshape(-1, domains)


def fit_rates(members: DataFrame, domains: list[str], target: dict[str, float], whole: str | None = None) -> DataFrame:
    """Add ``rate`` to ``members`` (``n_tokens``, ``posterior``), fitted to the ``target`` weights.

    Rates are relative to the largest corpus with this mix that repeats no domain: a domain
    at a rate of one is used once in full. Targets are scaled to sum to one; domains without
    tokens are left out. Without any tokens, or where every known domain is unwanted and
    so nothing to prefer, every rate is one. Where no rates reach the target, as every document
    belongs to several domains, a warning says how close they come.

    With ``whole``, that domain is used in full instead, and the weights of the others are
    upper bounds: a domain that is scarcer than its weight is used in full too.

    Documents that most likely belong to a domain of weight zero get a rate of zero, however
    few they are. What other documents may owe to such a domain doesn't count against them.
    """
    unwanted = np.zeros(len(domains), dtype=bool)

    def totals(steps: list[np.ndarray]) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]):
            sums = np.zeros(len(domains))
            for batch in batches:
                tokens, posterior = _columns(batch, len(domains))
                sums += (tokens * _rates(posterior, steps, unwanted)) @ posterior
            yield {"domain": range(len(domains)), "tokens": sums}
        parts = map_batches(members.select("n_tokens", "posterior"), add_up, "domain int, tokens double")
        sums = dict(parts.groupBy("domain").agg(F.sum("tokens")).collect())
        return np.array([sums.get(i, 0.0) for i in range(len(domains))])

    steps: list[np.ndarray] = []
    if domains and (start := totals(steps)).sum() > 0:
        wanted = np.array([target.get(d, 0.0) for d in domains])
        used = (start > 0) & (wanted > 0)
        if not used.any():
            return members.withColumn("rate", F.lit(1.0))
        unwanted = wanted <= 0
        if unwanted.any():
            start = totals(steps)
        if whole in domains and used[domains.index(whole)]:
            wanted = np.minimum(start, wanted * (start / np.where(used, wanted, 1))[domains.index(whole)])
        else:
            wanted = wanted * (start[used] / wanted[used]).min()
        scale, now = np.maximum(start, 1e-9 * start.sum()), start
        errors = [np.abs(now - wanted)[~unwanted].max() / start.sum()]
        while errors[-1] > CLOSE and (len(errors) <= PATIENCE or min(errors[-PATIENCE:]) < 0.99 * min(errors[:-PATIENCE])):
            steps.append(np.where(unwanted, 0, (now - wanted) / scale))
            now = totals(steps)
            errors.append(np.abs(now - wanted)[~unwanted].max() / start.sum())
        if errors[-1] > CLOSE:
            reached = {d: round(float(share), 4) for d, share in zip(domains, now / max(now.sum(), 1e-9))}
            warnings.warn(f"no rates give the target mix; the closest ones give {reached}", stacklevel=2)

    names = members.columns

    def rate(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            columns = {name: batch[name] for name in names}
            fitted = steps or unwanted.any()
            yield columns | {"rate": _rates(_columns(batch, len(domains))[1], steps, unwanted) if fitted else np.ones(len(batch))}

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in members.schema)
    return map_batches(members, rate, f"{kinds}, rate double")


def mixing_rates(docs: DataFrame, labels: DataFrame, target: dict[str, float], id_col: str = "doc_id",
                 text_col: str = "text", whole: str | None = None) -> DataFrame:
    """Posteriors, tokens and fitted ``rate`` of every document; texts that are NULL have no tokens."""
    model = fit_domains(docs, labels, id_col, text_col)
    members = checkpoint_stage(domain_posteriors(docs, model, id_col, text_col), "domain-posteriors")
    return fit_rates(members, model.domains, target, whole)


def mix_documents(docs: DataFrame, labels: DataFrame, target: dict[str, float], id_col: str = "doc_id",
                  text_col: str = "text", whole: str | None = None) -> DataFrame:
    """Draw ``docs`` at their fitted rates, repeatably by a hash of the id, each row at most once.

    Name the domain that must not shrink as ``whole``, or a scarce domain shrinks all others.
    """
    rates = mixing_rates(docs, labels, target, id_col, text_col, whole)
    draw = F.pmod(F.xxhash64(id_col, F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    # Rates a little under one only reflect the tolerance of the fit.
    left_out = rates.where((F.col("rate") < 1 - 10 * CLOSE) & (draw >= F.col("rate"))).select(id_col)
    return docs.join(left_out.hint("merge"), id_col, "left_anti").select(docs.columns)
