"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Word forms and word beginnings that labelled toxic
documents hold far more often than labelled clean ones become evidence, with the logarithm of that ratio as
its weight; tokens of toxic documents that carry evidence are the labelled tokens. A chain with two tags, clean
and toxic, learns from them how much evidence a toxic tag takes and how tags follow each other.

Words without evidence all have the same weights, so a run of them is one power of a 2 x 2 matrix. The chain is
exact over the whole text at the cost of its few tokens with evidence. Forward-backward marginals give the toxic
tokens and, summed over the document, its score.

Defined results: null, empty and blank texts have no tokens and get the score of a text without evidence.
Labels that are null, or contradict each other for one document, are not learned from.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandflow.llm.batches import extended, shingle_hashes, sliced, span_hashes, text_bytes, word_spans
from sandflow.session import reliable_checkpoint, ship_package

WORD = re.compile(r"\w+")
STEM = 4
SPAN = "struct<begin: int, end: int, probability: double>"


def lowered(text: str) -> str:
    """``text`` in lower case with every letter in its place; only a dotted capital I would become two characters."""
    return text.replace("\u0130", "i").lower()


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence by word form and by word beginning, the chain's weights and the calibration of scores."""

    words: dict[str, float]
    stems: dict[str, float]
    chain: np.ndarray  # evidence weight, bias of the toxic tag, entering, staying and leaving it
    scale: np.ndarray  # score = logistic(scale[0] + scale[1] * log(1 + expected toxic tokens))

    def tokens(self, text: str) -> tuple[list[int], list[float], int]:
        """Positions (in words) and weights of the tokens with evidence, and the number of words."""
        words = WORD.findall(lowered(text))
        stems, forms = self.stems, self.words
        at = [i for i, w in enumerate(words) if w in forms or w[:STEM] in stems]
        return at, [max(forms.get(words[i], 0.0), stems.get(words[i][:STEM], 0.0)) for i in at], len(words)


def _run(chain: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Logarithm of the transition matrix over ``lengths`` words without evidence, [n, from, to]."""
    _, bias, enter, stay, leave = chain
    step = np.exp(np.array([[0.0, enter + bias], [leave, stay + bias]]))
    values, vectors = np.linalg.eig(step)
    top = values.max()
    powers = (vectors[None] * ((values / top)[None, None] ** lengths[:, None, None])) @ np.linalg.inv(vectors)
    arrive = np.array([[0.0, enter], [leave, stay]])  # into the next token with evidence, whose own weight is added there
    return np.log(np.maximum(powers @ np.exp(arrive), 1e-300)) + (lengths * np.log(top))[:, None, None]


def marginals(chain: np.ndarray, at: list[int], evidence: list[float]) -> tuple[np.ndarray, float]:
    """P(toxic) of each token with evidence, and the logarithm of the sum over all tag sequences up to the last one."""
    places = np.asarray(at)
    links = _run(chain, np.diff(places, prepend=-1) - 1.0)
    own = np.zeros((len(at), 2))
    own[:, 1] = chain[0] * np.asarray(evidence) + chain[1]
    ahead, behind = np.empty_like(own), np.zeros_like(own)
    ahead[0] = links[0, 0] + own[0]  # a text begins clean
    for k in range(1, len(at)):
        ahead[k] = np.logaddexp(ahead[k - 1, 0] + links[k, 0], ahead[k - 1, 1] + links[k, 1]) + own[k]
    for k in range(len(at) - 2, -1, -1):
        step = links[k + 1] + own[k + 1] + behind[k + 1]
        behind[k] = np.logaddexp(step[:, 0], step[:, 1])
    total = np.logaddexp(*ahead[-1])
    return np.exp(np.minimum(ahead[:, 1] + behind[:, 1] - total, 0.0)), float(total)


def _tag_counts(at: list[int], evidence: list[float]) -> np.ndarray:
    """How often each weight of the chain counts when exactly the tokens at ``at`` are toxic."""
    near = sum(b - a == 1 for a, b in zip(at, at[1:]))
    apart = len(at) - 1 - near
    return np.array([sum(evidence), len(at), apart + 1, near, apart], float)


def side_by_side(texts: list[tuple[list[int], list[float]]]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Lay out texts, those with most tokens first, so that one step takes the next token of every text.

    Returns the distinct numbers of words between tokens, and for each step the place in them and the evidence.
    """
    texts = sorted(texts, key=lambda t: -len(t[0]))
    gaps = [np.diff(at, prepend=-1) - 1.0 for at, _ in texts]
    kinds = np.unique(np.concatenate(gaps))
    sizes, steps = np.array([len(g) for g in gaps]), []
    for k in range(sizes[0]):
        n = int((sizes > k).sum())
        steps.append((np.searchsorted(kinds, [g[k] for g in gaps[:n]]), np.array([e[k] for _, e in texts[:n]])))
    return kinds, steps


def log_sum(chain: np.ndarray, kinds: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> float:
    """The logarithms that ``marginals`` returns, added up over all texts laid out by ``side_by_side``."""
    links = _run(chain, kinds)
    ahead = np.full((len(steps[0][0]), 2), -np.inf)
    ahead[:, 0] = 0.0  # a text begins clean
    for gap, evidence in steps:
        own, link = ahead[:len(gap)], links[gap]
        own[:] = np.logaddexp(own[:, :1] + link[:, 0], own[:, 1:] + link[:, 1])
        own[:, 1] += chain[0] * evidence + chain[1]
    return float(np.logaddexp(ahead[:, 0], ahead[:, 1]).sum())


def _ascend(gain, start: np.ndarray, rounds: int) -> np.ndarray:
    """Climb a smooth function of a few weights by numeric gradients and adaptive steps."""
    x, best, pace = start.astype(float), gain(start), np.full(len(start), 0.5)
    for _ in range(rounds):
        for i in range(len(x)):
            for way in (1, -1):
                trial = x.copy()
                trial[i] += way * pace[i]
                if (value := gain(trial)) > best:
                    x, best = trial, value
                    pace[i] *= 1.5
                    break
            else:
                pace[i] *= 0.5
    return x


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, chain_docs: int = 400,
                   min_docs: int = 4, min_share: float = 0.005, min_ratio: float = 8.0) -> ToxicityModel:
    """Learn from labelled documents: at most ``max_docs`` toxic and as many clean ones, by hash of ``doc_id``.

    The chain's few weights are fitted on ``chain_docs`` of each. Evidence takes ``min_docs`` toxic documents,
    ``min_share`` of all toxic ones, and a smoothed ratio of ``min_ratio`` between the shares of toxic and of clean
    documents that hold it. Of near copies with one label about one counts, or else every rare word of a text that
    was copied often would be evidence.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and toxic in (0, 1)").withColumn("doc_id", F.col("doc_id").cast("long")).groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = reliable_checkpoint(docs.select("doc_id").distinct().join(known.where("toxic = most"), "doc_id"))
    # Each task passes on its first max_docs ids of a label, so only a bounded number is numbered in one place.
    first = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs) for label in (0, 1)]
    known = first[0].unionByName(first[1]).withColumn("place", F.row_number().over(order))
    known = reliable_checkpoint(known.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "place"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(known), "doc_id")  # ids of at most twice max_docs documents

    def sketch(batches):
        for batch in sliced(batches, "text"):
            data, offsets = text_bytes(batch["text"])
            starts, ends, first = word_spans(data, offsets)
            hashes, rows = shingle_hashes(span_hashes(data, starts, ends), first, 3)
            least, full = np.zeros(batch.num_rows, np.int64), np.flatnonzero(np.diff(rows))
            if len(full):
                least[full] = np.minimum.reduceat(hashes, rows[full]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(least)], names=["doc_id", "toxic", "sketch"])

    def features(batches):
        for batch in sliced(batches, "text"):
            found: dict[tuple[str, str], list[int]] = {}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = set(WORD.findall(lowered(text or "")))
                for kind, own in (("word", words), ("stem", {w[:STEM] for w in words if len(w) >= STEM})):
                    for value in own:
                        found.setdefault((kind, value), [0, 0])[toxic] += 1
            kinds = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in kinds]), pa.array([v for _, v in kinds]), *(pa.array([found[x][i] for x in kinds], pa.int64()) for i in (0, 1))],
                names=["kind", "value", "clean", "toxic"])

    single = sample.select("text", "doc_id", "toxic").mapInArrow(sketch, "doc_id long, toxic int, sketch long")
    single = reliable_checkpoint(single.groupBy("toxic", "sketch").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic"))
    counts = texts.join(F.broadcast(single), "doc_id").select("text", "toxic").mapInArrow(features, "kind string, value string, clean long, toxic long")
    counts = counts.groupBy("kind", "value").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = {r.toxic: r.n for r in single.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_clean, n_toxic = totals.get(0, 0), totals.get(1, 0)
    weight = F.log((F.col("toxic") + 0.1) / (n_toxic + 0.2)) - F.log((F.col("clean") + 0.5) / (n_clean + 1.0))
    # Few forms pass, and their number is bounded by the words of max_docs toxic documents.
    strong = counts.withColumn("weight", weight).where((F.col("toxic") >= max(min_docs, min_share * n_toxic)) & (F.col("weight") >= math.log(min_ratio))).toPandas()
    words, stems = (dict(zip(own.value, own.weight.astype(float))) for own in (strong[strong.kind == k] for k in ("word", "stem")))
    model = ToxicityModel(words, stems, np.array([1.0, -3.0, -1.0, 0.0, 0.0]), np.array([-2.0, 4.0]))

    rows = []
    for row in sample.where(F.col("place") <= chain_docs).select("text", "toxic").toLocalIterator():
        at, evidence, _ = model.tokens(row.text or "")
        rows.append((at, evidence, row.toxic))
    used = [r for r in rows if r[0]]
    if not used or not n_toxic or not n_clean:
        return model

    observed = sum((_tag_counts(at, e) for at, e, y in used if y), np.zeros(5))
    layout = side_by_side([(at, e) for at, e, _ in used])

    def likelihood(chain: np.ndarray) -> float:
        return float(chain @ observed) - log_sum(chain, *layout) - 0.5 * float(chain @ chain)

    chain = _ascend(likelihood, model.chain, 12)
    expected = np.array([np.log1p(marginals(chain, at, e)[0].sum()) if at else 0.0 for at, e, _ in rows])
    toxic = np.array([y for *_, y in rows], float)
    weights = np.where(toxic == 1, n_toxic / max(toxic.sum(), 1), n_clean / max((1 - toxic).sum(), 1))  # as often as in all labels

    def fits(scale: np.ndarray) -> float:
        z = scale[0] + scale[1] * expected
        return float((weights * (toxic * z - np.logaddexp(0.0, z))).sum() / weights.mean()) - 0.05 * float(scale @ scale)

    return ToxicityModel(words, stems, chain, _ascend(fits, model.scale, 60))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of ``docs`` and ``toxicity``: ``score`` (0 to 1) and ``spans`` of toxic tokens.

    Spans hold the offsets of a token in the text, in code points, where its marginal is at least one half.
    """
    ship_package(docs.sparkSession)
    docs = docs.withColumn("text", F.col("text").cast("string")).drop("toxicity")
    held = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample
    kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])))])

    def score(batches):
        model = held.value
        for batch in sliced(batches, "text"):
            out = []
            for text in batch["text"].to_pylist():
                at, evidence, _ = model.tokens(text or "")
                odds, spans = 0.0, []
                if at:
                    toxic, _ = marginals(model.chain, at, evidence)
                    odds = math.log1p(toxic.sum())
                    if (toxic >= 0.5).any():
                        wanted = {i: p for i, p in zip(at, toxic.tolist()) if p >= 0.5}
                        spans = [{"begin": m.start(), "end": m.end(), "probability": wanted[i]} for i, m in enumerate(WORD.finditer(text)) if i in wanted]
                z = model.scale[0] + model.scale[1] * odds
                out.append({"score": 1 / (1 + math.exp(-min(max(z, -50.0), 50.0))), "spans": spans})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, kind)], names=[*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, extended(docs, f"toxicity struct<score: double, spans: array<{SPAN}>>"))
