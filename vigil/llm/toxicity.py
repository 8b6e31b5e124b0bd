"""Score texts for toxicity by their character n-grams.

A text is the set of its 3- to 5-character runs, hashed into buckets.  Each bucket
counts with its naive Bayes log-count ratio, log(P(bucket | toxic) / P(bucket | clean)),
and a logistic regression learns weights for these scaled features.  Buckets that are as
common in clean texts as in toxic ones thus hardly take part, however long a text is.

The model is fitted on a bounded sample of labelled texts and is a few hundred kilobytes
of weights, which every task gets; scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from vigil.llm.common import saved, with_field
from vigil.llm.words import mix

SIZES = (3, 4, 5)
BUCKETS = 1 << 18
#: Labelled texts that a fit takes at most, for each of the two labels.
SAMPLE_PER_LABEL = 1500
#: Characters of a text handled at a time.
PIECE_CHARS = 1 << 18


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float

    def score(self, buckets: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[buckets].sum(dtype=np.float64) + self.bias, -40, 40))))


def ngram_buckets(text: str | None) -> np.ndarray:
    """Distinct buckets of all character n-grams of the lower-case text; runs of fewer characters have none."""
    text = f" {(text or '').lower()} "
    seen = np.zeros(BUCKETS, dtype=bool)
    for at in range(0, len(text), PIECE_CHARS):
        piece = text[at : at + PIECE_CHARS + max(SIZES) - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        run = codes.copy()
        for n in range(2, max(SIZES) + 1):
            run = run[:-1] * np.uint64(0x100000001B3) + codes[n - 1 :]
            if n in SIZES:
                seen[(mix(run + np.uint64(n)) >> np.uint64(46)).astype(np.int64)] = True
    return np.flatnonzero(seen).astype(np.int32)


def train(texts: list[np.ndarray], toxic: np.ndarray, share: float, steps: int = 150, penalty: float = 0.1) -> Model:
    """Fit the weights of the buckets, as if ``share`` of the texts were toxic.

    With one label only, every score is that share.
    """
    prior = float(np.log(share / (1 - share)))
    if not len(texts) or toxic.min() == toxic.max():
        return Model(np.zeros(BUCKETS, dtype=np.float32), prior)
    at, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    label = np.repeat(toxic, sizes)
    counts = [np.bincount(at[label == k], minlength=BUCKETS) + 1.0 for k in (0, 1)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratio[counts[0] + counts[1] < 6] = 0  # too rare to tell
    ratio[np.abs(ratio) < 0.2] = 0
    useful = ratio[at] != 0
    at, row = at[useful], np.repeat(np.arange(len(texts)), sizes)[useful]
    scale = ratio[at]
    weight = 0.5 / np.where(toxic == 1, toxic.sum(), len(toxic) - toxic.sum())  # both labels count alike ...
    w, bias = np.zeros(BUCKETS), 0.0
    m, v = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):  # Adam on the whole sample
        margin = np.bincount(row, weights=w[at] * scale, minlength=len(texts)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - toxic) * weight
        slope = np.append(np.bincount(at, weights=error[row] * scale, minlength=BUCKETS) + penalty * w / len(toxic), error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        move = 0.03 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    return Model((w * ratio).astype(np.float32), float(bias) + prior)  # ... until here


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Model:
    """Fit on at most ``per_label`` texts of each label, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1); other values, null ids and labels of texts that are not
    in ``docs`` are left out, also where the share of toxic texts is taken.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null")
    known = saved(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).join(docs.select("doc_id"), "doc_id", "left_semi"), "known-labels")
    n, n_toxic = known.filter("toxic in (0, 1)").agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (n_toxic + 0.5) / (n + 1)
    parts = [known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)]
    sample = F.broadcast(parts[0].union(parts[1]))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_buckets(t).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.binary())], ["toxic", "buckets"])

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("toxic", "text").mapInArrow(features, "toxic int, buckets binary").toArrow()
    return train([np.frombuffer(b, dtype=np.int32) for b in rows["buckets"].to_pylist()], rows["toxic"].to_numpy(), share)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``: how likely the text is toxic, from 0 to 1.

    A null text counts as empty; it gets the score of a text without n-grams that tell.
    Rows and other columns stay; a column named ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(ngram_buckets(t)) for t in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, with_field(docs, "toxicity", DoubleType()))


def drop_toxic(docs: DataFrame, model: Model, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``least`` or more; all columns stay."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(ngram_buckets(t)) < least for t in batch["text"].to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
