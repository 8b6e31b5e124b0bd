"""Score texts with a Katz backoff language model.

The model is a bigram model over all words of the training texts:

* P(word | previous) is the discounted count of the pair if it was seen in training, else
  the previous word's backoff weight times P(word);
* P(word) is the word's discounted count; words never seen share what the discounts leave.

Discounts are Good-Turing estimates, and backoff weights are computed so that the
probabilities after each word add up to exactly 1.

A word's entry is the logarithm of P(word) times its backoff weight, and a pair's entry is what
having seen the pair adds to that.  As each word of a text is followed by one and follows one, the
score of a text is the sum of the entries of its words and pairs.

There are about half as many different pairs as words in the texts, so pairs are stored and moved in
compressed blocks.  They are dealt out twice: by their second word, which gives each pair that
word's count, and by their first word, which gives the backoff weights.  Pairs to look up are dealt
out by their first word too and meet the counted ones there.  Pairs whose word is common are dealt
out by both words, and every task gets the entries of the common words, so no part is larger than others.
Frequent pairs of common words are looked up where the text is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.common import saved
from vigil.llm.words import mix, portions, word_hashes

#: Shares of the training tokens from which a word is common and a pair is frequent.
COMMON_SHARE, FREQUENT_SHARE = 1e-5, 5e-7
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Training tokens for each part that pairs are dealt out to, and the fewest parts.
PART_TOKENS, LEAST_PARTS = 4 << 20, 8
#: Texts are scored in so many passes, each over its share of the parts; only one pass's pairs are on disk at a time.
PASSES = 2

_END = mix(np.array([0xE0F], dtype=np.uint64))[0]
_WORD_KEY = np.uint64(1) << np.uint64(63)  # set in the keys of words, clear in those of pairs
_BLOCK = "part int, size int, data array<binary>"
_SUMS = {"n_tokens": np.int64, "n_known": np.int64, "base_score": np.float64, "score": np.float64}


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, with one end after each text, and the n + 1 bounds of the texts."""
    hashes, bounds = word_hashes(texts)
    return np.insert(hashes, bounds[1:], _END) | _WORD_KEY, bounds + np.arange(len(bounds))


def words_before(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The word before each one; a text begins after an end."""
    before = np.roll(keys, 1)
    before[bounds[:-1]] = _END | _WORD_KEY
    return before


def pair_keys(before: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Key of each pair of words; their own keys are spread evenly already."""
    return ((before ^ (keys << np.uint64(1))) & ~_WORD_KEY).view(np.int64)


def discounts(seen: dict[int, int]) -> list[float]:
    """Factor for the counts 1 to DISCOUNTED, given how many n-grams have each count.

    Good-Turing with Katz's correction, which leaves higher counts as they are.  Where the
    numbers are too thin to give factors between 0 and 1, half a count is taken off instead.
    """
    n = [seen.get(r, 0) for r in range(DISCOUNTED + 2)]
    top = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    out = []
    for r in range(1, DISCOUNTED + 1):
        good = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        factor = (good - top) / (1 - top) if top < 1 else 0.0
        out.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return out


def _discounted(counts: np.ndarray, factors: list[float]) -> np.ndarray:
    return counts * np.array([1.0, *factors, 1.0])[np.minimum(counts, DISCOUNTED + 1)]


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key, and whether it is there; at places of absent keys stands any other one."""
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _values(table: np.ndarray, at: np.ndarray, there: np.ndarray, default: float = 0) -> np.ndarray:
    out = np.full(len(at), default, dtype=table.dtype)
    out[there] = table[at[there]]
    return out


def _pack(values: np.ndarray) -> bytes:
    """Compressed with the first bytes of all values first, as those of sorted or small values are alike."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def _unpack(data: bytes, kind: type, size: int) -> np.ndarray:
    if not size:
        return np.zeros(0, dtype=kind)
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd"), dtype=np.uint8)
    return planes.reshape(width, size).T.copy().view(kind).ravel()


def _pack_words(words: np.ndarray, common: np.ndarray) -> list[bytes]:
    """Common words by their number, the others by their key."""
    at, there = _find(common, words)
    return [_pack(np.where(there, at, -1).astype(np.int32)), _pack(words[~there])]


def _unpack_words(numbers: bytes, keys: bytes, common: np.ndarray, size: int) -> np.ndarray:
    at = _unpack(numbers, np.int32, size)
    out = np.empty(size, dtype=np.uint64)
    out[at >= 0] = common[at[at >= 0]]
    out[at < 0] = _unpack(keys, np.uint64, int((at < 0).sum()))
    return out


def _parts(by: np.ndarray, pairs: np.ndarray, common: np.ndarray, parts: int) -> np.ndarray:
    """Part of each pair, dealt out by the word ``by`` or, if that is common, by the pair."""
    home = np.where(_find(common, by)[1], pairs.view(np.uint64), by) << np.uint64(1)
    return ((home >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def _deal(part: np.ndarray, by: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part and the places of its pairs, with those of one word ``by`` together, as that packs well."""
    order = np.argsort((part << np.uint64(40)) | ((by << np.uint64(1)) >> np.uint64(24)))
    first = np.flatnonzero(np.diff(part[order], prepend=np.uint64(1 << 40)))
    for at in np.split(order, first)[1:]:
        yield int(part[at[0]]), at


def _sum_by(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of one of each key, by key, and the sum of its ``n``."""
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1)) if len(keys) else order
    return order[first], np.add.reduceat(n[order], first) if len(first) else n


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the values for each place; NumPy gives whole numbers where there are no values."""
    return np.bincount(at, values, size).astype(np.float64)


def _count_words(docs: DataFrame) -> DataFrame:
    """(key, n) of all words of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 32 << 20):
                keys, n = np.unique(tokens(part["text"])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Pairs:
    """Counted pairs: both words, the pair's count and that of its second word."""

    before: np.ndarray
    word: np.ndarray
    n: np.ndarray
    n_word: np.ndarray

    @classmethod
    def of(cls, blocks: list[dict], common: np.ndarray) -> Pairs:
        found = [
            (*(_unpack_words(*b["data"][k : k + 2], common, b["size"]) for k in (0, 2)), *(_unpack(x, np.int64, b["size"]) for x in b["data"][4:6]))
            for b in blocks
        ]
        kinds = (np.uint64, np.uint64, np.int64, np.int64)
        return cls(*(np.concatenate([np.zeros(0, dtype=kind), *(x[k] for x in found)]) for k, kind in enumerate(kinds)))

    @classmethod
    def runs(cls, batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[Pairs]:
        """All pairs of the blocks, about a million at a time."""
        blocks, size = [], 0
        for batch in batches:
            for b in batch.to_pylist():
                blocks.append(b)
                size += b["size"]
                if size >= 1 << 20:
                    yield cls.of(blocks, common)
                    blocks, size = [], 0
        yield cls.of(blocks, common)

    def dealt(self, by: np.ndarray, common: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
        for part, at in _deal(_parts(by, pair_keys(self.before, self.word), common, parts), by):
            data = [*_pack_words(self.before[at], common), *_pack_words(self.word[at], common), _pack(self.n[at]), _pack(self.n_word[at])]
            yield _row(part=pa.array([part], pa.int32()), size=pa.array([len(at)], pa.int32()), data=pa.array([data], pa.list_(pa.binary())))


def _row(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*columns.values()], [*columns])


def _list(values: pa.Array) -> pa.Array:
    """One list of all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _count_pairs(docs: DataFrame, common: np.ndarray, n_common: np.ndarray, parts: int) -> DataFrame:
    """Blocks of all pairs of all texts with their counts, dealt out by the first word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 16 << 20):
                words, bounds = tokens(part["text"])
                before = words_before(words, bounds)
                at, n = _sum_by(pair_keys(before, words), np.ones(len(words), dtype=np.int64))
                yield from Pairs(before[at], words[at], n, np.zeros(len(at), dtype=np.int64)).dealt(words[at], common, parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = Pairs.of([b for batch in batches for b in batch.to_pylist()], common)
        at, n = _sum_by(pair_keys(pairs.before, pairs.word), pairs.n)
        before, word = pairs.before[at], pairs.word[at]
        one, n_one = _sum_by(word, n)  # each word has a pair for every time it occurs
        place, there = _find(common, word)
        n_word = np.where(there, _values(n_common, place, there), n_one[_find(word[one], word)[0]] if len(word) else n)
        yield from Pairs(before, word, n, n_word).dealt(before, common, parts)

    return docs.select("text").mapInArrow(count, _BLOCK).repartitionById(parts, F.col("part")).mapInArrow(merge, _BLOCK)


@dataclass(frozen=True)
class Words:
    """Words by key, with all that is known of them."""

    key: np.ndarray
    n: np.ndarray
    p: np.ndarray
    whole: np.ndarray
    backoff: np.ndarray

    @classmethod
    def of(cls, key: np.ndarray, n: np.ndarray, p: np.ndarray, kept: np.ndarray, lower: np.ndarray) -> Words:
        """``kept`` and ``lower``: discounted counts of the pairs that begin with each word, and P of their second words."""
        full = 1 - lower < 1e-12  # every word was seen after this one, nothing is left to back off to
        whole = np.where(full, kept, np.where(kept < n - 1e-6, n, n + 1))
        with np.errstate(divide="ignore", invalid="ignore"):
            backoff = np.where(full, 0.0, np.log10((1 - kept / whole) / (1 - lower)))
        return cls(key, n, p, whole, backoff)


@dataclass(frozen=True)
class Chances:
    """What turns counts into probabilities."""

    ones: list[float]  # discounts of words
    twos: list[float]  # discounts of pairs
    word_total: float

    def p(self, n: np.ndarray) -> np.ndarray:
        return _discounted(n, self.ones) / self.word_total

    def sums(self, pairs: Pairs) -> tuple[np.ndarray, list[np.ndarray]]:
        """First words of the pairs, and for each the sums of n, the discounted n and P of the second words."""
        keys, at = np.unique(pairs.before, return_inverse=True)
        return keys, [_sums(at, x, len(keys)) for x in (pairs.n, _discounted(pairs.n, self.twos), self.p(pairs.n_word))]

    def rare_words(self, pairs: Pairs, common: Words) -> Words:
        """Words of one part whose pairs are all in it."""
        keys, (n, kept, lower) = self.sums(pairs)
        rare = ~_find(common.key, keys)[1]
        n = n[rare].astype(np.int64)
        return Words.of(keys[rare], n, self.p(n), kept[rare], lower[rare])

    def gains(self, pairs: Pairs, *known: Words) -> np.ndarray:
        """Entry of each pair; its first word is in one of ``known``."""
        whole, backoff = np.ones(len(pairs.n)), np.zeros(len(pairs.n))
        for words in known:
            at, there = _find(words.key, pairs.before)
            whole[there], backoff[there] = words.whole[at[there]], words.backoff[at[there]]
        return np.log10(_discounted(pairs.n, self.twos) / whole) - backoff - np.log10(self.p(pairs.n_word))


@dataclass(frozen=True)
class Model:
    """Stored pairs and what every scoring task gets of the model."""

    blocks: DataFrame  # counted pairs, dealt out by their first word
    parts: int
    chances: Chances
    n_tokens: int
    n_distinct: int
    unseen: float  # log10 probability of a word never seen
    common: Words
    frequent: tuple[np.ndarray, np.ndarray]  # keys and entries of pairs

    @property
    def words(self) -> DataFrame:
        """key, n, p, whole and backoff of every word."""
        chances, common = self.chances, self.common
        row = lambda w: _row(key=pa.array(w.key.view(np.int64)), n=pa.array(w.n), p=pa.array(w.p), whole=pa.array(w.whole), backoff=pa.array(w.backoff))
        rare = self._by_part(lambda pairs: row(chances.rare_words(pairs, common)), "key long, n long, p double, whole double, backoff double")
        return rare.union(self.blocks.sparkSession.createDataFrame(pa.Table.from_batches([row(common)]))) if len(common.key) else rare

    @property
    def ngrams(self) -> DataFrame:
        """order, key, n and logp, the entry, of every word and pair."""
        chances, common = self.chances, self.common

        def entries(pairs: Pairs) -> pa.RecordBatch:
            gains = chances.gains(pairs, common, chances.rare_words(pairs, common))
            return _row(order=pa.array(np.full(len(gains), 2, dtype=np.int32)), key=pa.array(pair_keys(pairs.before, pairs.word)), n=pa.array(pairs.n), logp=pa.array(gains))

        ones = self.words.select(F.lit(1).alias("order"), "key", "n", (F.log10("p") + F.col("backoff")).alias("logp"))
        return ones.union(self._by_part(entries, "order int, key long, n long, logp double"))

    def _by_part(self, use, schema: str) -> DataFrame:
        common = self.common.key

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield use(Pairs.of([b for batch in batches for b in batch.to_pylist()], common))

        return self.blocks.repartitionById(self.parts, F.col("part")).mapInArrow(run, schema)


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Each job's shuffle files go when it ends; they are larger than what it stores."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def fit(docs: DataFrame) -> Model:
    """Count the n-grams of all ``text`` of ``docs`` and derive the model; null texts count as empty."""
    with _dropping_shuffles(docs.sparkSession):
        return _fit(docs)


def _fit(docs: DataFrame) -> Model:
    words = saved(_count_words(docs), "word-counts")
    # How many words have each count; there are few different counts.
    seen = {r["n"]: r["count"] for r in words.groupBy("n").count().collect()}
    total, distinct = sum(n * k for n, k in seen.items()), sum(seen.values())
    ones = discounts(seen)
    held = float(sum(k * (n * ones[n - 1] if n <= DISCOUNTED else n) for n, k in seen.items()))
    # One count is set aside for words that training never saw, unless the discounts leave some.
    word_total = float(total if held < total - 1e-6 else total + 1)

    # At most 1 / COMMON_SHARE words.
    found = words.filter(F.col("n") >= COMMON_SHARE * total).toArrow()
    common, n_common = found["key"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(common)
    common, n_common = common[order], n_common[order]
    parts = max(LEAST_PARTS, -(-total // PART_TOKENS))
    blocks = saved(_count_pairs(docs, common, n_common, parts), "pairs")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                n, times = np.unique(np.minimum(_unpack(b["data"][4], np.int64, b["size"]), DISCOUNTED + 2), return_counts=True)
                yield _row(n=pa.array(n), times=pa.array(times))

    seen = {r["n"]: r["times"] for r in blocks.mapInArrow(counts, "n long, times long").groupBy("n").agg(F.sum("times").alias("times")).collect()}
    chances = Chances(ones, discounts(seen), word_total)

    def begun(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the pairs that begin with each common word."""
        for pairs in Pairs.runs(batches, common):
            keys, (_, kept, lower) = chances.sums(pairs)
            there = _find(common, keys)[1]
            yield _row(key=pa.array(keys[there].view(np.int64)), kept=pa.array(kept[there]), lower=pa.array(lower[there]))

    sums = blocks.mapInArrow(begun, "key long, kept double, lower double").groupBy("key").agg(F.sum("kept").alias("kept"), F.sum("lower").alias("lower")).toArrow()
    order = np.argsort(sums["key"].to_numpy().view(np.uint64))
    known = Words.of(common, n_common, chances.p(n_common), *(sums[c].to_numpy()[order] for c in ("kept", "lower")))
    least = FREQUENT_SHARE * total

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries of the frequent pairs that begin with a common word."""
        for pairs in Pairs.runs(batches, common):
            at = (pairs.n >= least) & _find(common, pairs.before)[1]
            pairs = Pairs(pairs.before[at], pairs.word[at], pairs.n[at], pairs.n_word[at])
            yield _row(key=pa.array(pair_keys(pairs.before, pairs.word)), logp=pa.array(chances.gains(pairs, known)))

    frequent = blocks.mapInArrow(often, "key long, logp double").toArrow().sort_by("key")
    return Model(
        blocks, parts, chances, total, distinct, float(np.log10(1 - held / word_total)), known,
        (frequent["key"].to_numpy(), frequent["logp"].to_numpy()),
    )


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every document.

    ``score`` is the log10 probability of the text by the model, ``base_score`` that by word
    counts with one added to each.  A null or empty text is one end.  Rows that share a doc_id,
    or have none, count as one document: their sums add up.  Other columns are ignored.
    """
    with _dropping_shuffles(docs.sparkSession):
        found = [saved(_score_parts(docs, model, k), "scores") for k in range(PASSES)]
    return reduce(DataFrame.union, found).groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in _SUMS))


def _score_parts(docs: DataFrame, model: Model, turn: int) -> DataFrame:
    """The sums of ``score_texts`` over the pairs of every part whose number leaves ``turn`` when divided by PASSES."""
    common, frequent, chances, unseen, parts = model.common, model.frequent, model.chances, model.unseen, model.parts
    by_count = float(np.log10(model.n_tokens + model.n_distinct + 1))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def entries(before: np.ndarray, pairs: np.ndarray, known: list[Words], gains: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """For each pair: one token, whether its first word is known, the word's base score, and the entries of both."""
        n, score = np.zeros(len(before), dtype=np.int64), np.full(len(before), unseen)
        for words in known:
            at, there = _find(words.key, before)
            n[there], score[there] = words.n[at[there]], (np.log10(words.p) + words.backoff)[at[there]]
        return [np.ones(len(n)), n > 0, np.log10(n + 1) - by_count, score + _values(gains[1], *_find(gains[0], pairs))]

    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text, what the task knows itself; blocks of all its other pairs."""
        portion = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in portions(batch, 16 << 20):
                portion += 1
                words, bounds = tokens(rows["text"])
                before = words_before(words, bounds)
                pairs = pair_keys(before, words)
                text = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(bounds))
                part = _parts(before, pairs, common.key, parts)
                mine = part % np.uint64(PASSES) == turn
                before, words, pairs, text, part = (x[mine] for x in (before, words, pairs, text, part))
                own = _find(common.key, before)[1] & _find(frequent[0], pairs)[1]
                sums = [_pack(_sums(text[own], x, len(rows))) for x in entries(before[own], pairs[own], [common], frequent)]
                # Any part of this pass will do, as these sums only pass through.
                yield block(portion, portion % (parts // PASSES) * PASSES + turn, len(rows), sums, rows["doc_id"])
                before, words, text, part = (x[~own] for x in (before, words, text, part))
                for k, at in _deal(part, before):
                    ids, place = np.unique(text[at], return_inverse=True)
                    data = [*_pack_words(before[at], common.key), *_pack_words(words[at], common.key), _pack(place.astype(np.int32))]
                    yield block(portion, k, len(at), data, rows["doc_id"].take(pa.array(ids)))

    def block(portion: int, part: int, size: int, data: list[bytes], ids: pa.Array) -> pa.RecordBatch:
        return _row(
            part=pa.array([part], pa.int32()), size=pa.array([size], pa.int32()), data=pa.array([data], pa.list_(pa.binary())),
            portion=pa.array([portion]), doc_id=_list(ids),
        )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the texts of each block over its pairs."""
        counted, asked = [], []
        for batch in batches:
            ids = batch["doc_id"]
            for k, b in enumerate(batch.drop_columns(["doc_id"]).to_pylist()):
                asked.append((b, ids[k].values)) if ids[k].is_valid else counted.append(b)
        pairs = Pairs.of(counted, common.key)
        known = [common, chances.rare_words(pairs, common)]
        keys, gains = pair_keys(pairs.before, pairs.word), chances.gains(pairs, *known)
        order = np.argsort(keys)
        gains = keys[order], gains[order]
        for b, ids in asked:
            if len(b["data"]) == len(_SUMS):
                sums = [_unpack(x, np.float64, b["size"]) for x in b["data"]]
            else:
                before, words = (_unpack_words(*b["data"][k : k + 2], common.key, b["size"]) for k in (0, 2))
                place = _unpack(b["data"][4], np.int32, b["size"])
                sums = [_sums(place, x, len(ids)) for x in entries(before, pair_keys(before, words), known, gains)]
            columns = [pa.array(x.astype(kind)) for x, kind in zip(sums, _SUMS.values())]
            yield _row(portion=pa.array([b["portion"]]), doc_id=_list(ids), **{c: _list(x) for c, x in zip(_SUMS, columns)})

    def add_up(found: pa.Table) -> pa.Table:
        """Sums of the texts that were read together."""
        flat = pa.table({c: pc.list_flatten(found[c]) for c in ("doc_id", *_SUMS)})
        sums = flat.group_by("doc_id").aggregate([(c, "sum") for c in _SUMS])
        return pa.table({"doc_id": sums["doc_id"], **{c: sums[f"{c}_sum"] for c in _SUMS}})

    kinds = {"doc_id": id_type, "n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    asked = docs.select("doc_id", "text").mapInArrow(lookups, f"{_BLOCK}, portion long, doc_id array<{id_type}>")
    counted = model.blocks.filter(F.col("part") % PASSES == turn)
    together = asked.unionByName(counted, allowMissingColumns=True).repartitionById(parts, F.col("part"))
    found = together.mapInArrow(look_up, "portion long, " + ", ".join(f"{c} array<{kind}>" for c, kind in kinds.items()))
    return found.groupBy("portion").applyInArrow(add_up, ", ".join(f"{c} {kind}" for c, kind in kinds.items()))
