"""Byte-pair encoding of whole corpora, and back.

A tokenizer file gives the vocabulary and the ranked merges.  Texts are normalised and
cut into words; the words that a task has not met before are merged together:  their
symbols lie in one flat array, each round looks all neighbouring pairs up in the sorted
table of merges by binary search, and every word joins its pair of the lowest rank.
Known words are looked up.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from vigil.llm.common import with_field

#: Characters of text whose words are encoded together.
PIECE_CHARS = 1 << 19
#: Distinct words a task remembers before it starts afresh.
KNOWN_WORDS = 400_000

_NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Tokenizer:
    """A BPE tokenizer with word ends, read from the JSON of a ``tokenizers`` file.

    It stands for files that normalise to composed lower-case letters with single spaces,
    cut words by a pattern, and have no decoder, so that decoded tokens are parted by spaces.
    """

    def __init__(self, file_text: str) -> None:
        config = json.loads(file_text)
        model, end = config["model"], config["model"]["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        names = {**{i: t for t, i in vocab.items()}, **{i: t for t, i in self.special.items()}}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        split = next(p for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = split["pattern"]["Regex"]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.final = np.array([vocab[c + end] for c in letters], dtype=np.int64)
        self.width = len(self.names)
        pairs = np.array([(vocab[a] * self.width + vocab[b], vocab[a + b]) for a, b in model["merges"]], dtype=np.int64)
        order = np.argsort(pairs[:, 0], kind="stable")
        self.keys, self.merged, self.ranks = pairs[order, 0], pairs[order, 1], order.astype(np.int64)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the n + 1 bounds between them.  No word is empty."""
        data = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(b) for b in data], dtype=np.int64)
        ids = self.inner[np.frombuffer(b"".join(data), dtype=np.uint8)]
        last = np.cumsum(sizes) - 1
        ids[last] = self.final[np.frombuffer(b"".join(b[-1:] for b in data), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_ids, done_words = [], []
        while len(ids):
            key = ids[:-1] * self.width + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[at] == key) & (word[:-1] == word[1:]), self.ranks[at], _NEVER)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(np.append(rank, _NEVER), starts)
            best = np.repeat(best, np.diff(np.append(starts, len(ids))))
            finished = best == _NEVER
            done_ids.append(ids[finished])
            done_words.append(word[finished])
            joins = np.flatnonzero((rank == best[:-1]) & ~finished[:-1])
            # In a run of equal symbols every second pair joins, from the left.
            run = np.flatnonzero(np.append(True, np.diff(joins) != 1)) if len(joins) else joins
            place = np.arange(len(joins)) - np.repeat(run, np.diff(np.append(run, len(joins))))
            joins = joins[place % 2 == 0]
            ids[joins] = self.merged[at[joins]]
            finished[joins + 1] = True  # the right symbol has gone into the left one
            ids, word = ids[~finished], word[~finished]
        all_ids, all_words = np.concatenate(done_ids), np.concatenate(done_words)
        order = np.argsort(all_words, kind="stable")
        return all_ids[order], np.searchsorted(all_words[order], np.arange(len(words) + 1))


class Encoder:
    """Encodes texts and remembers the words it has met."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.words = regex.compile(tokenizer.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, tokenizer.special)) + ")") if tokenizer.special else None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {t: i for i, t in enumerate(self.tokenizer.special)}
        self.ids = np.array(list(self.tokenizer.special.values()), dtype=np.int64)
        self.bounds = np.arange(len(self.known) + 1)

    def split(self, text: str) -> list[str]:
        """Words of the text; special tokens stand for themselves."""
        if self.special is None or "<" not in text:
            return self._plain(text)
        parts = self.special.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._plain(part))]

    def _plain(self, text: str) -> list[str]:
        # A final sigma is lowered like any other, letter by letter.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.words.findall(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.split(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        new = list({w: None for words in split for w in words if w not in self.known})
        if new:
            ids, bounds = self.tokenizer.merge(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.bounds = np.concatenate([self.bounds, bounds[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        out = []
        for words in split:
            at = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
            sizes = self.bounds[at + 1] - self.bounds[at]
            first = np.cumsum(sizes) - sizes
            out.append(self.ids[np.repeat(self.bounds[at] - first, sizes) + np.arange(sizes.sum())].astype(np.int32))
        return out


def pieces(text: str) -> Iterator[str]:
    """The text in parts of about PIECE_CHARS; it is cut only before spaces, where no word is split."""
    at = 0
    while len(text) - at > PIECE_CHARS:
        cut = text.find(" ", at + PIECE_CHARS)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def _grouped(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """(row, part of its text) in groups of about PIECE_CHARS."""
    group, size = [], 0
    for row, text in enumerate(texts):
        for part in pieces(text or ""):
            group.append((row, part))
            size += len(part)
            if size >= PIECE_CHARS:
                yield group
                group, size = [], 0
    yield group


def encode_texts(docs: DataFrame, file_text: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the text, for every row of ``docs``.

    ``file_text`` is the content of the tokenizer's JSON file.  Special tokens written in a
    text become their ids.  A null text counts as empty and has no ids.  Each row is encoded
    on its own, repeated ones too; other columns are ignored.
    """
    tokenizer = Tokenizer(file_text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            parts: list[list[np.ndarray]] = [[] for _ in range(len(batch))]
            for group in _grouped(batch["text"].to_pylist()):
                for (row, _), ids in zip(group, encoder.encode([t for _, t in group])):
                    parts[row].append(ids)
            bounds = np.cumsum([0, *(sum(map(len, p)) for p in parts)]).astype(np.int32)
            flat = np.concatenate([ids for p in parts for ids in p] or [np.zeros(0, dtype=np.int32)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, file_text: str) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of ``ids`` parted by spaces; null ids give an empty text."""
    names = Tokenizer(file_text).names
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["ids"]
            texts = (" ".join(map(names.__getitem__, ids.values.to_numpy(zero_copy_only=False).tolist())) if ids.is_valid else "" for ids in column)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, with_field(encoded, "decoded", StringType()))
