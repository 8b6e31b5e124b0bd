"""The corpus queries against plain Python over the smallest and the odd tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from datafolder import data_root
from vigil.llm import queries

FOLDERS = ["sf0.001", "odd"]


def texts(folder: str, name: str = "documents", key: str = "doc_id") -> dict:
    rows = pq.read_table(os.path.join(data_root(), folder, f"{name}.parquet"), columns=[key, "text"]).to_pylist()
    return {r[key]: r["text"] or "" for r in rows}


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def result(query, spark, folder: str) -> dict:
    return {r["doc_id"]: r for r in query(spark, os.path.join(data_root(), folder)).collect()}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("folder", FOLDERS)
def test_license_notices(spark, folder):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    docs, found = texts(folder), result(queries.license_notices, spark, folder)
    assert set(found) == set(docs)
    for i, text in docs.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        r = found[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == (min(places)[0] if places else None, max(places)[0] if places else None)
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * 2, 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_secret_scan(spark, folder):
    kinds = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    docs, found = texts(folder), result(queries.secret_scan, spark, folder)
    assert set(found) == set(docs)
    for i, text in docs.items():
        spans = [(*m.span(), rank, kind) for rank, (kind, (p, group, least)) in enumerate(kinds.items()) for m in re.finditer(p, text, re.ASCII) if len(m[group]) >= least]
        spans.sort(key=lambda s: (s[0], s[2]))
        assert [found[i][f"n_{k}"] for k in kinds] == [sum(s[3] == k for s in spans) for k in kinds]
        assert found[i]["base_sha256"] == digest(",".join(f"{k}:{a}:{b}" for a, b, _, k in spans))


def factors(counts: Counter) -> list[float]:
    """Good-Turing discounts of the counts 1 to 5, or half a count off where they make no sense."""
    n = Counter(counts.values())
    top = 6 * n[6] / n[1] if n[1] else 1.0
    out = []
    for r in range(1, 6):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top < 1 else 0.0
        out.append(d if 0 < d < 1 else (r - 0.5) / r)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_language_model_scores(spark, folder):
    docs = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), None] for i, text in texts(folder).items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in docs}
    training = [words for i, words in docs.items() if not held_out[i]]
    ones = Counter(w for words in training for w in words)
    twos = Counter(pair for words in training for pair in zip([None, *words], words))
    less = lambda count, by: count * by[count - 1] if count <= 5 else float(count)
    by_one, by_two = factors(ones), factors(twos)
    total = sum(ones.values())
    kept = sum(less(c, by_one) for c in ones.values())
    whole = total if kept < total - 1e-6 else total + 1
    chance = {w: less(c, by_one) / whole for w, c in ones.items()}
    after: dict = {}
    for (a, b), c in twos.items():
        after.setdefault(a, []).append((c, less(c, by_two), chance[b]))

    def score(a, b) -> float:
        plain = chance.get(b, 1 - kept / whole)
        if a not in after:
            return math.log10(plain)
        n, held, lower_order = (sum(x) for x in zip(*after[a]))
        all_ = n if held < n - 1e-6 else n + 1
        if (a, b) in twos:
            return math.log10(less(twos[a, b], by_two) / all_)
        return math.log10((1 - held / all_) / (1 - lower_order) * plain)

    found = result(queries.language_model_scores, spark, folder)
    assert set(found) == set(docs)
    for i, words in docs.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[i], len(words), sum(w in ones for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((ones[w] + 1) / (total + len(ones) + 1)) for w in words))
        assert r["score"] == pytest.approx(sum(map(score, [None, *words], words)), rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_benchmark_leaks(spark, folder):
    def shingles(text: str) -> set:
        words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)) if w]
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    items = {i: shingles(text) for i, text in texts(folder, "benchmark", "item_id").items()}
    assert all(items.values()) or folder == "odd"
    expected = {}
    for doc, text in texts(folder).items():
        held = shingles(text)
        expected |= {(doc, i): len(s & held) for i, s in items.items() if s and len(s & held) >= 0.8 * len(s)}
    found = queries.benchmark_leaks(spark, os.path.join(data_root(), folder)).collect()
    assert {(r["doc_id"], r["item_id"]): r["n_found"] for r in found} == expected


def test_toxicity_on_held_out_documents(spark):
    found = result(queries.toxicity, spark, "sf0.01")
    labels = pq.read_table(os.path.join(data_root(), "sf0.01", "labels.parquet")).to_pylist()
    assert set(found) == set(texts("sf0.01"))
    for i, r in found.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
    judged = [(found[r["doc_id"]]["score"], r["toxic"]) for r in labels if r["doc_id"] in found and found[r["doc_id"]]["held_out"]]
    toxic, clean = ([s for s, t in judged if t == k] for k in (1, 0))
    above = sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / (len(toxic) * len(clean))
    assert above > 0.7 and sum(s >= 0.5 for s in clean) <= 0.05 * len(clean)
