"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns one row per document, page, query
or leaked item, with digests in place of long lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import katz
from vigil.llm.bpe import decode_ids, encode_texts
from vigil.llm.common import spans_text, table
from vigil.llm.leaks import find_leaks
from vigil.llm.licenses import scan_licenses
from vigil.llm.neardup import near_duplicates
from vigil.llm.nearest import nearest
from vigil.llm.secrets import BASE_KINDS, scan_secrets
from vigil.llm.toxicity import fit, score_texts
from vigil.llm.urls import judge_urls
from vigil.llm.vectorgroups import group_vectors

#: Tokenizer file in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"

#: Hosts and paths that crawls keep or leave out.
URL_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _part(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` equal parts of all documents one belongs to, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts, F.lit(-1))


def tokenizer_text() -> str:
    """The tokenizer's JSON; read where the job starts, so executors need no such file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier fitted on four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _part(F.col("doc_id"), 5) == 0
    model = fit(docs.filter(~held_out), table(spark, data_dir, "labels"))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = scan_licenses(table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    covered = F.array_max(F.concat(F.array(F.lit(0.0)), F.col("templates.covered")))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "templates.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(covered, F.lit(1.0))).alias("score"),
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the token ids of every document, and of the text they decode to."""
    text = tokenizer_text()
    decoded = decode_ids(encode_texts(table(spark, data_dir, "documents"), text), text)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document by a language model trained on six sevenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _part(F.col("doc_id"), 7) == 2
    model = katz.fit(docs.filter(~held_out))
    return katz.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), width=4)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is at least 0.98."""
    return group_vectors(table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    found = scan_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secret_spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[_count("secret_spans", k) for k in BASE_KINDS],
        _digest(spans_text(base)).alias("base_sha256"), spans_text(F.col("secret_spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    pages = judge_urls(table(spark, data_dir, "pages"), spark.sql(URL_RULES))
    return pages.select("page_id", "host", "path", "rule", "verdict")
