"""Find leaked credentials with a trigram index over the corpus.

Every rule is a regular expression.  From its syntax follows which three-letter
strings a match must contain, as alternatives of sets.  The index lists, for each
such trigram, the documents that contain it.  Intersecting the lists of a set
gives the few documents on which the expression has to run at all.  A rule without
a mandatory trigram, such as a run of hex digits, runs on every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import find_spans, fold_case, mask_spans, saved, small


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: A line break as such or as an escape, with the blanks around it.
_BREAK = r"(?:\s|\\[nr])"
#: A private key from its first line to its last, whatever quotes or indents its lines.  If the last
#: line is missing, the key ends with its headers and lines of base64.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BREAK}++[A-Za-z-]++:[^\r\n\\]*+)*+(?:{_BREAK}*+[A-Za-z0-9+/]{{16,}}+=*+)*+(?:(?<=[A-Za-z0-9+/]{{16}}){_BREAK}++[A-Za-z0-9+/]++=*+(?![^\r\n\\]))?+)"
)

#: The first three are the base kinds; their order decides ties of position.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("hub_token", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")

#: Beyond so many alternatives a part of an expression counts as any text.
MOST_ALTERNATIVES = 64


def mandatory_strings(pattern: str) -> list[list[str]]:
    """Alternatives, each with the literal strings that every match by it contains in lower case."""
    ways = [(done, last) for done, last in _ways(re._parser.parse(pattern))]
    return [[*done, last] for done, last in ways]


def _ways(items: Iterable) -> list[tuple[tuple[str, ...], str]]:
    """Ways to match ``items``: the strings that are closed, and the one that can still grow."""
    ways: list[tuple[tuple[str, ...], str]] = [((), "")]
    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            parts = [((), chr(value).lower())]
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            parts = [((), chr(c).lower()) for _, c in value]
        elif name == "SUBPATTERN":
            parts = _ways(value[3])
        elif name == "BRANCH":
            parts = [way for branch in value[1] for way in _ways(branch)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            parts = [((), ""), *_ways(value[2])]
        else:
            parts = []  # a class or a repetition: any text, which ends the string before it
        if not parts or len(ways) * len(parts) > MOST_ALTERNATIVES:
            ways = [((*done, last), "") for done, last in ways]
        else:
            ways = [
                ((*done, last + more[0], *more[1:]), end) if more else (done, last + end)
                for (done, last), (more, end) in product(ways, parts)
            ]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams; a text can match only if it contains all of one set.  Empty: no trigram is mandatory."""
    sets = {frozenset(s[i : i + 3] for s in way for i in range(len(s) - 2)) for way in mandatory_strings(pattern)}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(o < s for o in sets)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Postings (trigram, doc_id): the documents that contain each of ``trigrams`` in either case."""
    folded = docs.select("doc_id", fold_case(F.col("text")).alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select("doc_id", F.explode(held).alias("trigram")).select("trigram", "doc_id")


def candidate_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(doc_id, kinds): the rules with mandatory trigrams that each document can match."""
    asked = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    index = trigram_index(docs, sorted({t for q in asked.values() for s in q for t in s}) or ["\0\0\0"])
    lists = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    meets = lambda q: F.greatest(*[F.forall(F.array(*map(F.lit, sorted(s))), lambda t: F.array_contains("held", t)) for s in q], F.lit(False))
    kinds = F.array_compact(F.array(*[F.when(meets(q), F.lit(k)) for k, q in asked.items()])).cast("array<string>")
    return lists.select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def _rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    long_enough = lambda s: F.length(F.regexp_extract(s["match"], rule.pattern, rule.group)) >= rule.least
    return F.transform(
        F.filter(find_spans(text, rule.pattern), long_enough),
        lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(rule.kind).alias("kind"), F.lit(f"[{rule.kind}]").alias("mask")),
    )


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, into: str = "secret_spans") -> DataFrame:
    """``docs`` with the column ``into``: start, rank, end, kind and mask of each secret, by start, then rule.

    Positions count code points from 0, the end is exclusive.  A null or empty text
    has no spans.  Rows that share a doc_id are each searched on their own, as are rows
    whose doc_id is null.  All columns stay; one named ``into`` is replaced.
    """
    candidates = saved(candidate_rules(docs, rules), "secret-candidates")
    found = small(candidates.select(F.col("doc_id").alias("__doc"), F.col("kinds").alias("__kinds")))
    text = F.coalesce(F.col("text"), F.lit(""))
    nothing = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,mask:string>>")
    parts = []
    for rank, rule in enumerate(rules):
        listed = F.array_contains("__kinds", rule.kind) if trigram_query(rule.pattern) else text.rlike(rule.pattern)
        parts.append(F.when(listed, _rule_spans(text, rule, rank)).otherwise(nothing))
    return (
        docs.join(found, docs["doc_id"].eqNullSafe(found["__doc"]), "left")
        .withColumn(into, F.array_sort(F.concat(*parts)))
        .drop("__doc", "__kinds")
    )


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets.

    Columns and rows stay; ``n_chars``, where there is one, follows the new text.
    """
    spans = "__secret_spans"
    hit = F.size(spans) > 0
    out = scan_secrets(docs, rules, spans).withColumn("text", F.when(hit, mask_spans(F.col("text"), F.col(spans))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(hit, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
