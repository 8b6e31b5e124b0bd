"""Misspelt employee labels against comparing all pairs, on made-up names."""

from __future__ import annotations

import random

from vigil.operators.labels import edits, misspelt_labels


def plain_edits(a: str, b: str) -> int:
    """The whole table of distances, with swaps of neighbours."""
    d = [[i + j if not i * j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[-1][-1]


def test_edits_equal_the_whole_table():
    r = random.Random(3)
    for _ in range(4000):
        a, b = ("".join(r.choices("abc", k=r.randint(0, 7))) for _ in "ab")
        assert edits(a, b) == min(3, plain_edits(a, b)), (a, b)


def typo(r: random.Random, name: str) -> str:
    at, letter = r.randrange(len(name) - 1), r.choice("aeéx")
    return r.choice([name[:at] + name[at + 1 :], name[:at] + letter + name[at:], name[:at] + letter + name[at + 1 :], name[:at] + name[at + 1] + name[at] + name[at + 2 :]])


def test_every_pair_is_found(spark):
    r = random.Random(9)
    names = ["".join(r.choices("abdeéilmnor", k=r.randint(3, 8))) + r.choice([" ", ""]) + "".join(r.choices("aeklmnst", k=r.randint(1, 7))) for _ in range(60)]
    names += [typo(r, n) for n in names] + [typo(r, typo(r, n)) for n in names] + ["long label " * 30 + x for x in ("north", "nroth", "south")]
    rows = [(n,) for n in names for _ in range(r.randint(1, 3))] + [(None,), ("  ",), ("Ada  Lovel",), (" ada lovel ",), ("ADA LOVLE",)]
    counts: dict[str, int] = {}
    for (name,) in rows:
        plain = " ".join(p for p in (name or "").lower().split(" ") if p)
        if plain:
            counts[plain] = counts.get(plain, 0) + 1
    expected = set()
    for a in counts:
        for b in counts:
            if a < b and (n := plain_edits(a, b) if abs(len(a) - len(b)) < 3 else 3) <= 2 and min(len(a), len(b)) >= {1: 5, 2: 10}[n]:
                first, second = sorted((a, b), key=lambda x: (-counts[x], x))
                expected.add((first, second, n, counts[first], counts[second]))
    found = [tuple(r) for r in misspelt_labels(spark.createDataFrame(rows, "employee_name string")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 50
