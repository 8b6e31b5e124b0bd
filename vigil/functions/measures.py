"""Column expressions for the additive check measures.

Every count and rate in the library derives from four additive measures of a
group of checks:

* ``n``  - all checks;
* ``nt`` - checks with an outcome (non-null ``violation_type``);
* ``c``  - compliant checks (outcome exactly ``'Compliant'``);
* ``ce`` - compliant checks with a recognised employee.

Violations follow from them: ``n - c`` counts every non-compliant check,
null outcomes included, and ``nt - c`` only those with a named outcome.
Because the measures are additive they can be partially aggregated before a
shuffle, rolled up from a finer grain and kept current by a stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.schema import COMPLIANCE, COMPLIANT, MODES, VIOLATION


def is_compliant(col: str = "violation_type") -> Column:
    """True only for an outcome of exactly ``'Compliant'``; null gives False."""
    return F.col(col).eqNullSafe(F.lit(COMPLIANT))


MEASURES = ("n", "nt", "c", "ce")


def is_cube(df: DataFrame) -> bool:
    """Whether ``df`` is a measure cube (see :mod:`vigil.operators.cube`)
    rather than check rows: it carries the measures and no time stamp."""
    return set(MEASURES) <= set(df.columns) and "check_ts" not in df.columns


def measure_aggs(*names: str, cube: bool = False) -> list[Column]:
    """Aggregate expressions for the named measures (default: all four).

    Over check rows the measures are counted; over a measure cube
    (``cube=True``) the cube's measures are summed, which gives the same
    numbers because every measure is additive.
    """
    if cube:
        return [F.sum(name).alias(name) for name in (names or MEASURES)]
    exprs = {
        "n": F.count(F.lit(1)).alias("n"),
        "nt": F.count("violation_type").alias("nt"),
        "c": F.count_if(is_compliant()).alias("c"),
        "ce": F.count_if(is_compliant() & F.col("employee_name").isNotNull()).alias("ce"),
    }
    return [exprs[name] for name in (names or MEASURES)]


def measures_of(df: DataFrame, *names: str) -> list[Column]:
    """:func:`measure_aggs` suited to ``df``, check rows or a measure cube."""
    return measure_aggs(*names, cube=is_cube(df))


def row_count(df: DataFrame) -> Column:
    """Number of checks behind the rows of ``df`` (rows, or the cube's ``n``)."""
    return F.sum("n") if is_cube(df) else F.count(F.lit(1))


def pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in that order, null when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole) * F.lit(100.0)


def pct_or_zero(part: Column, whole: Column) -> Column:
    """Like :func:`pct`, but 0 when ``whole`` is 0 (an empty selection)."""
    return F.coalesce(pct(part, whole), F.lit(0.0))


def percent_text(rate: Column) -> Column:
    """A rate as display text with two decimals and a percent sign (``'36.00%'``)."""
    return F.format_string("%.2f%%", rate)


def per_mode(
    df: DataFrame,
    keys: Sequence[str],
    violation: Mapping[str, Column],
    compliance: Mapping[str, Column],
    modes: Sequence[str] = MODES,
) -> DataFrame:
    """Turn one row per group into one row per (mode, group).

    ``violation`` and ``compliance`` map output columns to expressions over
    the group's measures; both must name the same columns with the same
    types.  The split runs after aggregation, on the small grouped result, as
    a generator in the same stage, so both modes share one scan and one
    shuffle.
    """
    if list(violation) != list(compliance):
        raise ValueError("both modes must produce the same columns")
    structs = {
        VIOLATION: F.struct(F.lit(VIOLATION).alias("mode"), *[c.alias(k) for k, c in violation.items()]),
        COMPLIANCE: F.struct(F.lit(COMPLIANCE).alias("mode"), *[c.alias(k) for k, c in compliance.items()]),
    }
    chosen = [structs[m] for m in modes]
    return df.select(*keys, F.inline(F.array(*chosen))).select("mode", *keys, *violation)


def relevant(mode: str) -> Column:
    """Predicate of the rows relevant to ``mode``."""
    if mode == VIOLATION:
        return ~is_compliant()
    if mode == COMPLIANCE:
        return is_compliant()
    raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")


def outcome_mode() -> Column:
    """The mode a single row is relevant to."""
    return F.when(is_compliant(), F.lit(COMPLIANCE)).otherwise(F.lit(VIOLATION))


def rate_columns(n: Column, c: Column) -> tuple[dict[str, Column], dict[str, Column]]:
    """(violation, compliance) column maps of total, relevant and rate."""
    viol = {"total_checks": n, "relevant_checks": n - c, "rate": pct(n - c, n)}
    comp = {"total_checks": n, "relevant_checks": c, "rate": pct(c, n)}
    return viol, comp
