"""How likely a check finds a violation, by where it happens."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.measures import is_compliant

UNIT = ("factory", "department")
PLACE = (*UNIT, "camera")

#: A check counts half as much as one that is so many days younger, since rates change over the years.
HALF_LIFE_DAYS = 365
#: Checks at the rate of the wider area that each place starts with.
PRIOR_CHECKS = 20


def _same(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> list[Column]:
    return [left[k].eqNullSafe(right[f"{k}_"]) for k in keys]


def violation_risk(df: DataFrame, since: dt.date) -> DataFrame:
    """``{check_id, is_violation, risk}`` for every check from ``since`` on; ``df`` needs ``check_ts``.

    The risk is the share of violations among the earlier checks of the same camera and unit,
    recent ones counting more.  Places with few checks lean on their unit, and units on the
    whole log; a camera or unit that was never seen has the risk of its unit or of the whole
    log.  A null label is a label like any other.  Without earlier checks every risk is 0.5.
    """
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(since), F.to_date("check_ts")) / HALF_LIFE_DAYS)
    start = F.lit(since).cast("timestamp_ntz")
    places = df.where(F.col("check_ts") < start).groupBy(*PLACE).agg(
        F.sum(weight).alias("n"), F.sum(F.when(~is_compliant(), weight).otherwise(0.0)).alias("v")
    )
    n, v = places.agg(F.coalesce(F.sum("n"), F.lit(0.0)), F.coalesce(F.sum("v"), F.lit(0.0))).first()
    overall = F.lit((v + 0.5) / (n + 1))

    leaning = lambda n, v, wider: (v + PRIOR_CHECKS * wider) / (n + PRIOR_CHECKS)
    units = places.groupBy(*[F.col(k).alias(f"{k}_") for k in UNIT]).agg(leaning(F.sum("n"), F.sum("v"), overall).alias("unit_risk"))
    places = places.join(units, _same(places, units, UNIT)).select(
        *[F.col(k).alias(f"{k}_") for k in PLACE], leaning(F.col("n"), F.col("v"), F.col("unit_risk")).alias("place_risk")
    )
    scored = df.where(F.col("check_ts") >= start).select("check_id", *PLACE, (~is_compliant()).alias("is_violation"))
    scored = scored.join(places, _same(scored, places, PLACE), "left").select("check_id", *UNIT, "is_violation", "place_risk")
    return scored.join(units, _same(scored, units, UNIT), "left").select(
        "check_id", "is_violation", F.coalesce("place_risk", "unit_risk", overall).alias("risk")
    )
