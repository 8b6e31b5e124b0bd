"""Jobs over the saved dashboard views (``saved_filters``).

All views are evaluated together in one pass over the check log; see
:mod:`vigil.operators.views`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import views
from vigil.sources.checklog import read_check_log, read_table


def kpi_by_saved_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline rate and counts of every saved view."""
    return views.kpi_by_view(read_check_log(spark, data_dir), read_table(spark, data_dir, "saved_filters"))


def forecast_by_saved_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month forecast of every saved view."""
    return views.forecast_by_view(read_check_log(spark, data_dir), read_table(spark, data_dir, "saved_filters"))
