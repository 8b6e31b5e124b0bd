"""A 25-row check log built by hand to hit nulls, zone edges and every
forecast branch.  Names and labels are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# check_id, date, employee, shift, factory, department, camera, outcome
EDGE_ROWS = [
    (1, "2023-11-01", "Ada", "Morning", "1", "1", "C1", "Compliant"),
    (2, "2023-11-01", "Ben", "Evening", "1", "1", "C1", "No Helmet"),
    (3, "2023-11-15", "Ada", "Morning", "1", "1", "C2", "No Vest"),
    (4, "2023-11-15", "Cy", "Morning", "1", "2", "C2", "No Helmet"),
    (5, "2023-11-30", "Ben", "Evening", "1", "1", "C1", "Compliant"),
    (6, "2023-11-30", "Cy", "Evening", "1", "2", "C2", "Compliant"),
    (7, "2023-11-30", "Dee", "Morning", "2", "1", "C3", "Compliant"),
    (8, "2023-11-30", "Eli", "Night", "3", "3", "C4", "No Gloves"),
    (9, "2023-12-01", "Ada", "Morning", "1", "1", "C1", "Compliant"),
    (10, "2023-12-01", None, "Morning", "1", "1", "C1", "Compliant"),
    (11, "2023-12-10", "Ben", None, "1", "1", "C2", "No Helmet"),
    (12, "2023-12-10", "Cy", "Evening", "1", "2", "C2", "No Goggles"),
    (13, "2023-12-10", "Dee", "Morning", "2", "1", "C3", "Compliant"),
    (14, "2023-12-31", "Dee", "Evening", "2", "1", "C3", "Compliant"),
    (15, "2023-12-31", "Flo", "Morning", "2", "2", "C3", "Compliant"),
    (16, "2023-12-31", "Eli", "Night", "3", "3", "C4", None),
    (17, "2024-02-01", "Ada", "Morning", "1", "1", "C1", "Compliant"),
    (18, "2024-02-01", "Ben", "Evening", "1", "1", None, "Compliant"),
    (19, "2024-02-14", "Ada", "Morning", "1", "1", "C1", "Compliant"),
    (20, "2024-02-14", "Cy", "Morning", "1", "2", "C2", "Compliant"),
    (21, "2024-02-14", "Dee", "Morning", "2", "1", "C3", "Other"),
    (22, "2024-02-29", "Dee", "Evening", "2", "1", "C3", "Compliant"),
    (23, "2024-02-29", "Flo", "Evening", "2", "2", "C3", "Compliant"),
    (24, "2024-02-29", "Eli", "Night", "3", "3", "C4", "No Vest"),
    (25, "2024-02-29", "Flo", "Morning", None, "4", "C3", "Compliant"),
]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("check_id", T.LongType()),
        T.StructField("check_ts", T.TimestampNTZType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("shift", T.StringType()),
        T.StructField("factory", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("camera", T.StringType()),
        T.StructField("violation_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def edge_log(spark, rows=EDGE_ROWS, hour: int = 8):
    """The edge rows as a landed check log (time of day ``hour``)."""
    data = []
    for cid, day, emp, shift, fac, dep, cam, vt in rows:
        ts = dt.datetime.fromisoformat(day).replace(hour=hour)
        data.append((cid, ts, emp, shift, fac, dep, cam, vt, "edge.csv", ts))
    return spark.createDataFrame(data, LOG_SCHEMA)
