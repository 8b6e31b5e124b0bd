"""Safety-compliance analytics on Spark.

The library turns a log of protective-equipment (PPE) checks into the
tables a safety team watches: violation and compliance counts and rates by
employee, shift, factory, department, camera and day; risk zones; targets;
month-over-month change; next-month forecasts; and continuously refreshed
daily measures.  Every operator is a ``DataFrame -> DataFrame``
transformation, so Catalyst plans the whole job and the work runs on the
executors.
"""

__version__ = "0.1.0"
