"""The corpus operators on workers that cannot import this package."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

# Only the process that plans the job has the package on its path.
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()

def importable(_):
    import importlib.util
    yield importlib.util.find_spec("vigil") is not None

assert spark.sparkContext.parallelize([0], 1).mapPartitions(importable).collect() == [False]
from vigil.llm.conversations import repair_conversations
from vigil.llm.licenses import scan_licenses
from vigil.llm.neardup import near_duplicates
from vigil.llm.vectorgroups import group_vectors
docs = spark.createDataFrame([(1, "a b c d e f g all rights reserved"), (2, "a b c d e f g all rights reserved"), (3, "x")], "doc_id long, text string")
assert scan_licenses(docs).count() == 3
assert sorted(r["component_id"] for r in near_duplicates(docs).collect()) == [1, 1, 3]
turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes.")], "conv_id long, turn long, role string, text string")
assert repair_conversations(turns)[1].count() == 2
vectors = spark.createDataFrame([(1, 0, [1.0, 0.0]), (2, 0, [1.0, 0.01])], "vec_id long, label int, embedding array<double>")
assert [r["n_links"] for r in group_vectors(vectors).collect()] == [1, 1]
"""


def test_functions_travel_with_their_tasks(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, ROOT], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=400)
    assert run.returncode == 0, run.stderr[-3000:]
