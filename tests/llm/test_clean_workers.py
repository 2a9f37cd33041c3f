"""Jobs run on workers that have no copy of this package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import mrrlens

#: Imports the package by a path that only this process knows.
SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from mrrlens.llm import byte_bpe, importance_resampling, license_scan, packing
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "1")
         .config("spark.sql.warehouse.dir", "warehouse").getOrCreate())
docs = spark.createDataFrame([(1, "MIT license, the text"), (2, None)], "doc_id bigint, text string")
ranks = sys.argv[2] + "/byte_bpe_multi_50k.tiktoken"
assert [r.decoded for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).orderBy("doc_id").collect()] == [b"MIT license, the text", b""]
assert packing.pack(docs, sys.argv[2] + "/word_bpe_49k.json").count() == 2
assert license_scan.find_licenses(docs).where("n_names = 1").count() == 1
assert importance_resampling.resample(docs, docs).count() == 2
"""


def test_operators_without_an_installed_package():
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = os.path.dirname(os.path.dirname(mrrlens.__file__))
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, os.environ["TOKENIZER_DIR"]], cwd=folder, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
