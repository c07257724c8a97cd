"""Operators with Python in their tasks run on workers that cannot import this package."""

import os
import subprocess
import sys

SCRIPT = """
import os, sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import functions as F
from tessera.llm import bpe, chat, repeats, spelling, toxicity
from tessera.session import local_session

spark = local_session(2, shuffle_partitions=2)
spark.sparkContext.setCheckpointDir(sys.argv[2])

@F.udf("boolean")
def importable(x):
    import importlib.util
    return importlib.util.find_spec("tessera") is not None

assert not spark.range(1).select(importable("id")).first()[0]
ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
df = spark.range(40).selectExpr("id as doc_id", "concat('some words ', id % 3) as text", "id % 2 as toxic", "id as conv_id", "0L as turn", "'user' as role")
assert bpe.encode_documents(df, ranks).filter("size(token_ids) > 0").count() == 40
assert toxicity.score_toxicity(df, df).filter("score >= 0").count() == 40
assert chat.conversation_digests(df, ranks).count() == 40
assert repeats.run_digests(df).count() == 40
words = df.selectExpr("concat('word', doc_id) as word", "doc_id + 1 as n")
assert spelling.group_variants(words).count() == 40
"""


def test_workers_need_no_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run(
        [sys.executable, "-c", SCRIPT, root, str(tmp_path / "shared")], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr[-2000:]
