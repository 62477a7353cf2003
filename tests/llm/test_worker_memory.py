from __future__ import annotations

import gc
import os
import re
from collections import Counter
from uuid import uuid4

from casewatch.llm import tables
from casewatch.llm.encoding import JsonEncoder, load_encoder, get_tokenizer_path
from casewatch.llm.tasks import map_each_batch
from corpus_pipeline import STAGES
from tests.builders import rows
from tests.llm.corpus import make_documents_df, generate_words, text

TOKENIZER = "byte_bpe_50k.json"
N_TASKS = 32


def max_chained_python_operators(node, parent_count=0):
    """Return the maximum number of Python operators chained without a shuffle in a plan."""
    name, children = node.nodeName(), node.children()
    count = (
        0
        if "Exchange" in name
        else parent_count + bool(re.search("Arrow|Python|Pandas", name))
    )
    return max(
        [
            count,
            *(
                max_chained_python_operators(children.apply(n), count)
                for n in range(children.size())
            ),
        ]
    )


def probe_workers(spark, probe, result_type):
    """Run `probe` in N_TASKS tasks and return each task's worker PID and result."""
    tasks_df = spark.range(N_TASKS, numPartitions=N_TASKS)
    return rows(
        map_each_batch(
            tasks_df,
            lambda _: [[os.getpid()], [probe()]],
            f"pid int, answer {result_type}",
        )
    )


def test_pipeline_tasks_use_single_python_worker(spark, configure, monkeypatch):
    original_write, worker_counts = tables._write, []

    def spy_write(df, path):
        worker_counts.append(
            max_chained_python_operators(df._jdf.queryExecution().executedPlan())
        )
        return original_write(df, path)

    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(tables, "_write", spy_write)
    df = make_documents_df(
        spark, {n: text(generate_words(n, 30), generate_words(0, 60)) for n in (1, 2)}
    )
    for name, stage in STAGES:
        worker_counts.clear()
        df = tables.saved(stage(spark, df, ""))
        assert max(worker_counts) == 1, name


def test_worker_caches_encoder_only_while_tasks_use_it(spark):
    path = get_tokenizer_path(TOKENIZER)

    def get_encoder_id():
        return vars(load_encoder(path)).setdefault("mark", uuid4().hex)

    def has_encoder():
        return any(type(obj) is JsonEncoder for obj in gc.get_objects())

    worker_encoders = set(probe_workers(spark, get_encoder_id, "string"))
    assert len(worker_encoders) == len({pid for pid, _ in worker_encoders}) < N_TASKS
    hits_by_pid = Counter(
        pid
        for pid, is_cached in probe_workers(spark, has_encoder, "boolean")
        if is_cached
    )
    assert set(hits_by_pid.values()) == {1}
