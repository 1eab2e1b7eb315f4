"""Tests for corpus pipeline memory use: bounded Arrow batches and memory release after tasks."""

import gc
import inspect
import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F

import corpus_pipeline
from coldshelf.llm import frames
from coldshelf.session import session_settings
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import write_table

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def long_texts(tmp_path_factory):
    """Return a directory with 8 MB of synthetic documents, well under the per-batch row limit."""
    data_dir = tmp_path_factory.mktemp("long")
    texts = (generate_text(n, 1400) for n in range(800))
    rows = [(n, text, "en", None, len(text)) for n, text in enumerate(texts)]
    write_table(data_dir, "documents", DOCUMENT_SCHEMA, rows)
    return str(data_dir)


@pytest.fixture
def largest_batch(spark, monkeypatch):
    """Return an accumulator tracking the byte size of the largest batch passed to a Python UDF."""

    class MaxAccumulatorParam(AccumulatorParam):
        zero, addInPlace = staticmethod(int), staticmethod(max)

    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    arrow_udf = F.arrow_udf

    def record_batch_size(batch):
        max_batch_bytes.add(batch.nbytes)
        return batch

    def instrumented_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    def instrument_udf(func):
        def wrapper(texts):
            return func(record_batch_size(texts))

        wrapper.__annotations__ = inspect.get_annotations(func, eval_str=True)
        return wrapper

    monkeypatch.setattr(df_class, "mapInArrow", instrumented_map_in_arrow)
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda f: arrow_udf(instrument_udf(f), return_type),
    )
    return max_batch_bytes


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_limits_batch_size_for_long_texts(
    spark, long_texts, largest_batch, name
):
    docs_df = frames.read_table(spark, long_texts, "documents")
    original_limit = spark.conf.get(BATCH_SETTING)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, long_texts)
    assert set(result_df.toArrow()["doc_id"].to_pylist()) == set(range(800))
    assert 1_000_000 < largest_batch.value < 2_200_000
    assert spark.conf.get(BATCH_SETTING) == original_limit


def test_preserves_lower_session_batch_limit(spark):
    with session_settings(spark, {BATCH_SETTING: "64k"}), frames.limit_arrow_batch_size(
        spark
    ):
        assert spark.conf.get(BATCH_SETTING) == "65536"


def test_task_releases_freed_memory_to_os():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def fragment_heap(_):
        # Retain a few blocks so the allocator cannot shrink the heap automatically.
        retained_blocks = [b"x" * 20_000 + bytes([n % 256]) for n in range(5000)][::50]
        yield retained_blocks, get_rss_bytes()

    gc.collect()
    in_process_df = SimpleNamespace(mapInArrow=lambda task, _: list(task(iter([]))))
    [(_, rss_during_task)] = frames.map_batches(in_process_df, fragment_heap, "n long")
    assert rss_during_task - get_rss_bytes() > 50_000_000
