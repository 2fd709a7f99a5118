import os
from collections import Counter
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from hoopmart.llm.texts import Packed
from hoopmart.runtime import materialize_as_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose, split_words

CLEAN = range(120)
JUNK = range(120, 180)
COPY = 200
QUOTING = 201


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = Random(0)
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {
        doc_id: (prose if doc_id in CLEAN else junk)(rng, 200)
        for doc_id in [*CLEAN, *JUNK]
    }
    texts |= {
        COPY: texts[0],
        QUOTING: prose(rng, 300) + " ".join(split_words(texts[1])[:60]),
        202: None,
    }
    docs_df = documents(
        spark,
        [
            (doc_id, text, ("a", "b", None)[doc_id % 3])
            for doc_id, text in texts.items()
        ],
    )
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{path}/documents.parquet"
    )
    labels_df = spark.range(180).selectExpr(
        "id AS doc_id", f"int(id < {len(CLEAN)}) AS quality"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def tables(spark, folder) -> list:
    """Return the input documents followed by the materialized output of each stage."""
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in STAGES:
        results.append(materialize_as_table(stage(spark, results[-1], folder)))
    return results


def test_each_stage_transforms_previous_stage_output(tables):
    assert all(df.dtypes == tables[0].dtypes for df in tables[:-1])
    _, filtered, deduplicated, trimmed, mixed, packed = (df.collect() for df in tables)

    assert sorted(row.doc_id for row in filtered) == [*CLEAN, COPY, QUOTING]
    assert sorted(row.doc_id for row in deduplicated) == [*CLEAN, QUOTING]
    (changed,) = set(trimmed) - set(deduplicated)
    assert (changed.doc_id, len(split_words(changed.text)), changed.n_chars) == (
        QUOTING,
        300,
        len(changed.text),
    )
    assert set(mixed) <= set(trimmed)
    assert sum(row.source == "a" for row in mixed) / len(mixed) == pytest.approx(
        5 / 8, abs=0.02
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_output_is_unchanged_after_worker_crashes(
    spark, folder, tables, tmp_path, monkeypatch
):
    original_from_binary = Packed.from_binary.__func__

    def crash_on_first_attempt(cls, *args):
        if (task := TaskContext.get()) and (
            task.partitionId(),
            task.attemptNumber(),
        ) == (0, 0):
            (tmp_path / str(task.stageId())).touch()
            os._exit(1)
        return original_from_binary(cls, *args)

    monkeypatch.setattr(Packed, "from_binary", classmethod(crash_on_first_attempt))
    assert Counter(row[:5] for row in run(spark, folder).collect()) == Counter(
        row[:5] for row in tables[-1].collect()
    )
    assert len(list(tmp_path.iterdir())) >= 4


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, None, None),
        (None, prose(Random(1), 200), None),
    ]
    assert stage(spark, documents(spark, rows), folder).collect()
    assert stage(spark, documents(spark, []), folder).collect() == []
