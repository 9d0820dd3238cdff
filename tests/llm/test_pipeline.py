"""Stages of the corpus pipeline on tables whose ids repeat or are missing."""

from __future__ import annotations

import corpus_pipeline as pipeline
from tests.llm.conftest import prose


def test_each_row_is_decided_on_its_own(spark, tmp_path):
    one, two, three = (prose(i) for i in range(3))
    rows = [(1, one), (1, one), (1, two), (2, two), (None, three), (None, three), (3, "123"), (3, three + " end")]
    path = str(tmp_path / "documents")
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    docs.repartition(3).write.parquet(path)
    docs = spark.read.parquet(path)

    def kept(stage):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        return sorted(((r["doc_id"] or 0, r["text"]) for r in found.collect()))

    assert kept(pipeline.drop_exact_copies) == sorted([(1, one), (2, two), (0, three), (3, "123"), (3, three + " end")])
    near = kept(pipeline.drop_near_copies)
    assert [r for r in near if r[1] in (one, two, "123")] == sorted([(1, one), (1, two), (3, "123")])
    assert sum(t.startswith(three) for _, t in near) in (1, 2)
    languages = kept(pipeline.keep_known_languages)
    assert (3, "123") not in languages and (3, three + " end") in languages
