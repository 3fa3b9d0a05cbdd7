"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import os
import random
import tempfile

import corpus_pipeline
from texts import frame, odd_rows
from test_quality import prose


def test_stages_take_effect_and_keep_clean_documents(spark):
    rng = random.Random(11)
    clean = [(100 + i, prose(rng)) for i in range(90)]
    # A made-up credential.
    secret = (200, prose(rng) + " password = hunter2hunter2")
    copy = (300, clean[0][1])
    docs = frame(spark, odd_rows() + clean + [secret, copy])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns, name
        docs = corpus_pipeline.stored(out, "stage")
    left = {r.doc_id: r.text for r in docs.collect()}
    assert {i for i, _ in clean} <= set(left) and 300 not in left
    assert all(left[i] == t for i, t in clean)
    assert left[200].endswith("[REDACTED]")


def test_run_packs_what_is_left(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0


def test_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="cumulus-corpus-")
    frame(spark, []).write.parquet(os.path.join(folder, "documents.parquet"))
    assert corpus_pipeline.run(spark, folder).count() == 0
