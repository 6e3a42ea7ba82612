"""The corpus pipeline, on the small tables and on those with odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from halfstar.llm.tables import load


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_stages_keep_the_columns_and_the_last_gives_tokens(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    documents = load(spark, data_dir, "documents")
    before = documents.count()
    for _, apply in corpus_pipeline.STAGES[:-1]:
        result = apply(spark, documents, data_dir).cache()
        assert result.dtypes == documents.dtypes
        assert 0 < result.count() <= documents.count()
        documents = result
    tokens = corpus_pipeline.run(spark, data_dir)
    assert tokens.count() == documents.count() < before
    assert tokens.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


def test_cut_passages_leave_the_white_space_of_the_rest(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    texts = ["def f():\n\treturn  1\n", passage, f" a\n\n  b {passage}\n\nc\td ", f"e\n{passage} f", f"\n{passage}\n"]
    documents = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    cut = corpus_pipeline.cut_repeated_passages(spark, documents, "").collect()
    assert {r.doc_id: r.text for r in cut} == {0: texts[0], 1: passage, 2: " a\n\n  b\n\nc\td ", 3: "e\nf"}
    assert all(r.n_chars == len(r.text) for r in cut)
