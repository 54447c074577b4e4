"""Test each corpus pipeline stage. The documents, noise and password are all synthetic."""

import numpy as np

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)

STORY = generate_text(20, 300)
FOOTER = "All rights reserved by the invented press."
ROWS = [
    (20, f"{STORY}\n{FOOTER}"),
    (21, generate_text(21, 300).replace(" ", "### ")),
    (22, f"{generate_text(22, 300)}\n{FOOTER.upper()}"),
    (23, STORY),
    (24, STORY.replace(". ", ".\n")),
    (25, f"{generate_text(25, 300)} password=not-a-real-one"),
]


def test_each_stage_produces_expected_output(spark, tmp_path, ids_of):
    docs = documents(spark, ROWS + EDGE_CASE_ROWS, clashing=True)
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        results.append(docs := spark.read.parquet(str(tmp_path / name)))

    *filtered_dfs, packed_df = results
    retained_ids = [20, 22, 25, 4, 5, 5, None, 8]
    for result, extra_ids in zip(filtered_dfs, [[23, 24, 4], [24, 4], [], []]):
        assert result.dtypes == input_dtypes
        expected = [(n, True) for n in retained_ids + extra_ids]
        assert_same_rows(
            result.selectExpr("doc_id", "n_chars = length(text)"), expected
        )
    expected_texts = {
        20: ROWS[0][1],
        22: generate_text(22, 300),
        25: f"{generate_text(25, 300)} [REDACTED]",
    }
    for doc_id, text in expected_texts.items():
        chunks = packed_df.filter(f"doc_id = {doc_id}").orderBy("start").collect()
        assert np.frombuffer(
            b"".join(chunk.ids for chunk in chunks), "<u4"
        ).tolist() == ids_of(text)


def test_near_duplicates_are_excluded_from_packed_output(spark, tmp_path, ids_of):
    original = [generate_text(seed, 24) for seed in range(30, 50)]
    edited = [
        replace_random_words(line, n) if n % 2 else line
        for n, line in enumerate(original)
    ]
    extended = [*original, generate_text(99, 24)]
    rows = [*ROWS, *enumerate(map("\n".join, [original, edited, extended]), start=30)]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        corpus_pipeline.filter_quality(spark, docs, "").filter("doc_id > 30").count()
        == 2
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    chunks = packed_df.filter("doc_id >= 30").orderBy("start").collect()
    assert {chunk.doc_id for chunk in chunks} == {30}
    token_ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
    assert token_ids == ids_of("\n".join(original))


def test_dedup_ignores_stored_documents_with_same_ids(spark, tmp_path):
    documents(spark, [(1, STORY), (2, STORY)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs = documents(spark, [(1, generate_text(1, 30)), (2, generate_text(2, 30))])
    assert_same_rows(corpus_pipeline.dedup_documents(spark, docs, str(tmp_path)), docs)


def test_empty_input_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
