import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    write_folder,
)

# Synthetic documents: high-quality text, low-quality all-caps text, and one test case per stage.
HIGH_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 100 + doc_id) for doc_id in range(100)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 100).upper().replace(" ", "!! ")
    for doc_id in range(100, 140)
}
PASSAGE = generate_text("passage", 80)
INJECTED_DOCS = {
    200: HIGH_QUALITY_DOCS[1],
    201: replace_random_words(HIGH_QUALITY_DOCS[90], 1, 2),
    202: f"{generate_text(202, 90)}:{PASSAGE}",
    203: f"{PASSAGE};{generate_text(203, 90)}",
}
LABELS = [
    *((doc_id, 1) for doc_id in HIGH_QUALITY_DOCS),
    *((doc_id, 0) for doc_id in LOW_QUALITY_DOCS),
]


def test_each_stage_removes_only_its_target_content(spark, tmp_path, expected_ids):
    rows = [
        (doc_id, text, None, "made up", len(text))
        for doc_id, text in (
            HIGH_QUALITY_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
        ).items()
    ]
    packed_df = corpus_pipeline.run(
        spark,
        write_folder(tmp_path, documents=rows, labels=LABELS),
        str(tmp_path / "out"),
    )
    *tables, _ = (
        pq.read_table(tmp_path / f"out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        table.schema.equals(pq.read_schema(tmp_path / "documents.parquet"))
        for table in tables
    )

    expected_docs = HIGH_QUALITY_DOCS | INJECTED_DOCS
    for table, removed_ids in zip(tables, ([], [1], [201], [])):
        expected_docs = {
            doc_id: text
            for doc_id, text in expected_docs.items()
            if doc_id not in removed_ids
        }
        assert sorted(table["doc_id"].to_pylist()) == sorted(expected_docs)
    expected_docs |= {
        202: f"{generate_text(202, 90)}:",
        203: f";{generate_text(203, 90)}",
    }
    assert {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in tables[-1].to_pylist()
    } == {doc_id: (text, len(text)) for doc_id, text in expected_docs.items()}
    token_counts = dict(packed_df.groupBy("doc_id").sum("n_tokens").collect())
    assert token_counts == {
        doc_id: len(expected_ids(text)) + 1 for doc_id, text in expected_docs.items()
    }


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    long_text = generate_text("long", 40_000)
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, HIGH_QUALITY_DOCS[5]),
            (3, HIGH_QUALITY_DOCS[3]),
            (3, HIGH_QUALITY_DOCS[3]),
            (4, long_text),
        ],
        (*CONFLICTING_COLUMN_NAMES, "kept", "score"),
    )
    expected_lengths = {
        "quality_classifier": [
            0,
            0,
            len(HIGH_QUALITY_DOCS[5]),
            len(HIGH_QUALITY_DOCS[3]),
            len(HIGH_QUALITY_DOCS[3]),
            len(long_text),
        ],
        "exact_dedup": [
            0,
            len(HIGH_QUALITY_DOCS[5]),
            len(HIGH_QUALITY_DOCS[3]),
            len(long_text),
        ],
        "minhash_near_dedup": [
            0,
            0,
            len(HIGH_QUALITY_DOCS[5]),
            len(HIGH_QUALITY_DOCS[3]),
            len(long_text),
        ],
        "suffix_array_dedup": [0, 0, len(HIGH_QUALITY_DOCS[5]), 0, 0, len(long_text)],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, write_folder(tmp_path))
        rows = result_df.collect()
        assert result_df.dtypes == docs_df.dtypes and sorted(
            len(row.text or "") for row in rows
        ) == sorted(expected_lengths[name])
        assert_extra_columns_preserved(rows, docs_df.columns[2:])
    assert (
        corpus_pipeline.pack_into_batches(spark, docs_df, str(tmp_path))
        .filter("piece = 0")
        .count()
        == 6
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path)).collect() == []
