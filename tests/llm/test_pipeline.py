"""Tests for the corpus pipeline, using a corpus with a document crafted to trigger each stage."""

import numpy as np
from pyspark.sql.functions import col, length, when

import corpus_pipeline
from casemill.llm.tokens import TOKEN_ID_DTYPE
from casemill.sources.scratch import materialize
from casemill.sources.tables import create_small_df
from tests.llm.corpora import EDGE_CASE_DOCS, make_docs_df, prose, token_ids


def write_data_dir(spark, data_dir, docs: list, benchmark_items: list) -> str:
    labelled_df = make_docs_df(spark, docs).withColumns(
        {"lang": when(col("doc_id") > 9, "aa"), "n_chars": length("text")}
    )
    labelled_df.write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(
        spark, benchmark_items, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(spark, tmp_path):
    clean_docs = {
        100 + n: "\n".join(prose((n, line), 25) for line in range(20))
        for n in range(60)
    }
    dirty_docs = {
        201: prose(1, 200, "unseen"),
        202: clean_docs[100],
        203: clean_docs[101].replace("\n", " ") + " kato",
        204: f"{prose(2, 90)} {prose('item', 12)} {prose(3, 90)}",
        205: f"{prose(4, 900)}\n{clean_docs[102]}",
    }
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [*clean_docs.items(), *dirty_docs.items(), *EDGE_CASE_DOCS],
        [(1, prose("item", 12))],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, (201, 202, 203, 204)):
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.schema == docs_df.schema
        docs_df, texts = filtered_df, dict(
            filtered_df.select("doc_id", "text").collect()
        )
        assert (
            texts.items() >= clean_docs.items()
            and dirty_docs.keys() - texts.keys() == set(range(201, dropped_id + 1))
        )
    assert texts[205] == prose(4, 900)
    assert docs_df.filter(col("n_chars") != length("text")).isEmpty()

    chunks = (
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir).sort("start").collect()
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        len(token_ids(row.text)) for row in docs_df.collect()
    )
    token_bytes = b"".join(chunk.ids for chunk in chunks if chunk.doc_id == 205)
    assert np.frombuffer(token_bytes, TOKEN_ID_DTYPE).tolist() == token_ids(texts[205])


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [], [])).collect()
        == []
    )
