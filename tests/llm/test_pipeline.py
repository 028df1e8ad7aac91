"""The documents and the email address in these tests are synthetic."""

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from basketry.llm.corpus import SCHEMAS
from basketry.llm.queries import TOKENIZER_NAME
from basketry.sources.datasets import dataset_path
from tests.llm.support import sorted_rows, make_clean_text, with_extra_columns

ITEM = make_clean_text(100, 40)
LONG = make_clean_text(5, 30_000)
ROWS = [
    *[(0, make_clean_text(0))] * 2,
    (1, make_clean_text(0).upper()),
    (2, "too short"),
    (3, f"{make_clean_text(3)} {ITEM}"),
    (4, f"{make_clean_text(4)} jo [at] example [dot] com"),
    (5, LONG),
    (6, None),
    (7, ""),
    (None, make_clean_text(8)),
]


def make_documents_df(spark, rows):
    docs_df = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    return with_extra_columns(
        docs_df, "kept row_key fingerprint contaminated spans length offset"
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame([(0, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        dataset_path(tmp_path, "benchmark")
    )
    return str(tmp_path)


def test_packed_tokens_reflect_all_pipeline_stages(spark, data_dir):
    make_documents_df(spark, ROWS).write.parquet(dataset_path(data_dir, "documents"))
    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.token_ids, "<u4")
        )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))
    )
    expected_texts = {
        0: make_clean_text(0),
        4: f"{make_clean_text(4)} [EMAIL]",
        5: LONG,
        None: make_clean_text(8),
    }
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [0, 0, 3, 4, 5, None]),
        ("near_dedup", [0, 2, 3, 4, 5, 6, None]),
        ("decontamination", [0, 0, 1, 2, 4, 5, 6, 7, None]),
        ("personal_data", [0, 0, 1, 2, 3, 4, 5, 6, 7, None]),
    ],
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, data_dir, name, kept):
    docs_df = make_documents_df(spark, ROWS)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert sorted_rows([row.doc_id for row in result_df.collect()]) == sorted_rows(kept)


def test_packing_handles_edge_cases(spark, data_dir):
    first_chunks_df = corpus_pipeline.pack(
        spark, make_documents_df(spark, ROWS), data_dir
    ).filter("piece = 0")
    assert sorted_rows(first_chunks_df.select("doc_id")) == sorted_rows(
        [row[:1] for row in ROWS]
    )


def test_empty_corpus_produces_empty_output(spark, data_dir):
    make_documents_df(spark, []).write.parquet(dataset_path(data_dir, "documents"))
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
