import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from starflow.llm.vocabulary import BYTE_TOKENIZER, get_tokenizer_path
from starflow.sources.scratch import materialize
from tests.comparing import create_df
from tests.llm.corpora import (
    CLASHING_NAMES,
    generate_prose,
    read_column_by_id,
    split_words,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def decode_documents(pieces_df):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    token_ids_by_doc = {}
    for row in sorted(pieces_df.collect(), key=lambda row: row.piece):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_each_stage_keeps_expected_documents_and_preserves_schema(spark):
    shared_passage = generate_prose(1, 60)
    long_text = generate_prose(2, 20_000)
    cjk_text = " ".join(
        f"the {chr(0x4E00 + n) * 9} {chr(0x5E00 + n) * 9}" for n in range(40)
    )
    texts = {
        1: f"{generate_prose(3, 200)} {shared_passage}",
        2: f"{shared_passage} {generate_prose(4, 200)}",
        3: long_text,
        4: f"{long_text} and more",
        5: cjk_text,
        6: "too short",
        7: None,
        8: "",
        None: generate_prose(5, 80),
    }
    rows = [
        (doc_id, text, None if doc_id in (2, 5) else "en", None, None)
        for doc_id, text in texts.items()
    ]
    docs = create_df(spark, DOCS_SCHEMA, [*rows, rows[0]])
    docs = docs.withColumns({name: lit("mine") for name in CLASHING_NAMES})
    expected_ids_by_stage = [
        [None, 1, 1, 2, 3, 4, 5],
        [None, 1, 1, 2, 3, 4],
        [None, 1, 2, 3],
        [None, 1, 2, 3],
    ]
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(
        cleaning_stages, expected_ids_by_stage, strict=True
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, ""))
        output_rows = docs.orderBy("doc_id").collect()
        assert (
            docs.dtypes == input_dtypes
            and [row.doc_id for row in output_rows] == expected_ids
        ), name
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"mine"} for row in output_rows
    )
    assert decode_documents(pack(spark, docs, "")) == {
        None: texts[None],
        1: texts[1],
        2: generate_prose(4, 200),
        3: long_text,
    }


@pytest.mark.parametrize(
    ("stage", "kept"),
    list(zip(dict(corpus_pipeline.STAGES).values(), (0, 0, 3, 3, 3), strict=True)),
)
def test_stage_handles_nulls_and_empty_input(spark, stage, kept):
    rows = [
        (None,) * 5,
        (None,) * 5,
        (1, None, "en", "a", 0),
        (2, "", None, None, None),
    ]
    assert (
        stage(spark, create_df(spark, DOCS_SCHEMA, rows).coalesce(1), "").count()
        == kept
    )
    assert stage(spark, create_df(spark, DOCS_SCHEMA, []), "").collect() == []


def test_pipeline_keeps_high_quality_documents_and_removes_duplicates(
    spark, small_data
):
    packed_texts = decode_documents(corpus_pipeline.run(spark, small_data))
    texts = read_column_by_id(small_data, "documents", "text")
    quality_labels = read_column_by_id(small_data, "labels", "quality")
    assert len(set(packed_texts.values())) == len(packed_texts) and all(
        quality_labels.get(doc_id, 1) for doc_id in packed_texts
    )
    high_quality_texts = {
        texts[doc_id]
        for doc_id in quality_labels
        if quality_labels[doc_id] and len(split_words(texts[doc_id])) >= 50
    }
    assert len(
        high_quality_texts & {texts[doc_id] for doc_id in packed_texts}
    ) >= 0.85 * len(high_quality_texts)
