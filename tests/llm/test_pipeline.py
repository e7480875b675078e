"""End-to-end tests for the corpus pipeline, from documents to packed pieces. The credential used here is fake."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from roadtally.llm.packing import TOKENIZER
from roadtally.llm.tables import SCHEMAS, store, get_tokenizer_path
from tests.llm.support import make_documents, mutate_words, generate_words, table
from tests.support import collect_rows, collect_sorted_tuples


def test_applies_every_stage_to_edge_case_rows(spark, tmp_path):
    essay = generate_words("essay", 200)
    text_with_secret = " ".join(generate_words("secret", 60)) + " password=made-up-1234"
    rows = [
        (1, " ".join(essay), "en", "a"),
        (2, " ".join(mutate_words(essay, 50)), None, "a"),
        *[(3, text_with_secret, "en", None)] * 2,
        (None, " ".join(generate_words("long", 30_000)), "en", "b"),
        (4, None),
        (5, ""),
        *(
            (doc_id, " ".join(generate_words(doc_id, 60)), "en", "hot")
            for doc_id in range(100, 137)
        ),
    ]
    table(spark, SCHEMAS["labels"], []).write.parquet(str(tmp_path / "labels.parquet"))
    outputs = [make_documents(spark, rows)]
    for _, apply_stage in corpus_pipeline.STAGES:
        outputs.append(store(apply_stage(spark, outputs[-1], str(tmp_path))))
    docs, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = outputs

    assert all(output.dtypes == docs.dtypes for output in outputs[1:-1])
    assert [
        output.count() for output in (filtered_df, deduplicated_df, redacted_df)
    ] == [42, 40, 40]
    assert collect_sorted_tuples(
        mixed_df.filter("source IS DISTINCT FROM 'hot'"), "doc_id"
    ) == [(None,), (1,), (3,)]
    assert 18 <= mixed_df.filter("source = 'hot'").count() < 37
    redacted_text = text_with_secret.replace("password=made-up-1234", "[REDACTED]")
    assert collect_sorted_tuples(mixed_df.filter("doc_id = 3"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    assert collect_sorted_tuples(
        packed_df.filter("start = 0"), "doc_id"
    ) == collect_sorted_tuples(mixed_df, "doc_id")
    (piece,) = collect_rows(packed_df.filter("doc_id = 3"))
    assert (
        Tokenizer.from_file(get_tokenizer_path(TOKENIZER)).decode(
            np.frombuffer(piece["ids"], "<u4")[:-1]
        )
        == redacted_text
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, SCHEMAS[name], []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
