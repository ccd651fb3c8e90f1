import corpus_pipeline
from pairgate.llm.vocabulary import load_model
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # The password is a fake test value.
    texts = [
        f"{generate_text(i, 200)} password = notarealpassword{i}" for i in range(40)
    ]
    texts += [texts[0], texts[1] + " again", None, "", "too short", "buy it now " * 99]
    langs = [None, "en"]
    sources = [None, "src1", "src1"]
    rows = [(i, text, langs[i % 2], sources[i % 3], 0) for i, text in enumerate(texts)]
    docs_df = spark.createDataFrame(rows + rows[:1], DOCUMENTS_SCHEMA)
    outputs = []
    schema = docs_df.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        input_df = with_conflicting_columns(docs_df, "kept", "secrets", "epoch", "ids")
        stage(spark, input_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs.append(docs_df.orderBy("doc_id").collect())

    filtered, deduplicated, redacted, mixed, encoded = outputs
    assert [row.doc_id for row in filtered] == [0, *range(42)]
    assert [row.doc_id for row in deduplicated] == list(range(40))
    expected_texts = [
        f"{generate_text(i, 200)} password = [REDACTED]" for i in range(40)
    ]
    assert [row.text for row in redacted] == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) < set(redacted) and 32 <= len(set(mixed)) == len(mixed) <= 36
    assert [load_model().decode(row.ids) for row in encoded[:3]] == [
        row.text for row in mixed[:3]
    ]
    assert len(encoded) == len(mixed) and all(row.round_trips for row in encoded)


def test_runs_end_to_end_on_sample_corpus(spark, corpus):
    encoded_df = corpus_pipeline.run(spark, str(corpus))
    assert 500 < len(collect_by_id(encoded_df)) == encoded_df.count() < 800


def test_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
