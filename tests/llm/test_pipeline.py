import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rentatlas.llm.corpus import get_tokenizer_path
from rentatlas.llm.queries import WORD_TOKENIZER
from tests.builders import frame
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_random_text,
    with_conflicting_columns,
)


def test_each_stage_processes_the_full_output_of_the_previous_stage(
    spark, tmp_path, monkeypatch
):
    # "grubnik" is a made-up word used as a placeholder for toxic content.
    rng = random.Random(19)
    clean = [make_random_text(rng, 60, 400) for _ in range(60)]
    toxic = [f"{make_random_text(rng, 60, 400)} grubnik" for _ in range(12)]
    duplicate = clean[0]
    with_footer = f"Fresh words.\n{clean[1]}!"
    rewrapped = clean[2].replace(" ", "\n", 1)
    rewrapped = rewrapped[:180] + rewrapped[180:].replace(" ", "\n", 1)
    texts = [*clean, *toxic, duplicate, with_footer, rewrapped, *EDGE_CASE_TEXTS]
    docs = documents(
        spark,
        [*texts, "no id", clean[5]],
        [*range(len(texts)), None, 5],
        [None, "a", "a", "a"] * 30,
    )
    docs = with_conflicting_columns(docs).withColumns(
        dict.fromkeys(["is_toxic", "n_removed_lines", "copy"], F.lit("mine"))
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(70).selectExpr("id AS doc_id", "int(id >= 60) AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stage_inputs = []

    def capture_input(stage):
        return lambda session, df, data_dir: stage_inputs.append(df.collect()) or stage(
            session, df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()

    raw, non_toxic, line_deduped, doc_deduped, mixed = (
        {row.doc_id: row for row in rows} for rows in stage_inputs
    )
    assert raw.keys() - non_toxic.keys() == set(range(60, 72))
    assert non_toxic.keys() - line_deduped.keys() == {72}
    assert (line_deduped[73].text, line_deduped[73].n_chars) == ("Fresh words.", 12)
    assert line_deduped.keys() - doc_deduped.keys() == {74} and len(
        stage_inputs[3]
    ) == len(doc_deduped)
    assert all(doc_deduped[doc_id] == raw[doc_id] for doc_id in range(60))
    assert len(mixed) < len(stage_inputs[4]) and all(
        row == doc_deduped[row.doc_id] for row in stage_inputs[4]
    )
    assert list(stage_inputs[4][0].asDict()) == docs.columns
    assert_conflicting_columns_preserved(stage_inputs[4])
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    assert len(encoded) == len(stage_inputs[4])
    assert all(
        row.token_ids == tokenizer.encode(mixed[row.doc_id].text or "").ids
        for row in encoded
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
