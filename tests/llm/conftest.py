import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_text,
)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Create a corpus directory with edge-case texts, near-duplicates, null labels, and tied or invalid embeddings."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = random.Random(1)
    original = make_random_text(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        original.upper(),
        *(apply_random_edits(rng, original, i % 4) for i in range(12)),
    ]
    ids = rng.sample(range(-50, 500), len(texts))
    pq.write_table(
        documents(spark, texts, ids).toArrow(), corpus_dir / "documents.parquet"
    )
    labels = pa.array([None, 0, 1] * 3, pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids[:9], "quality": labels, "toxic": labels}),
        corpus_dir / "labels.parquet",
    )

    vectors = [
        [rng.choice([-0.5, -0.001, 0.0, 0.3]) for _ in range(3)] for _ in range(300)
    ]
    vectors[50:54] = None, [0.1, None, 0.1], [math.nan, 9.0, 9.0], [math.inf, 9.0, 9.0]
    embeddings = {
        "vec_id": range(-100, 200),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(embeddings), corpus_dir / "embeddings.parquet")
    return str(corpus_dir)
