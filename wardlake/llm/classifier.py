"""Score document quality with a byte-level convolutional network.

The network is trained on a sample of bounded size. Its few thousand weights are then serialised with the scoring
tasks, which process every document in full without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from wardlake.llm.batches import text_udf
from wardlake.llm.convnet import CHUNK_BYTES, Network, split_into_chunks, predict, train


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    max_chunks: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> Network:
    """Train a classifier on `labels` (`doc_id`, `label` 0 or 1), using only the document text as input.

    The training sample is the `max_examples` labelled ids with the smallest hashes. Each text contributes at most
    `max_chunks` evenly spaced chunks, which caps the sample at 16 MB with the defaults.

    Rows with a null label, a null id or no matching document are ignored. Duplicate rows count once, and null texts
    are treated as empty. With no training examples, the network scores every document 0.5.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .select("doc_id", "label")
        .distinct()
    )
    order = [xxhash64(lit(seed), "doc_id"), "doc_id", "label"]
    sample = docs.select("doc_id", "text").join(
        broadcast(valid_labels.orderBy(*order).limit(max_examples)), "doc_id"
    )
    sampled_chunks = sample.withColumn(
        "text", text_udf(partial(_sample_chunks, max_chunks), "binary")("text")
    )
    examples = (
        sampled_chunks.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .toArrow()
    )
    examples = examples.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    texts = [
        np.frombuffer(text, np.uint8).reshape(-1, CHUNK_BYTES)
        for text in examples["text"].to_pylist()
    ]
    return train(texts, examples["label"].to_numpy(), steps, seed)


def with_scores(docs: DataFrame, network: Network) -> DataFrame:
    """Add a `score` column with the probability of label 1, rounded to five decimal places.

    Null texts are scored as empty, and long texts are never truncated. Rows are scored independently, so null ids
    and duplicate rows are allowed. All columns are preserved, except that an existing `score` is replaced. Empty
    input produces an empty result.
    """
    return docs.withColumn(
        "score", text_udf(partial(_score_texts, network), "double")("text")
    )


def _chunk_texts(texts: pa.Array) -> list[np.ndarray]:
    return [
        split_into_chunks(text or b"")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _sample_chunks(most: int, texts: pa.Array) -> list[bytes]:
    return [
        chunks[
            np.linspace(0, len(chunks) - 1, min(len(chunks), most), dtype=int)
        ].tobytes()
        for chunks in _chunk_texts(texts)
    ]


def _score_texts(network: Network, texts: pa.Array) -> np.ndarray:
    return predict(network, _chunk_texts(texts)).round(5)
