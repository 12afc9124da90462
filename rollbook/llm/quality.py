"""A quality classifier: pooled random-indexing word vectors, then a calibrated two-layer network.

The word vectors are learnt from all texts, and the network is trained on a bounded sample of
labelled ones. A score depends only on the text.

* A null or empty text pools to a zero vector and is scored normally. Long texts are not truncated.
* Labels other than 0 and 1, and labels with a null id or no matching document, are ignored. So are
  ids with conflicting labels. If an id has several texts, only one of them is used as an example.
* If either class has no examples, every text scores (positives + 1) / (examples + 2).
* Duplicate rows are each scored, and an empty input produces an empty result.
* Other columns, whatever their names, are never read and are passed through with the kept rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import in_small_batches, map_slices
from rollbook.llm.network import Network, fit_network
from rollbook.llm.word_vectors import POOLED_WIDTH, learn_context_vectors, pool_texts
from rollbook.operators.dedupe import keep_first_per_key

MAX_EXAMPLES = 30_000
ACCEPTANCE_THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size broadcast table of context vectors and the trained network."""

    context_vectors: Broadcast
    network: Network

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that a text is high quality."""

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            features = pool_texts(texts, self.context_vectors.value)
            return pa.array(self.network.probabilities(features).round(12))

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return map_slices(predict_probabilities, texts)

        return quality_score(text)


@in_small_batches
def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a quality model on `docs` (doc_id, text) and `labels` (doc_id, quality).

    The network is fitted on the `max_examples` labelled documents with the smallest id hashes.
    """
    context_vectors = docs.sparkSession.sparkContext.broadcast(
        learn_context_vectors(docs)
    )

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        values = pool_texts(texts, context_vectors.value).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * POOLED_WIDTH, values
        )

    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_features = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumns(
            {"version": F.xxhash64("text"), "features": extract_features("text")}
        )
        .drop("text")
    )
    examples = (
        keep_first_per_key(labelled_features, ["doc_id"], "version")
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    network = fit_network(
        features.reshape(-1, POOLED_WIDTH), np.asarray(examples["quality"])
    )
    return QualityModel(context_vectors, network)


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows, with all their columns, whose `text` scores at least `ACCEPTANCE_THRESHOLD`."""
    return docs.filter(model.score(F.col("text")) >= ACCEPTANCE_THRESHOLD)
