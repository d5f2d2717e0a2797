"""Toxicity scores from subword-bag embeddings averaged into a linear softmax."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.subwords import BagClassifier, Grams, bags, scored, train

GRAMS = Grams(shortest=3, longest=6, buckets=1 << 18)
SAMPLE_PER_LABEL = 2_500  # labelled documents of each label that the model is fitted on
SCHEMA = "doc_id long, score double"


def fit(docs: DataFrame, label: str = "toxic") -> BagClassifier | None:
    """Learn a 0/1 label from a sample of at most about SAMPLE_PER_LABEL documents of each.

    None if the rows have no two labels to tell apart.
    """
    found, labels = bags(docs.where(F.col(label).isNotNull()), label, GRAMS)
    if len(set(labels.tolist())) < 2:
        return None
    return train(found, labels, GRAMS, epochs=14, least_documents=5)


def score(docs: DataFrame, model: BagClassifier | None) -> DataFrame:
    """doc_id and the probability of label 1 for every whole text, one row per input row.

    A null text is empty. Empty texts get the score of the model's bias. Without a model every
    score is 0.
    """
    if model is None:
        return scored(docs, SCHEMA, lambda texts: [np.zeros(len(texts))])
    return scored(docs, SCHEMA, lambda texts: [model.probabilities(texts)[:, 1]])
