"""Language identification with averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from pricelake.llm.subwords import BagClassifier, Grams, bags, scored, train
from pricelake.llm.tables import sample_by_class

UNDETERMINED = "und"
GRAMS = Grams(shortest=2, longest=4, buckets=1 << 16)
SAMPLE_PER_LANGUAGE = 400  # labelled documents of each language that the model is fitted on
REJECTED_SHARE = 0.001  # of rightly named held-back texts that may fall below the rejection score
SCHEMA = "doc_id long, lang_pred string, score double, accepted boolean"


@dataclass
class LanguageModel:
    """``reject_below``: the calibrated score under which a prediction isn't trusted."""

    classifier: BagClassifier | None
    reject_below: float

    def columns(self, texts: list[str]) -> list[list]:
        named = [any(map(str.isalpha, t)) for t in texts]
        if self.classifier is None:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [False] * len(texts)]
        found = self.classifier.probabilities(texts)
        best, score = found.argmax(axis=1), found.max(axis=1)
        classes = self.classifier.classes
        return [
            [classes[b] if n else UNDETERMINED for b, n in zip(best, named)],
            [float(s) if n else 0.0 for s, n in zip(score, named)],
            [bool(n and s >= self.reject_below) for s, n in zip(score, named)],
        ]


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages named in ``lang`` from a bounded sample of documents of each."""
    found, labels = bags(sample_by_class(docs.where("text is not null"), "lang", per_language), "lang", GRAMS)
    kept = [i for i, (buckets, _) in enumerate(found) if len(buckets)]
    found, labels = [found[i] for i in kept], labels[kept]
    if not found:
        return LanguageModel(None, 1.0)
    classifier = train(found, labels, GRAMS, epochs=6)
    logits = np.stack([s @ classifier.folded[b] for b, s in found]) + classifier.bias
    powers = np.exp((logits - logits.max(axis=1, keepdims=True)) * classifier.sharpness)
    scores = powers.max(axis=1) / powers.sum(axis=1)
    right = np.array(classifier.classes)[logits.argmax(axis=1)] == labels
    chance = 1.0 / len(classifier.classes)
    # never above an even chance against all other languages together
    reject_below = min(0.5, float(np.quantile(scores[right], REJECTED_SHARE))) if right.any() else chance
    return LanguageModel(classifier, reject_below)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and accepted for every whole text, one row per input row.

    A text that is null or has no letter is ``und`` with score 0 and isn't accepted.
    """
    return scored(docs, SCHEMA, model.columns)

