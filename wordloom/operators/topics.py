"""Topics of documents: found without labels, or learnt from labelled ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.classifier import BUCKETS, MAX_ITER, REG_PARAM
from wordloom.operators.features import hashing_tf, ranked_vocabulary, term_statistics, text_tokenizer

MOST_COMMON = 0.5
"""Terms in a larger share of documents tell no themes apart and are left out."""


@dataclass
class Themes:
    """A fitted topic model with its vocabulary."""

    counts: CountVectorizerModel
    model: LDAModel

    def words(self, most: int = 10) -> DataFrame:
        """``topic`` and its ``most`` likeliest ``words``, the likeliest first."""
        terms, topics = self.counts.vocabulary, self.model.describeTopics(most)
        rows = [(r.topic, [terms[i] for i in r.termIndices]) for r in topics.collect()]
        return topics.sparkSession.createDataFrame(rows, "topic int, words array<string>")

    def mixtures(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """``keep``, ``topic`` and ``share``: a row for each document and topic.

        A document's shares sum to 1; without any term of the vocabulary they are even.
        """
        k = self.model.getK()
        shares = vector_to_array("topicDistribution")
        total = F.aggregate(shares, F.lit(0.0), lambda a, b: a + b)
        found = self.model.transform(self.counts.transform(docs)).select(*keep, shares.alias("shares"), total.alias("total"))
        even = F.array_repeat(F.lit(1.0 / k), k)
        mixed = F.when(F.col("total") > 0, F.transform("shares", lambda s: s / F.col("total"))).otherwise(even)
        return found.select(*keep, F.posexplode(mixed).alias("topic", "share"))


def find_themes(docs: DataFrame, tokens: str, k: int, vocab_size: int = 10_000, min_df: float = 2, seed: int = 42, max_iter: int = 60) -> Themes:
    """Fit ``k`` topics to the term counts of ``docs``.

    Each iteration reads a sample of the documents that holds about 2,000 of them, or all
    of fewer, so that a round costs the same however many there are.
    """
    n_docs = docs.count()
    stats = term_statistics(docs, tokens).where((F.col("doc_freq") <= max(min_df, MOST_COMMON * n_docs)) & (F.col("term") != ""))
    terms = [r.term for r in ranked_vocabulary(stats, vocab_size, min_df, n_docs).orderBy("term_index").collect()]
    if not terms:
        raise ValueError("no term is in enough documents for a vocabulary")
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol="features")
    rows = counts.transform(docs).select("features").persist()
    try:
        share = min(1.0, 2000 / n_docs)
        model = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", subsamplingRate=share, learningOffset=10.0).fit(rows)
    finally:
        rows.unpersist()
    return Themes(counts, model)


def fit_topic_classifier(train: DataFrame, text: str = "text", label: str = "topic") -> PipelineModel:
    """Classifier of ``text`` into the values of ``label``, on hashed term counts."""
    if train.isEmpty():
        raise ValueError("no labelled documents to train on")
    classes = StringIndexer(inputCol=label, outputCol="label", stringOrderType="alphabetAsc", handleInvalid="skip").fit(train)
    indexed = classes.transform(train).drop(label)
    steps = [
        text_tokenizer(text, "words"),
        hashing_tf("words", "features", BUCKETS),
        LogisticRegression(maxIter=MAX_ITER, regParam=REG_PARAM, family="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted_topic", labels=classes.labels),
    ]
    return Pipeline(stages=steps).fit(indexed)


def predict_topics(model: PipelineModel, docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, ``predicted_topic`` and its ``probability`` for every document."""
    return model.transform(docs).select(*keep, "predicted_topic", F.array_max(vector_to_array("probability")).alias("probability"))
