"""Text feature stages: tokens, stop words, vocabulary, counts, TF-IDF, hashing.

The tokenizer and stop-word filter are ``SQLTransformer`` stages holding the
same rules as the column expressions in ``functions.text``: they run as
generated JVM code, lower-case independently of the machine's locale, and a
saved pipeline made of them loads on any JVM.

``RankedVocabulary`` replaces ``CountVectorizer.fit``, whose choice among
equally frequent terms depends on partitioning: terms are filtered by
document frequency and ranked by total count, ties broken by the term itself.
It returns a stock ``CountVectorizerModel``.
"""

from __future__ import annotations

import re

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizerModel, HashingTF, SQLTransformer, StopWordsRemover
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import WHITESPACE_CLASS
from wordloom.functions.vectors import sparse_entries
from wordloom.operators.ranking import top_k


def english_stop_words() -> list[str]:
    """Spark's standard English stop list (181 words)."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tokenize_sql(column: str) -> str:
    """Spark SQL text of ``functions.text.tokenize`` applied to ``column``."""
    c = _ident(column)
    kept = f"regexp_replace(lower({c}), r'(?<!{WHITESPACE_CLASS}){WHITESPACE_CLASS}+\\z', '')"
    return (
        f"CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN lower({c}) = '' THEN array('') "
        f"WHEN {kept} = '' THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE split({kept}, r'{WHITESPACE_CLASS}', -1) END"
    )


def _stage(kind: str, input_col: str, output_col: str, expr: str) -> SQLTransformer:
    # The comment names the stage so saved pipelines describe themselves.
    return SQLTransformer(
        statement=f"SELECT *, /* {kind} {input_col} -> {output_col} */ {expr} AS {_ident(output_col)} FROM __THIS__"
    )


def text_tokenizer(inputCol: str = "text", outputCol: str = "words") -> SQLTransformer:
    """Pipeline stage: lower-case, then split at each whitespace character.

    Leading and inner empty tokens are kept, trailing ones dropped; an empty
    text gives ``[""]`` and a text of only whitespace gives ``[]``.  It is a
    ``SQLTransformer``, so it runs as generated JVM code, lower-cases
    independently of the machine's locale, and a saved pipeline loads on any
    JVM without this package.  ``outputCol`` must be a new column.
    """
    return _stage("tokenizer", inputCol, outputCol, tokenize_sql(inputCol))


def stop_word_filter(
    inputCol: str = "words",
    outputCol: str = "filtered",
    stop_words: list[str] | None = None,
    already_lower: bool = False,
) -> SQLTransformer:
    """Pipeline stage: drop stop words ignoring case, keeping order and repeats.

    ``already_lower`` skips lower-casing each token when the tokens come from
    ``text_tokenizer``.  ``outputCol`` must be a new column.
    """
    stop = stop_words if stop_words is not None else english_stop_words()
    items = ", ".join(_literal(w.lower()) for w in stop)
    probe = "t" if already_lower else "lower(t)"
    expr = f"filter({_ident(inputCol)}, t -> NOT {probe} IN ({items}))"
    return _stage("stop_words", inputCol, outputCol, expr)


STAGE_COMMENT = re.compile(r"/\* (\w+) (.+?) -> (.+?) \*/")


def describe_sql_stage(stage: SQLTransformer) -> tuple[str, str, str] | None:
    """(kind, input column, output column) of a stage built here, else None."""
    m = STAGE_COMMENT.search(stage.getStatement())
    return (m.group(1), m.group(2), m.group(3)) if m else None


def remove_stop_words(tokens: Column, stop: list[str], already_lower: bool = False) -> Column:
    """Tokens whose lower-cased form is not in ``stop`` (a lower-case list).

    ``already_lower`` skips lower-casing each token when the tokens come from
    ``tokenize``, which has lower-cased the whole text already.
    """
    if already_lower:
        return F.filter(tokens, lambda t: ~t.isin(*stop))
    return F.filter(tokens, lambda t: ~F.lower(t).isin(*stop))


def term_statistics(df: DataFrame, tokens_col: str) -> DataFrame:
    """Per term: doc_freq (rows containing it) and total_count (occurrences).

    Each row contributes one (term, 1, 0) per occurrence and one (term, 0, 1)
    per distinct term, so a single scan and one partially aggregated shuffle
    on the term give both numbers.  The contributions are built with
    ``arrays_zip`` and ``array_repeat``, which stay in generated code.
    """
    toks = F.col(tokens_col)
    distinct = F.array_distinct(toks)

    def tagged(terms: Column, occ: int, doc: int) -> Column:
        n = F.size(terms)
        return F.arrays_zip(
            terms.alias("term"),
            F.array_repeat(F.lit(occ), n).alias("occ"),
            F.array_repeat(F.lit(doc), n).alias("doc"),
        )

    return (
        df.select(F.inline(F.concat(tagged(toks, 1, 0), tagged(distinct, 0, 1))))
        .groupBy("term")
        .agg(F.sum("doc").cast("long").alias("doc_freq"), F.sum("occ").cast("long").alias("total_count"))
    )


def ranked_vocabulary(stats: DataFrame, vocab_size: int, min_df: float, n_docs: int | None = None) -> DataFrame:
    """term_index, term, doc_freq, total_count of the chosen vocabulary.

    A ``min_df`` below 1 is a fraction of ``n_docs``.  Ranking is by
    total_count descending, then term ascending (code-point order); the first
    ``vocab_size`` terms are kept.
    """
    threshold = min_df * n_docs if min_df < 1.0 else min_df
    qualified = stats.where(F.col("doc_freq") >= F.lit(threshold))
    order = [F.col("total_count").desc(), F.col("term").asc()]
    return top_k(qualified, vocab_size, order, rank_col="_rank").select(
        (F.col("_rank") - 1).cast("int").alias("term_index"), "term", "doc_freq", "total_count"
    )


class RankedVocabulary(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Deterministic vocabulary fit returning a ``CountVectorizerModel``."""

    vocabSize = Param(Params._dummy(), "vocabSize", "maximum vocabulary size", TypeConverters.toInt)
    minDF = Param(Params._dummy(), "minDF", "minimum document frequency (<1: fraction)", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol: str = "filtered", outputCol: str = "counts", vocabSize: int = 1 << 18, minDF: float = 1.0):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(vocabSize=1 << 18, minDF=1.0)

    def vocabulary_table(self, dataset: DataFrame) -> DataFrame:
        min_df = self.getOrDefault(self.minDF)
        n_docs = dataset.count() if min_df < 1.0 else None
        stats = term_statistics(dataset, self.getInputCol())
        return ranked_vocabulary(stats, self.getOrDefault(self.vocabSize), min_df, n_docs)

    def _fit(self, dataset: DataFrame) -> CountVectorizerModel:
        table = self.vocabulary_table(dataset)
        # Bounded by vocabSize: the vocabulary is the model itself.
        terms = [r.term for r in sorted(table.collect(), key=lambda r: r.term_index)]
        if not terms:
            raise ValueError(
                "no term reaches the minimum document frequency; "
                "lower minDF or supply more documents"
            )
        return CountVectorizerModel.from_vocabulary(
            terms, inputCol=self.getInputCol(), outputCol=self.getOutputCol()
        )


def hashing_tf(input_col: str = "words", output_col: str = "features", buckets: int = 1000) -> HashingTF:
    """Term counts in hashed buckets (MurmurHash3 x86 32-bit, seed 42, UTF-8)."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=buckets)


def vector_rows(df: DataFrame, keys: list[str], vec_col: str, index_name: str, value_name: str) -> DataFrame:
    """One row per stored vector entry: ``keys..., index_name, value_name``."""
    return df.select(*keys, F.inline(sparse_entries(vec_col, index_name, value_name)))
