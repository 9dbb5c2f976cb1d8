"""Language of texts from piece probabilities, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A word
can be cut into pieces in many ways, and its probability in a language is the sum over
all of them, which a forward pass over the word's bytes gives without listing them.
Training finds the piece probabilities by expectation maximisation: forward and
backward passes over each distinct word give the expected number of every piece, which
Spark adds up over the corpus.

Words are runs of lower-cased letters, with a space in front as the vocabulary has it;
runs of over ``LONGEST`` bytes continue as further words.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import lowercase
from wordloom.llm.graph import stored
from wordloom.llm.textwords import Words, mix, text_slices
from wordloom.sources import read_table

LONGEST = 32
ROUNDS = 3
UNDETERMINED = "und"
EVEN_SHARE = 1e-3
"""Part of each language's probability that all pieces share evenly, however rare."""

_SCALE = 4096.0  # a factor for each byte keeps products of many small numbers in range
_WORDS_AT_ONCE = 8192
_KNOWN_WORDS = 400_000
_TO_LETTERS = np.full(256, 32, np.uint8)
_TO_LETTERS[97:123] = np.arange(97, 123)
_TO_LETTERS[128:] = np.arange(128, 256)
_LETTER_PIECE = re.compile(rb" |( ?[a-z\x80-\xff]+)")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def letter_pieces(path: str) -> list[bytes]:
    """The pieces of letters in a vocabulary file of lines ``base64-piece rank``."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    return sorted(p for p in pieces if _LETTER_PIECE.fullmatch(p) and len(p) <= LONGEST + 1)


class Vocabulary:
    """Finds the pieces that stand at each place of many words."""

    def __init__(self, pieces: list[bytes]):
        self.size, self.longest = len(pieces), max(map(len, pieces))
        names = np.array([self._name(p) for p in pieces], np.uint64)
        self.order = np.argsort(names)
        self.names = names[self.order]

    @staticmethod
    def _name(piece: bytes) -> int:
        name = np.zeros(1, np.uint64)
        for byte in piece:
            name = mix(name * _FACTOR + np.uint64(byte + 1))
        return int(name[0])

    def at(self, letters: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, words, pieces) for every span of bytes that is a piece in some word.

        ``letters`` has a row of bytes for each word, ``lengths`` how many of them count.
        """
        for start in range(letters.shape[1]):
            words = np.flatnonzero(lengths > start)
            names = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(start + self.longest, letters.shape[1]) + 1):
                inside = lengths[words] >= end
                words, names = words[inside], names[inside]
                names = mix(names * _FACTOR + (letters[words, end - 1] + np.uint64(1)))
                place = np.minimum(np.searchsorted(self.names, names), self.size - 1)
                found = self.names[place] == names
                if found.any():
                    yield start, end, words[found], self.order[place[found]]


def _matrix(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(w) for w in words], np.int64)
    width = int(lengths.max(initial=0))
    letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    return letters.astype(np.uint64), lengths


def _forward(spans: list, lengths: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Scaled probabilities of the words' beginnings: (end, word, language)."""
    reach = np.zeros((int(lengths.max(initial=0)) + 1, len(lengths), odds.shape[1]))
    reach[0] = 1
    for start, end, words, pieces in spans:
        reach[end, words] += reach[start, words] * odds[pieces] * _SCALE ** (end - start)
    return reach


def word_log_odds(vocabulary: Vocabulary, odds: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Natural log of each word's probability in each language, over all segmentations."""
    out = np.zeros((len(words), odds.shape[1]))
    for at in range(0, len(words), _WORDS_AT_ONCE):
        letters, lengths = _matrix(words[at : at + _WORDS_AT_ONCE])
        reach = _forward(list(vocabulary.at(letters, lengths)), lengths, odds)
        out[at : at + len(lengths)] = np.log(reach[lengths, np.arange(len(lengths))]) - (lengths * np.log(_SCALE))[:, None]
    return out


def expected_pieces(vocabulary: Vocabulary, odds: np.ndarray, words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Expected number of each piece in words of one language that occur ``counts`` times."""
    total = np.zeros(vocabulary.size)
    for at in range(0, len(words), _WORDS_AT_ONCE):
        letters, lengths = _matrix(words[at : at + _WORDS_AT_ONCE])
        spans, every = list(vocabulary.at(letters, lengths)), np.arange(len(lengths))
        reach = _forward(spans, lengths, odds[:, None])[:, :, 0]
        rest = np.zeros(reach.shape)
        rest[lengths, every] = counts[at : at + len(lengths)] / reach[lengths, every]
        for start, end, rows, pieces in reversed(spans):
            onward = odds[pieces] * _SCALE ** (end - start) * rest[end, rows]
            rest[start, rows] += onward
            total += np.bincount(pieces, weights=reach[start, rows] * onward, minlength=vocabulary.size)
    return total


# Words of whole texts ------------------------------------------------------


def _letter_words(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Words, np.ndarray, np.ndarray]]:
    """(first row, end row, text, name, words, start, end) of the letter runs in slices of texts."""
    for first, stop, raw in text_slices(batch, "text"):
        words = Words(_TO_LETTERS[raw.data], raw.offsets)
        text, start, end = words.text_of(), words.start, words.end
        if (end - start).max(initial=0) > LONGEST:
            parts = -(-(end - start) // LONGEST)
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            text, start, stops = np.repeat(text, parts), np.repeat(start, parts) + nth * LONGEST, np.repeat(end, parts)
            end = np.minimum(start + LONGEST, stops)
        yield first, stop, text, words.hashes(start=start, end=end), words, start, end


def _spell(words: Words, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    raw = words.data.tobytes()
    return [b" " + raw[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]


def _count_words(batches):
    """Task: how often each language's texts have each word."""
    for batch in batches:
        lang = pc.dictionary_encode(batch.column("lang"))
        code = lang.indices.to_numpy().astype(np.int64)
        for first, stop, text, name, words, start, end in _letter_words(batch):
            for k in np.unique(code[first:stop]):
                own = np.flatnonzero(code[first:stop][text] == k)
                _, at, count = np.unique(name[own], return_index=True, return_counts=True)
                spelt = _spell(words, start[own[at]], end[own[at]])
                yield pa.record_batch([pa.array([lang.dictionary[int(k)].as_py()] * len(at), pa.string()), pa.array(spelt, pa.binary()), pa.array(count)], names=["lang", "word", "n"])


@dataclass
class LanguageModel:
    """Piece probabilities: a row for each piece, a column for each language."""

    pieces: list[bytes]
    languages: list[str]
    odds: np.ndarray


def _smooth(expected: np.ndarray) -> np.ndarray:
    share = expected / np.maximum(expected.sum(axis=0), 1e-300)
    return (1 - EVEN_SHARE) * share + EVEN_SHARE / len(expected)


def train(docs: DataFrame, vocabulary_path: str, rounds: int = ROUNDS) -> LanguageModel:
    """Piece probabilities of every language in ``docs`` (``lang`` and ``text``).

    All texts with a language count.  Words are counted first, so that each round reads
    every distinct word once; its sums come to the caller, a number for each piece and language.
    """
    pieces = letter_pieces(vocabulary_path)
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", lowercase("text").alias("text"))
    counted = stored(labelled.mapInArrow(_count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = sorted(r.lang for r in counted.select("lang").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    odds = np.full((len(pieces), len(languages)), 1 / len(pieces))

    def expect(current):
        def run(batches):
            vocabulary, total = Vocabulary(shared.value), np.zeros((len(shared.value), len(languages)))
            for batch in batches:
                lang = np.array(batch.column("lang").to_pylist(), object)
                words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
                for k, name in enumerate(languages):
                    own = np.flatnonzero(lang == name)
                    if len(own):
                        total[:, k] += expected_pieces(vocabulary, current.value[:, k], [words[i] for i in own], n[own])
            piece, k = np.nonzero(total)
            yield pa.record_batch([pa.array(piece), pa.array(k), pa.array(total[piece, k])], names=["piece", "lang", "n"])

        return run

    for _ in range(rounds if languages else 0):
        current = docs.sparkSession.sparkContext.broadcast(odds)
        sums = counted.mapInArrow(expect(current), "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toArrow()
        expected = np.zeros(odds.shape)
        expected[sums.column("piece").to_numpy(), sums.column("lang").to_numpy()] = sums.column("n").to_numpy()
        odds = _smooth(expected)
    return LanguageModel(pieces, languages, odds)


def _score(model):
    """Task: the likeliest language of each text and its probability."""

    def run(batches):
        languages, odds = model.value.languages, model.value.odds
        vocabulary = Vocabulary(model.value.pieces)
        known, logs = np.zeros(0, np.uint64), np.zeros((0, len(languages)))
        for batch in batches:
            total = np.zeros((batch.num_rows, len(languages)))
            for first, stop, text, name, words, start, end in _letter_words(batch):
                distinct, at, inverse = np.unique(name, return_index=True, return_inverse=True)
                if len(known) > _KNOWN_WORDS:
                    known, logs = known[:0], logs[:0]
                fresh = np.flatnonzero(~np.isin(distinct, known, assume_unique=True))
                if len(fresh):
                    spelt = _spell(words, start[at[fresh]], end[at[fresh]])
                    names = np.concatenate([known, distinct[fresh]])
                    order = np.argsort(names)
                    known, logs = names[order], np.concatenate([logs, word_log_odds(vocabulary, odds, spelt)])[order]
                own = logs[np.searchsorted(known, distinct)]
                for k in range(len(languages)):
                    total[first:stop, k] = np.bincount(text, weights=own[inverse, k], minlength=stop - first)
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            blank = ~batch.column("has_letters").to_numpy(zero_copy_only=False)
            named = [UNDETERMINED if b else languages[k] for k, b in zip(best.tolist(), blank.tolist(), strict=True)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(named, pa.string()), pa.array(np.where(blank, 0.0, score))], names=["doc_id", "lang_pred", "score"])

    return run


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and every row has its
    own answer, repeated rows and those without an id too.  ``score`` is the probability of
    the answer if all languages are equally likely beforehand; of equal ones the first by
    name wins.  Texts that are null or have no letter are ``und`` with score 0, and so is
    every text under a model without languages.
    """
    texts = docs.select("doc_id", lowercase("text").alias("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters"))
    if not model.languages:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(_score(shared), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out() -> Column:
    """Whether a document is kept out of training: about a third, and all without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))


def vocabulary_file() -> str:
    """The default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()), vocabulary_file())
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
