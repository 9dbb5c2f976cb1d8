"""Byte-pair encoding of a corpus that encodes shared text once, and decoding.

Texts are cut into chunks where a rolling hash of the last bytes says so, hence
equal passages give equal chunks wherever they stand.  Documents without a
repeated chunk are encoded where they are read, and so are the stretches between
repeated chunks in all others.  Each distinct repeated chunk is encoded once and its
ids are joined to every place that has it.  Cuts lie
between a word and the white space after it; where the tokenizer could read
across such a cut, the chunks around it are encoded again together.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.documents import with_ids
from wordloom.llm.graph import stored
from wordloom.llm.key_filter import repeated_keys
from wordloom.llm.packed import pack, unpack
from wordloom.llm.textwords import mix
from wordloom.sources import read_table

CHUNK_WORDS = 128
"""Words in a chunk, on average."""

# The split pattern of the public byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE tokenizer read from a ``tokenizers`` JSON file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, byte = spec["model"], _printable_bytes()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ids = [model["vocab"][m] for m in merges]
        if ids != sorted(ids) or spec.get("normalizer") or model.get("dropout"):
            raise ValueError("only plain byte-level BPE vocabularies with ids in the order of merges are supported")
        self.special = frozenset(special)
        self.coder = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.pieces = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.pieces[i] = piece

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; special tokens written in it count as such."""
        return np.asarray(self.coder.encode_to_numpy(text, allowed_special=self.special), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, with bytes that aren't UTF-8 replaced."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(content: str) -> BytePairs:
    return BytePairs(content)


def cut_places(data: np.ndarray) -> np.ndarray:
    """Where to cut one text's bytes: after words whose last eight bytes hash to a multiple."""
    space = (data == 32) | (data == 10)
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    ends = ends[ends >= 8]
    last = np.zeros(len(ends), np.uint64)
    for k in range(1, 9):
        last = last << np.uint64(8) | data[ends - k].astype(np.uint64)
    return ends[mix(last) % np.uint64(CHUNK_WORDS) == 0]


def chunks(text: bytes) -> list[bytes]:
    """The content-defined chunks of a text, in order; together they are the text."""
    cuts = [0, *cut_places(np.frombuffer(text, np.uint8)).tolist(), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)] if text else []


def _digest(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
    for row, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
        yield row, text.as_py()


def _keys(parts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(_digest(p) for p in parts), np.uint64)[::2]


def _batch_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, text in _texts(batch):
        yield _keys(chunks(text))


_IDS = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
_PLACE = pa.struct([("doc_id", pa.int64()), ("pos", pa.int32())])
_CHUNKS = pa.schema([("digest", pa.binary()), ("chunk", pa.string()), ("ids", pa.binary()), ("places", pa.list_(_PLACE))])


def _encode_alone(content, repeated):
    """Task: ids of the documents that share no chunk."""

    def run(batches):
        coder, known = _tokenizer(content.value), repeated.value
        for batch in batches:
            docs, ids = [], []
            for doc, text in _texts(batch):
                if text and not known(_keys(chunks(text))).any():
                    docs.append(doc)
                    ids.append(coder.encode(text.decode()).tobytes())
            yield pa.record_batch([pa.array(docs, pa.int64()), pa.array(ids, pa.binary())], schema=_IDS)

    return run


def _cut_shared(content, repeated):
    """Task: of the other documents, distinct repeated chunks with their places, and ids of what lies between."""

    def run(batches):
        coder, known = _tokenizer(content.value), repeated.value
        for batch in batches:
            found: dict[bytes, tuple[bytes, list]] = {}
            between: list[tuple[dict, list[bytes]]] = []
            for doc, text in _texts(batch):
                parts = chunks(text)
                again = known(_keys(parts))
                if not again.any():
                    continue
                for pos, part in enumerate(parts):
                    place = {"doc_id": doc, "pos": pos}
                    if again[pos]:
                        found.setdefault(_digest(part), (part, []))[1].append(place)
                    elif pos and not again[pos - 1]:
                        between[-1][1].append(part)
                    else:
                        between.append((place, [part]))
            ids = [pack(coder.encode(b"".join(parts).decode())) for _, parts in between]
            places = [p for _, p in found.values()] + [[place] for place, _ in between]
            yield pa.record_batch(
                [
                    pa.array([*found, *(None for _ in between)], pa.binary()),
                    pa.array([*(c.decode() for c, _ in found.values()), *(None for _ in between)], pa.string()),
                    pa.array([*(None for _ in found), *ids], pa.binary()),
                    pa.array(places, pa.list_(_PLACE)),
                ],
                schema=_CHUNKS,
            )

    return run


def _encode_chunks(content):
    def run(batches):
        coder = _tokenizer(content.value)
        for batch in batches:
            ids = [pack(coder.encode(c)) for c in batch.column("chunk").to_pylist()]
            yield pa.record_batch([batch.column("digest"), pa.array(ids, pa.binary())], names=["digest", "ids"])

    return run


def join_chunks(coder: BytePairs, parts: list[np.ndarray]) -> np.ndarray:
    """Ids of a text from the ids of its chunks, exactly as if encoded whole.

    After a character that isn't white space the tokenizer always starts anew at
    white space.  At any other join, both chunks are encoded again as one, until
    only joins of the first kind remain.
    """
    out: list[np.ndarray] = []
    for part in parts:
        while out and coder.decode(out[-1][-4:])[-1:].isspace():
            part = coder.encode(coder.decode(np.concatenate([out.pop(), part])))
        out.append(part)
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def _assemble(content):
    def run(batches):
        coder = _tokenizer(content.value)
        for batch in batches:
            ids = [join_chunks(coder, [unpack(p["ids"], "<u4")[0] for p in doc]).tobytes() for doc in batch.column("parts").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary())], schema=_IDS)

    return run


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Content of a tokenizer file on any file system that Spark reads, or this machine."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first().value


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers).

    ``tokenizer`` is the path of a byte-level BPE file.  ``docs`` has an integer
    ``doc_id`` and ``text``; null texts count as empty and have no ids.
    Rows that repeat a ``doc_id`` must have the same text and give one row
    together; null ids are replaced as in :func:`~wordloom.llm.documents.with_ids`.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer))
    texts = with_ids(docs.select("doc_id", "text"))
    repeated = spark.sparkContext.broadcast(repeated_keys(texts, _batch_keys))
    alone = texts.mapInArrow(_encode_alone(content, repeated), "doc_id long, ids binary")

    pieces = texts.mapInArrow(_cut_shared(content, repeated), "digest binary, chunk string, ids binary, places array<struct<doc_id: long, pos: int>>")
    pieces = stored(pieces, "text-pieces")
    shared = pieces.where("digest IS NOT NULL")
    once = shared.groupBy("digest").agg(F.first("chunk").alias("chunk")).mapInArrow(_encode_chunks(content), "digest binary, ids binary")
    places = shared.select("digest", F.explode("places").alias("place")).select("digest", "place.*").distinct()
    between = pieces.where("digest IS NULL").select(F.explode("places").alias("place"), "ids").select("place.*", "ids")
    parts = places.join(once, "digest").select("doc_id", "pos", "ids").union(between)
    parts = parts.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("pos", "ids"))).alias("parts"))
    empty = texts.where("text IS NULL OR text = ''").select("doc_id", F.lit(b"").alias("ids")).distinct()
    return alone.union(parts.mapInArrow(_assemble(content), "doc_id long, ids binary")).union(empty)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (with binary ``ids`` as :func:`encode` returns) and its ``text``."""
    spark = encoded.sparkSession
    content = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer))
    encoded = encoded.drop("text")

    def run(batches):
        coder = _tokenizer(content.value)
        for batch in batches:
            texts = [coder.decode(np.frombuffer(i or b"", "<u4")) for i in batch.column("ids").to_pylist()]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema), "text string"]))


def tokenizer_path() -> str:
    """The default tokenizer file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = tokenizer_path()
    both = decode(encode(read_table(spark, tables_dir, "documents"), path), path)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
