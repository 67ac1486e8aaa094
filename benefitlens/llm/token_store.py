"""Token ids on disk: one id array with Elias-Fano coded document boundaries.

``write_tokens`` encodes documents in ascending ``doc_id`` order into segments
of some millions of ids. A segment is one row of a Parquet folder, so writing
is atomic and any store that Spark reaches will do:

* ``part``, ``segment``: the segment's place in the order;
* ``doc_ids``: the documents in order (null ids come first);
* ``ids``: all ids of the segment, little-endian, ``id_bytes`` (2 or 4) each;
* ``n_ids``, ``low``, ``high``: the documents' ends in ``ids`` as Elias-Fano
  code: the low bits of each end packed together, the rest as a bit vector in
  which the i-th one stands at (end >> low bits) + i. That takes about
  2 + log2(ids per document) bits a document, and ``EliasFano.select`` finds
  one end without decoding the others.

A null text is empty, and has the end id only. Rows that share a ``doc_id`` are
kept, each as a document of its own, next to each other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

IDS_PER_SEGMENT = 4_000_000
_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 1000
_SCHEMA = ("part int, segment int, doc_ids array<long>, n_ids long, id_bytes int, ids binary, "
           "low binary, high binary")


class EliasFano:
    """A non-decreasing list of numbers up to ``top``, in near minimal space."""

    _STEP = 64                          # bytes of the bit vector between counts

    def __init__(self, n: int, top: int, low: bytes, high: bytes):
        self.n, self.bits = n, self.low_bits(n, top)
        self._low = np.frombuffer(low, np.uint8)
        self._high = np.frombuffer(high, np.uint8)
        ones = np.add.reduceat(np.bitwise_count(self._high), np.arange(0, len(self._high), self._STEP),
                               dtype=np.int64) if len(high) else np.zeros(0, np.int64)
        self._before = np.concatenate([[0], np.cumsum(ones)])

    @staticmethod
    def low_bits(n: int, top: int) -> int:
        return max(0, (top // max(n, 1)).bit_length() - 1)

    @classmethod
    def encode(cls, values: np.ndarray, top: int) -> tuple[bytes, bytes]:
        values = values.astype(np.int64)
        bits = cls.low_bits(len(values), top)
        low = (values[:, None] >> np.arange(bits)) & 1
        high = np.zeros((top >> bits) + len(values) + 1, np.uint8)
        high[(values >> bits) + np.arange(len(values))] = 1
        return np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes()

    def select(self, i: int) -> int:
        """The i-th number, from 0."""
        block = int(np.searchsorted(self._before, i, side="right")) - 1
        first = block * self._STEP
        ones = np.flatnonzero(np.unpackbits(self._high[first:first + self._STEP]))
        high = first * 8 + int(ones[i - self._before[block]]) - i
        at = i * self.bits
        low = np.unpackbits(self._low[at // 8:(at + self.bits + 7) // 8])[at % 8:at % 8 + self.bits]
        return (high << self.bits) | sum(int(b) << k for k, b in enumerate(low))

    def values(self) -> np.ndarray:
        """All numbers."""
        high = np.flatnonzero(np.unpackbits(self._high)) - np.arange(self.n)
        low = np.unpackbits(self._low, count=self.n * self.bits).reshape(self.n, self.bits)
        return (high << self.bits) | (low.astype(np.int64) << np.arange(self.bits)).sum(1, dtype=np.int64)


# Visible ASCII and composed Latin letters: none of them joins its neighbour when letters are composed.
_LATIN = "!-~\u00C0-\u012F\u0131-\u024F"


class WordEncoder:
    """Encodes texts word by word and remembers the words' ids.

    Right for vocabularies that never join text across ASCII white space and
    give white space itself no ids. Latin words are cut by the tokenizer's own
    split pattern first, since many words share their parts, and each part goes straight
    to the tokenizer's model; other words are encoded whole, as composing letters comes
    before folding their case. So are texts that may name a special token, which has an
    id of its own.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = False
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._known: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {}
        self._specials = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"] or {}
        first, *others = steps.get("pretokenizers") or [steps]
        keeps_matches = first.get("type") == "Split" and first.get("invert") and first.get("behavior") == "Removed"
        as_bytes = [(s["type"], s.get("add_prefix_space"), s.get("use_regex")) for s in others] == [("ByteLevel", False, False)]
        # A vocabulary in lower case gives both forms of a letter the same ids.
        letters = regex.findall(f"[{_LATIN}]", "".join(map(chr, range(0x250))))
        normalizer = self.tokenizer.normalizer
        self._folds = normalizer is not None and all(normalizer.normalize_str(c) == c.lower() for c in letters)
        self._latin_text = regex.compile(f"[\\x00-\\x20{_LATIN}]*").fullmatch
        self._latin_word = regex.compile(f"[{_LATIN}]+").fullmatch if self._folds and keeps_matches and as_bytes else lambda word: None
        self._split = regex.compile(first["pattern"]["Regex"]).findall if keeps_matches else None
        self._tokenize = self.tokenizer.model.tokenize
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._byte_letters = {ord(c): to_bytes(c)[0][0] for c in letters}

    def __call__(self, text: str | None) -> bytes:
        """The text's ids as little-endian bytes."""
        text = text or ""
        folded = text.lower()
        data = folded.encode()
        if any(special in data for special in self._specials):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        words = (data if self._folds and self._latin_text(text) else text.encode()).split()
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
            self._parts.clear()
        codes = list(map(self._known.get, words))
        if None in codes:
            others = []
            for word in {w for w, code in zip(words, codes) if code is None}:
                text = word.decode()
                if self._latin_word(text):
                    self._known[word] = b"".join([self._parts.get(p) or self._part(p) for p in self._split(text.lower())])
                else:
                    others.append(text)
            for first in range(0, len(others), _WORDS_PER_CALL):
                self._learn(others[first:first + _WORDS_PER_CALL])
            codes = map(self._known.__getitem__, words)
        return b"".join(codes)

    def _part(self, part: str) -> bytes:
        """Encode a part of a Latin word in lower case."""
        found = self._tokenize(part if part.isascii() else part.translate(self._byte_letters))
        ids = self._parts[part] = b"".join([t.id.to_bytes(self.dtype.itemsize, "little") for t in found])
        return ids

    def _learn(self, words: list[str]) -> None:
        """Encode many words in one call, and tell their ids apart by where they start."""
        coded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        firsts = np.cumsum([0] + [len(w) + 1 for w in words])
        places = np.fromiter((start for start, _ in coded.offsets), np.int64, len(coded.offsets))
        cuts = np.searchsorted(places, firsts) * self.dtype.itemsize
        ids = np.array(coded.ids, self.dtype).tobytes()
        for word, a, b in zip(words, cuts.tolist(), cuts[1:].tolist()):
            self._known[word.encode()] = ids[a:b]


_encoders: dict[str, WordEncoder] = {}


def _pack(tokenizer: str, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
        width, part = encode.dtype.itemsize, TaskContext.get().partitionId()
        end = np.array(end_id, encode.dtype).tobytes()
        docs, ids, ends, n, segment = [], [], [], 0, 0

        def row() -> pa.RecordBatch:
            low, high = EliasFano.encode(np.array(ends), n)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                "doc_ids": pa.array([docs], pa.list_(pa.int64())), "n_ids": pa.array([n], pa.int64()),
                "id_bytes": pa.array([width], pa.int32()), "ids": pa.array([b"".join(ids)], pa.binary()),
                "low": pa.array([low], pa.binary()), "high": pa.array([high], pa.binary())})

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                coded = encode(text.as_py()) + end
                docs.append(doc)
                ids.append(coded)
                n += len(coded) // width
                ends.append(n)
                if n >= IDS_PER_SEGMENT:
                    yield row()
                    docs, ids, ends, n, segment = [], [], [], 0, segment + 1
        if docs:
            yield row()
    return pack


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``doc_id, text`` with a ``tokenizers`` file and write the segments to ``path``."""
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(_pack(tokenizer, end_id), _SCHEMA).write.parquet(path)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            x = {name: batch[name][row].as_py() for name in batch.schema.names}
            ends = EliasFano(len(x["doc_ids"]), x["n_ids"], x["low"], x["high"]).values()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(x["ids"], f"<u{x['id_bytes']}")
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(ends), x["part"], np.int32)),
                "segment": pa.array(np.full(len(ends), x["segment"], np.int32)),
                "doc_id": pa.array(x["doc_ids"], pa.int64()), "start": pa.array(starts),
                "n_tokens": pa.array(ends - starts),
                "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary())})


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids`` (little-endian, 4 bytes each) and their ``ids_crc32``."""
    stored = spark.read.parquet(path)
    order = Window.orderBy("part", "segment")       # one row for some million ids
    before = stored.select("part", "segment", (F.sum("n_ids").over(order) - F.col("n_ids")).alias("before"))
    docs = stored.mapInArrow(_unpack, "part int, segment int, doc_id long, start long, n_tokens long, ids binary")
    return (docs.withColumn("ids_crc32", F.crc32("ids")).join(before, ["part", "segment"])
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids", "ids_crc32"))
