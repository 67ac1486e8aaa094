"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers encode a text; where tokens of both end at the same byte, the text is
cut, and the tokens between two cuts form a group. The two tokens that end at a cut
are linked. Links are counted over all documents, which shows how well each one holds.

The spans that the libraries report are coarse cuts: character offsets on one side,
byte spans on the other. They cannot place tokens inside a character, which share its
span, or byte-fallback tokens, whose span is empty. Those ends are found from the
tokens' own bytes, counted on from the last end that is certain.

Neither vocabulary joins text across a space that follows another character than a
space, so each distinct stretch between such spaces is aligned once and remembered.

A linked token's bytes end with those of its partner or the other way round. So there
are at most as many kinds of links as both vocabularies have bytes, whatever the size
of the corpus, and the table of their counts fits every task.

Null and empty texts have no tokens, nor do texts that a tokenizer does not give back
byte by byte. Rows with the same ``doc_id`` are kept as they are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.llm.common import materialize

_REMEMBERED = 250_000
_DOCS_AT_ONCE = 256
_CHARACTERS_AT_ONCE = 1 << 16
_STRETCH = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
_IRREGULAR = re.compile(r"^ |\s | \Z")
_ALIGNED = "doc_id long, n_a long, n_b long, groups string, links binary"

Alignment = tuple[int, int, str, bytes]     # numbers of tokens, groups, links


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    bytes are themselves, the others follow from U+0100 on."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2)


def byte_ends(ends: np.ndarray, certain: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends: as reported where ``certain``, else counted on by ``sizes``."""
    last = np.maximum.accumulate(np.where(certain, np.arange(len(ends)), -1))
    total = np.cumsum(sizes)
    return np.where(last < 0, total, ends[last] + total - total[last])


class Aligner:
    """Aligns a byte-level tokenizer (a) with a SentencePiece model (b)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        value = _byte_values()
        self.bytes_a = [bytes(value[c] for c in self.a.id_to_token(i)) if all(c in value for c in self.a.id_to_token(i)) else b""
                        for i in range(self.a.get_vocab_size())]
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in x]) for x in (self.bytes_a, self.bytes_b))
        # Every id as written before another of its side, at the end of side a, and at the end of a group.
        self.ids = max(len(self.bytes_a), len(self.bytes_b))
        self.written = [f"{i}{after}" for after in ",|;" for i in range(self.ids)]
        self.widths = np.array([len(t) for t in self.written])
        self.code = code_type(len(self.bytes_a), len(self.bytes_b))
        self._recent: dict[str, Alignment | None] = {}
        self._older: dict[str, Alignment | None] = {}

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends on both sides of a space and ``text``, if both give it back."""
        data = f" {text}".encode()
        coded = self.a.encode(f" {text}", add_special_tokens=False)
        pieces = self.b.encode(text, return_type="offset_mapping", return_bytes=True)
        ids_a, ids_b = coded.ids, pieces["ids"]
        if any(b"".join(map(table.__getitem__, ids)) != data for table, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b))):
            return None
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        spans = _spans(coded.offsets)
        # A character's first byte is any but 10xxxxxx; its end is where the next one starts.
        starts = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        whole = np.append(spans[1:, 0] >= spans[:-1, 1], True)
        ends_a = byte_ends(starts[spans[:, 1]], whole, self.sizes_a[ids_a])
        spans = _spans(pieces["offsets"])
        ends_b = byte_ends(spans[:, 1] + 1, spans[:, 1] > spans[:, 0], self.sizes_b[ids_b])
        return ids_a, ends_a, ids_b, ends_b

    def _learn(self, stretches: list[str]) -> None:
        """Align many stretches in one call."""
        tokens = self._tokens(" ".join(stretches))
        bounds = np.cumsum([len(s.encode()) + 1 for s in stretches])
        if tokens is None:
            if len(stretches) == 1:
                self._recent[stretches[0]] = None
            else:
                for stretch in stretches:
                    self._learn([stretch])
            return
        ids_a, ends_a, ids_b, ends_b = tokens
        cuts, to_a, to_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        links = (ids_a[to_a].astype(self.code) * self.code.type(len(self.bytes_b)) + ids_b[to_b].astype(self.code)).tobytes()
        written, ends = self._write(ids_a, to_a, ids_b, to_b)
        # Places of each stretch in the cuts, the tokens of both sides, the links and the written groups.
        last = np.searchsorted(cuts, bounds)
        places = np.stack([to_a[last] + 1, to_b[last] + 1, (last + 1) * self.code.itemsize, ends[last]], axis=1).tolist()
        a = b = link = at = 0
        for stretch, (next_a, next_b, next_link, end) in zip(stretches, places):
            self._recent[stretch] = (next_a - a, next_b - b, written[at:end - 1], links[link:next_link])
            a, b, link, at = next_a, next_b, next_link, end

    def _write(self, ids_a: np.ndarray, to_a: np.ndarray, ids_b: np.ndarray, to_b: np.ndarray) -> tuple[str, np.ndarray]:
        """All groups as ``a1,a2|b1;``, and where each one ends; ``to_a`` and ``to_b`` are their last tokens."""
        in_a, in_b = np.diff(to_a, prepend=-1), np.diff(to_b, prepend=-1)
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.repeat(to_b + 1 - in_b, in_a)] = ids_a
        order[np.arange(len(ids_b)) + np.repeat(to_a + 1, in_b)] = ids_b
        order[to_a + to_b + 1 - in_b] += self.ids
        order[to_a + to_b + 1] += 2 * self.ids
        return "".join(map(self.written.__getitem__, order.tolist())), np.cumsum(self.widths[order])[to_a + to_b + 1]

    def _remember(self, stretches: set[str]) -> None:
        if len(self._recent) > _REMEMBERED:
            self._older, self._recent = self._recent, {}
        new, size = [], 0
        for stretch in sorted(stretches - self._recent.keys()):
            if stretch in self._older:
                self._recent[stretch] = self._older[stretch]
            elif stretch[-1].isspace():                     # would join the space of the next one
                self._learn([stretch])
            else:
                new.append(stretch)
                size += len(stretch)
                if size > _CHARACTERS_AT_ONCE:
                    self._learn(new)
                    new, size = [], 0
        if new:
            self._learn(new)

    def __call__(self, texts: list[str | None]) -> Iterator[Alignment]:
        """The alignment of every text with a space before it."""
        # Each stretch is remembered without the space that it starts with.
        cut = [[s[1:] for s in _STRETCH.split(f" {t}")] if _IRREGULAR.search(t) else t.split(" ") if t else []
               for t in (t or "" for t in texts)]
        self._remember({s for stretches in cut for s in stretches})
        for stretches in cut:
            found = [self._recent[s] for s in stretches]
            if not found or None in found:
                yield 0, 0, "", b""
            else:
                n_a, n_b, groups, links = zip(*found)
                yield sum(n_a), sum(n_b), ";".join(groups), b"".join(links)


def code_type(size_a: int, size_b: int) -> np.dtype:
    """The number type of links, which are ``a * size_b + b``."""
    return np.dtype("<u4" if size_a * size_b <= 1 << 32 else "<u8")


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(path_a: str, path_b: str) -> Aligner:
    if (path_a, path_b) not in _aligners:
        _aligners[path_a, path_b] = Aligner(path_a, path_b)
    return _aligners[path_a, path_b]


def align(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``doc_id, n_a, n_b``, the ``groups`` as ``a1,a2|b1;a3|b2,b3`` in ids, and packed ``links``."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align_texts = _aligner(path_a, path_b)
        for batch in batches:
            for first in range(0, batch.num_rows, _DOCS_AT_ONCE):
                some = batch.slice(first, _DOCS_AT_ONCE)
                n_a, n_b, groups, links = zip(*align_texts(some["text"].to_pylist()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": some["doc_id"], "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()),
                    "groups": pa.array(groups, pa.string()), "links": pa.array(links, pa.binary())})
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(aligned, _ALIGNED)


def count_links(aligned: DataFrame, code: np.dtype) -> pa.Table:
    """How often each kind of link occurs, as ``link, n`` in order of ``link``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 16 * _DOCS_AT_ONCE):
                some = b"".join(batch["links"][first:first + 16 * _DOCS_AT_ONCE].to_pylist())
                links, n = np.unique(np.frombuffer(some, code), return_counts=True)
                yield pa.RecordBatch.from_pydict({"link": links.astype(np.int64), "n": n.astype(np.int64)})
    return (aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
            .toArrow().sort_by("link"))


def score_alignments(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Each document's alignment with how common its links are in all documents.

    ``n_links``; ``n_best``, the links that are their b token's most frequent one; and
    ``count_sum`` over links. ``groups_sha256`` digests the groups, '' without tokens.
    """
    aligner = _aligner(path_a, path_b)
    code, size_b = aligner.code, len(aligner.bytes_b)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(align(docs, path_a, path_b).select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"),
                          "aligned tokens")
    counted = count_links(aligned, code)
    kinds, counts = counted["link"].to_numpy(), counted["n"].to_numpy()
    most = np.zeros(size_b, np.int64)
    np.maximum.at(most, kinds % size_b, counts)
    is_best = counts == most[kinds % size_b]
    kinds = kinds.astype(code)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for links in batch["links"]:
                at = np.searchsorted(kinds, np.frombuffer(links.as_buffer(), code))
                rows.append((len(at), int(is_best[at].sum()), int(counts[at].sum())))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch[c] for c in ("doc_id", "n_a", "n_b", "groups_sha256")] + [pa.array(c, pa.int64()) for c in columns],
                ["doc_id", "n_a", "n_b", "groups_sha256", "n_links", "n_best", "count_sum"])
    return aligned.mapInArrow(score, "doc_id long, n_a long, n_b long, groups_sha256 string, n_links long, n_best long, "
                                     "count_sum long")
