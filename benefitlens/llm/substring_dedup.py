"""Exact removal of word sequences that repeat across documents.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. Windows are
shuffled by hash, and each one is owned by the document with the smallest id
that holds it; in every other document it is a repeat. Overlapping repeats of a
document merge into maximal intervals of words, which are removed.

Windows travel packed: one row carries the hashes that one block of texts has
for one group, about ten bytes a window. Repeats go back packed too, one row for a
group and a section of the documents, and are then sorted out by document. There
are as many groups and sections as the texts have stretches of ``GROUP_BYTES``, so
a task's share does not grow with the corpus. A pair of different windows has the
same hash with odds of about 2**-64.

Null and empty texts have no words. Rows with the same ``doc_id`` count as one
document: they lose the same words to smaller ids and none to each other. Null
ids rank after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benefitlens.llm.common import materialize
from benefitlens.llm.wordhash import HashedWords, mix, split_words, word_blocks

WIDTH = 13
GROUP_BYTES = 1 << 24
_LAST_ID = np.iinfo(np.int64).max       # stands for null
_RESULT = ("doc_id long, n_words long, n_removed long, "
           "removed array<struct<start: long, end: long>>, kept_text string")


def _binary(data: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Rows of bytes: ``data`` cut at the item numbers ``cuts``."""
    offsets = (cuts * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(_LAST_ID).to_numpy(zero_copy_only=False).astype(np.int64)


def _grouped_windows(width: int, groups: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _ids(batch["doc_id"])
            texts = (split_words(t.as_py()) for t in batch["text"])
            for pieces, words in word_blocks(texts, width - 1):
                hashes = HashedWords(words).windows(width)
                inside = np.zeros(len(hashes), bool)
                owners = np.zeros(len(hashes), np.int64)
                for number, _, at, n in pieces:
                    inside[at:at + max(0, n - width + 1)] = True
                    owners[at:at + n] = ids[number]
                hashes, owners = hashes[inside], owners[inside]
                if not len(hashes):
                    continue
                group = (hashes % np.uint64(groups)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                group, hashes, owners = group[order], hashes[order], owners[order]
                first = owners.min()
                span = int(owners.max()) - int(first)
                kind = next(k for k in ("<u2", "<u4", "<u8") if span < 1 << 8 * int(k[2]))
                cuts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
                yield pa.RecordBatch.from_pydict({
                    "group": pa.array(group[cuts[:-1]]),
                    "first": pa.array(np.full(len(cuts) - 1, first)),
                    "owners": _binary((owners - first).astype(kind), cuts),
                    "hashes": _binary(hashes, cuts)})
    return windows


def _section(owners: np.ndarray, sections: int) -> np.ndarray:
    return (mix(owners.astype(np.uint64)) % np.uint64(sections)).astype(np.int64)


def _repeats(sections: int):
    def repeats(table: pa.Table) -> pa.Table:
        """The windows of one group that a smaller id holds too, by section of documents."""
        hashes, owners = _repeated(table)
        section = _section(owners, sections)
        order = np.argsort(section, kind="stable")
        section, hashes, owners = section[order], hashes[order], owners[order]
        cuts = np.append(np.flatnonzero(np.diff(section, prepend=-1)), len(section))
        return pa.table({"section": pa.array(section[cuts[:-1]]), "owners": _binary(owners, cuts), "hashes": _binary(hashes, cuts)})
    return repeats


def _by_document(table: pa.Table) -> pa.Table:
    """One section's repeats as one row a document."""
    owners, hashes = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])
                      for name, kind in (("owners", "<i8"), ("hashes", "<u8")))
    order = np.argsort(owners, kind="stable")
    owners, hashes = owners[order], hashes[order]
    cuts = np.append(np.flatnonzero(np.diff(owners, prepend=~owners[:1])), len(owners))
    return pa.table({"owner": pa.array(owners[cuts[:-1]]), "repeats": _binary(hashes, cuts)})


def _repeated(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and documents of the windows that a smaller id holds too."""
    hashes = np.concatenate([np.frombuffer(h.as_buffer(), "<u8") for h in table["hashes"]])
    owners = np.concatenate([
        np.frombuffer(o.as_buffer(), f"<u{8 * len(o.as_buffer()) // len(h.as_buffer())}").astype(np.int64) + first
        for o, h, first in zip(table["owners"], table["hashes"], table["first"].to_pylist())])
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    smallest = np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.append(starts, len(hashes))))
    again = owners > smallest
    return hashes[again], owners[again]


def _remove(width: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"doc_id": batch["doc_id"], "n_words": [], "n_removed": [], "removed": [], "kept_text": []}
            for text, repeats in zip(batch["text"], batch["repeats"]):
                words = (text.as_py() or "").encode().split()
                spans = _intervals(text.as_py(), np.frombuffer(repeats.as_buffer(), "<u8"), width) if repeats.is_valid else []
                kept, at = [], 0
                for start, end in spans:
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                rows["n_words"].append(len(words))
                rows["n_removed"].append(len(words) - len(kept))
                rows["removed"].append([{"start": a, "end": b} for a, b in spans])
                rows["kept_text"].append(b" ".join(kept).decode())
            kinds = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string(),
                     "removed": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))}
            yield pa.RecordBatch.from_pydict({k: pa.array(v, kinds[k]) if k in kinds else v for k, v in rows.items()})
    return remove


def _intervals(text: str, repeats: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Maximal stretches of words that the windows with these hashes cover."""
    starts = [np.zeros(0, np.int64)]
    for pieces, words in word_blocks([split_words(text)], width - 1):
        again = np.isin(HashedWords(words).windows(width), repeats)
        starts += [first + np.flatnonzero(again[at:at + max(0, n - width + 1)]) for _, first, at, n in pieces]
    starts = np.concatenate(starts)
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > width)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(),
                    (starts[np.append(breaks, len(starts) - 1)] + width).tolist()))


def remove_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word intervals and the
    ``kept_text`` (kept words joined by single spaces) of every row of ``docs``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES)
    windows = texts.mapInArrow(_grouped_windows(width, groups),
                               "group int, first long, owners binary, hashes binary").repartition(groups, "group")
    repeats = materialize(windows.groupBy("group").applyInArrow(
        _repeats(size // GROUP_BYTES + 1), "section long, owners binary, hashes binary"), "repeated windows")
    by_doc = repeats.groupBy("section").applyInArrow(_by_document, "owner long, repeats binary")
    return (texts.join(by_doc, F.coalesce("doc_id", F.lit(int(_LAST_ID))) == F.col("owner"), "left")
            .select("doc_id", "text", "repeats").mapInArrow(_remove(width), _RESULT))
