"""Alignment of two tokenizers against plain loops over their tokens."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from benefitlens.llm.common import tokenizer_path
from benefitlens.llm.token_alignment import Aligner, byte_ends, score_alignments

PATHS = (tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def aligner() -> Aligner:
    return Aligner(*PATHS)


class Plain:
    """Encodes a whole text at once and walks along both token lists."""

    def __init__(self, aligner: Aligner):
        self.a, self.b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
        self.a.encode_special_tokens = True
        self.bytes_a, self.bytes_b = aligner.bytes_a, aligner.bytes_b

    def __call__(self, text: str | None) -> tuple[int, int, list]:
        if not text:
            return 0, 0, []
        a, b = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        if b"".join(self.bytes_b[i] for i in b) != f" {text}".encode():
            return 0, 0, []
        groups, own, other, i, j, at_a, at_b = [], [], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at_a <= at_b and i < len(a):
                own.append(a[i])
                at_a += len(self.bytes_a[a[i]])
                i += 1
            else:
                other.append(b[j])
                at_b += len(self.bytes_b[b[j]])
                j += 1
            if at_a == at_b:
                groups.append((own, other))
                own, other = [], []
        return len(a), len(b), groups


def _written(groups: list) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def test_random_texts_align_as_whole_texts_do(aligner):
    rng, plain = random.Random(11), Plain(aligner)
    parts = list("ab  \n\t.'s1é日🙂́<|>\x1c\x00\u0085T") + ["  ", "don't", "<s>", "<|endoftext|>", " the", "\r\n", "▁"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(4000)]
    for text, (n_a, n_b, groups, links) in zip(texts, aligner(texts)):
        want = plain(text)
        assert (n_a, n_b, groups) == (want[0], want[1], _written(want[2])), repr(text)
        assert len(links) == len(want[2]) * aligner.code.itemsize


def test_ends_inside_a_character_are_counted_on():
    ends, certain, sizes = np.array([2, 6, 6, 6, 7]), np.array([True, False, False, True, True]), np.array([2, 1, 2, 1, 1])
    assert byte_ends(ends, certain, sizes).tolist() == [2, 3, 5, 6, 7]


def test_groups_are_written_with_their_ends(aligner):
    written, ends = aligner._write(np.array([7, 300, 5]), np.array([1, 2]), np.array([40, 6, 31000]), np.array([0, 2]))
    assert written == "7,300|40;5|6,31000;"
    assert ends.tolist() == [9, 19]


def test_links_are_counted_over_all_documents(spark, aligner):
    rows = [(1, "a common text"), (2, "a common text"), (3, None), (4, ""), (5, "日本 text " * 3000), (6, "with ▁ inside"), (6, "twice")]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, links int").repartition(3)
    plain = Plain(aligner)
    found = [(i, *plain(t)) for i, t in rows]
    counts = Counter((a[-1], b[-1]) for *_, groups in found for a, b in groups)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    want = sorted((i, n_a, n_b, len(groups), sum(counts[a[-1], b[-1]] == most[b[-1]] for a, b in groups),
                   sum(counts[a[-1], b[-1]] for a, b in groups)) for i, n_a, n_b, groups in found)
    got = score_alignments(df, *PATHS).select("doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum")
    assert sorted(map(tuple, got.collect())) == want
    assert score_alignments(df.where("false"), *PATHS).count() == 0
