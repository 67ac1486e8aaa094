"""Word-by-word encoding against the tokenizer on whole texts."""

from __future__ import annotations

import random

import numpy as np

from benefitlens.llm.common import tokenizer_path
from benefitlens.llm.token_store import WordEncoder


def test_random_texts_get_the_ids_of_the_tokenizer():
    rng, encode = random.Random(5), WordEncoder(tokenizer_path("word_bpe_49k.json"))
    parts = list("aBT'st re.\"12 \n é̈̌J́日🙂\x1c  İß") + ["'S", "'ll", "Don't", "T̈", "J̌", "<|endoftext|>", "<|ENDOFTEXT|>"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 20)))
        ids = np.frombuffer(encode(text), encode.dtype).tolist()
        assert ids == encode.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_latin_words_share_their_parts():
    encode = WordEncoder(tokenizer_path("word_bpe_49k.json"))
    text = "Été, été. \"ÉTÉ\""
    assert np.frombuffer(encode(text), encode.dtype).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids
    assert set(encode._parts) == {"été", ",", ".", '"'}
