"""Texts with any white space get the ids that one plain encoding gives."""

import numpy as np
from tokenizers import Tokenizer

from creaseflow.llm.tokens import WordEncoder, tokenizer_path


def test_white_space_of_all_kinds():
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path()), WordEncoder(tokenizer_path())
    draw = np.random.default_rng(1)
    parts = [" ", " ", " ", "\u00a0", "\n", "\t", "\r\n", "\u2003", "\u3000", "\x1c", "\x85", "a", "b1", "word", "'s", ".", "\u00e9"]
    texts = ["see <|endoftext|> here", "<|endoftext|>", "x<|endoftext|>y z", "a \u00a0 \u00a0 b", "a\n \n b", "a \n b\n c", *("".join(draw.choice(parts, 12)) for _ in range(20_000))]
    got = [np.frombuffer(x, "<u2").tolist() for x in encoder.encode(texts)]
    expected = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, got, expected, strict=True) if a != b] == []
