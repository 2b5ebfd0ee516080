"""Encoding whole texts with a tokenizer file, fast enough for a corpus.

The tokenizer splits a text before every space that stands between two other
characters, so such pieces can be encoded alone.  ``WordEncoder`` keeps the ids
of the pieces it has seen and hands only new ones to the tokenizers library;
texts in which a space stands inside a run of white space, or at either end, are
encoded whole, since tokens may reach across it.  So are texts that spell out a special
token, which gets its own id as in any plain encoding.
"""

from __future__ import annotations

import gc
import os
import re
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces a worker remembers before it forgets half of them; bounds its memory, not its results.
MAX_PIECES = 600_000
#: Texts that are split at a time.
BATCH = 256
#: A space between other white space (no-break spaces, line ends, ...): no piece begins there.
INNER_SPACE = re.compile(r" (?<=\s )\s")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the tokenizer file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordEncoder:
    """Ids of texts as little-endian unsigned 16-bit bytes, as one plain encoding gives them."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        if size > 1 << 16:
            raise ValueError(f"{path} has {size} ids; 16 bits hold {1 << 16}")
        self.opens_piece = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.pieces: dict[str, bytes] = {}
        self.sizes: dict[str, int] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u2").tobytes() for x in found]

    def _learn(self, new: list[str]) -> None:
        """Encode pieces joined by spaces; each piece's first id is the only one that starts with its space."""
        for i in range(0, len(new), 500):
            part = new[i : i + 500]
            ids = np.array(
                self.tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0].ids, dtype="<u2"
            )
            starts = np.flatnonzero(self.opens_piece[ids])
            if len(starts) != len(part):
                self.pieces.update(zip(part, self._whole([" " + x for x in part]), strict=True))
                continue
            raw, cuts = ids.tobytes(), [*(2 * starts).tolist(), 2 * len(ids)]
            self.pieces.update((x, raw[a:b]) for x, a, b in zip(part, cuts, cuts[1:], strict=False))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        parts = (self._encode(texts[i : i + BATCH]) for i in range(0, len(texts), BATCH))
        return [ids for part in parts for ids in part]

    def _encode(self, texts: list[str | None]) -> list[bytes]:
        paused = gc.isenabled()
        gc.disable()  # millions of small objects and no cycles
        try:
            if len(self.pieces) > MAX_PIECES:
                # The pieces seen first are the most frequent ones, so these stay.
                self.pieces = dict(islice(self.pieces.items(), MAX_PIECES // 2))
            split = [(t or "").split(" ") for t in texts]
            odd = [i for i, words in enumerate(split) if "" in words or INNER_SPACE.search(texts[i]) or any(t in texts[i] for t in self.added)]
            for i in odd:
                split[i] = [""]
            new = set()
            for words in split:
                new.update(words[1:])
            self._learn(list(new.difference(self.pieces)))
            out = self._whole([words[0] for words in split])
            known = self.pieces.__getitem__
            out = [first + b"".join(map(known, words[1:])) for first, words in zip(out, split, strict=True)]
            for i, ids in zip(odd, self._whole([texts[i] or "" for i in odd]), strict=True):
                out[i] = ids
            return out
        finally:
            if paused:
                gc.enable()

    def count(self, pre_tokens: list[str]) -> list[int]:
        """The number of ids of each pre-token."""
        if len(self.sizes) > MAX_PIECES:
            self.sizes = {}
        new = list(set(pre_tokens).difference(self.sizes))
        if new:
            self.sizes.update(zip(new, (len(x) // 2 for x in self._whole(new)), strict=True))
        return list(map(self.sizes.__getitem__, pre_tokens))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
