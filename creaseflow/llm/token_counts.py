"""Token counts that follow edits without encoding a document anew.

A document is split into pre-tokens, the stretches a byte-level tokenizer encodes
one by one.  Their token counts, by groups, are the leaves of a segment tree whose
root is the document's count.  An edit re-splits only the pre-tokens it
touches, with one on either side as context, up to where the old boundaries fit
again; those leaves change and the sums above them follow.

``REDACTIONS`` are edits every corpus needs: personal data and keys are replaced
by placeholders, and the counts after it come from the same trees.

Defined results: a null text counts as empty and has no tokens; a text without
matches keeps its count; rows are judged one by one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creaseflow.llm.tokens import encoder, tokenizer_path

# The split pattern of the byte-level tokenizer.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# What is replaced, and by what: e-mail addresses, long keys, card and telephone numbers.
REDACTIONS = (
    (r"[\w.+-]+@[\w-]+\.[\w.-]*\w", "[email]"),
    (r"\b(?=[A-Za-z_]*\d)[A-Za-z0-9_]{20,}\b", "[key]"),
    (r"\+?\d(?:[ ()-]{0,2}\d){7,17}", "[number]"),
)

Edit = tuple[int, int, str]


def _cut(text: str, starts: list[int]) -> list[str]:
    """The stretches of ``text`` that begin at ``starts``."""
    return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)], strict=False)]


class CountedText:
    """A text with a segment tree over its pre-tokens' counts.

    Leaves are groups of ``GROUP`` pre-tokens; an edit replaces leaves and adds the
    difference to their ancestors.
    """

    GROUP = 32

    def __init__(self, text: str, count) -> None:
        self.text, self.count = text, count
        self.starts = [m.start() for m in PRE_TOKEN.finditer(text)]
        counts = count(_cut(text, self.starts))
        self.counts = counts
        leaves = [sum(counts[i : i + self.GROUP]) for i in range(0, len(counts), self.GROUP)] or [0]
        self.width = 1 << (len(leaves) - 1).bit_length()
        self.tree = [0] * self.width + leaves + [0] * (self.width - len(leaves))
        for i in range(self.width - 1, 0, -1):
            self.tree[i] = self.tree[2 * i] + self.tree[2 * i + 1]

    @property
    def total(self) -> int:
        """Tokens of the whole text."""
        return self.tree[1]

    def _add(self, pre_token: int, change: int) -> None:
        node = self.width + pre_token // self.GROUP
        while node:
            self.tree[node] += change
            node >>= 1

    def apply(self, edits: list[Edit]) -> None:
        """Update the counts for edits (start, end, new text) of the original text, in order and apart."""
        last, i = 0, 0
        while i < len(edits):
            # The pre-token before the touched one may have looked ahead into it.
            first = max(bisect_right(self.starts, max(edits[i][0] - 1, 0)) - 2, last)
            start = self.starts[first] if self.starts else 0
            new, at, j = [], start, i
            while True:
                while j < len(edits) and (j == i or edits[j][0] <= reach):
                    new += [self.text[at : edits[j][0]], edits[j][2]]
                    at, j = edits[j][1], j + 1
                    reach = at + 64
                end = min(reach, len(self.text))
                if j < len(edits):
                    end = min(end, edits[j][0])
                tail = self.text[at:end]
                stretch = "".join(new) + tail
                shift = len(stretch) - (end - start)  # new place = old place - start + shift
                cuts = [m.start() for m in PRE_TOKEN.finditer(stretch)]
                fits = self._fit(cuts, len(stretch) - len(tail), start - shift, end)
                if fits is not None or end == len(self.text):
                    break
                reach = reach + 256
            stop, n_old = (len(stretch), len(self.starts)) if fits is None else fits
            cuts = [c for c in cuts if c < stop]
            fresh = sum(self.count(_cut(stretch[:stop], cuts)))
            self._add(min(first, max(len(self.starts) - 1, 0)), fresh)
            for k in range(first, n_old):
                self._add(k, -self.counts[k])
            last, i = n_old, j

    def _fit(self, cuts: list[int], edited: int, back: int, end: int) -> tuple[int, int] | None:
        """The first boundary after the edit that the old text has too, as (new place, old pre-token)."""
        for cut in cuts:
            if cut > edited and cut + back < end - 1:  # the last stretch may go on beyond the end
                n = bisect_left(self.starts, cut + back)
                if n < len(self.starts) and self.starts[n] == cut + back:
                    return cut, n
        return None


def redactions(text: str) -> list[Edit]:
    """The edits that ``REDACTIONS`` make, in order; where two overlap, the first rule's stays."""
    edits: list[Edit] = []
    for pattern, placeholder in REDACTIONS:
        for match in regex.finditer(pattern, text):
            at = bisect_left(edits, (match.start(), match.end(), ""))
            apart = (at == 0 or edits[at - 1][1] <= match.start()) and (at == len(edits) or match.end() <= edits[at][0])
            if apart:
                edits.insert(at, (match.start(), match.end(), placeholder))
    return edits


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_edits`` and ``n_tokens_redacted`` of every whole document."""
    path = tokenizer_path(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = encoder(path).count
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                text = text or ""
                counted, edits = CountedText(text, count), redactions(text)
                before = counted.total
                counted.apply(edits)
                rows.append((doc_id, before, len(edits), counted.total))
            out = pd.DataFrame(rows, columns=["doc_id", "n_tokens", "n_edits", "n_tokens_redacted"])
            yield out.astype({"doc_id": "Int64"})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(run, "doc_id long, n_tokens long, n_edits long, n_tokens_redacted long")
