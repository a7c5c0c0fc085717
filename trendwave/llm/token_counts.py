"""Keep token counts of documents current while they are edited.

A text is split into pre-tokens, which are encoded independently.  Runs of pre-tokens
are the leaves of a segment tree whose nodes hold the sums of characters and tokens.
An edit finds its leaf by character sums, encodes again from the leaf that the text
just before the edit lies in until a new boundary falls on an old leaf's start, and
updates the sums above.  From there on the text splits as before, because a
pre-token depends on nothing before it.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from trendwave.llm.batches import text_slices

#: How the vocabulary's pre-tokens are split.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pre-tokens in a leaf of a new tree.
LEAF = 64
#: Characters after a pre-token's end that can decide where it ends.
AHEAD = 2
#: Distinct pre-tokens whose counts a worker process remembers before it starts afresh.
REMEMBERED = 1 << 20


class Counter(dict):
    """Number of tokens of each pre-token, encoded when first asked for."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[piece] = count = len(self._encoding.encode_ordinary(piece))
        return count


@functools.cache
def counter(path: str) -> Counter:
    """One counter per worker process and vocabulary file, shared by the tasks that run there."""
    return Counter(path)


class TokenTree:
    """A text with a segment tree of character and token sums.

    Node 1 is the root and node ``n`` has the children ``2n`` and ``2n + 1``.
    """

    def __init__(self, text: str, count: Counter):
        self.text, self._count, self.encoded = text, count, 0
        pieces = SPLIT.findall(text)
        leaves = [pieces[i:i + LEAF] for i in range(0, len(pieces), LEAF)] or [[]]
        self._size = 1 << (len(leaves) - 1).bit_length()
        self._chars, self._tokens = [0] * (2 * self._size), [0] * (2 * self._size)
        for i, leaf in enumerate(leaves, self._size):
            self._chars[i], self._tokens[i] = sum(map(len, leaf)), sum(map(count.__getitem__, leaf))
        for i in range(self._size - 1, 0, -1):
            self._sum(i)

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    def _sum(self, node: int) -> None:
        for sums in (self._chars, self._tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's start."""
        node, start = 1, 0
        while node < self._size:
            node *= 2
            if at >= start + self._chars[node] and self._chars[node + 1]:
                start += self._chars[node]
                node += 1
        return node, start

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` on; places beyond the text mean its end."""
        at = min(max(at, 0), len(self.text))
        removed = min(max(removed, 0), len(self.text) - at)
        first, start = self._find(max(at - AHEAD, 0))
        last, end = first, start + self._chars[first]
        self.text = self.text[:at] + inserted + self.text[at + removed:]
        shift, pieces, place = len(inserted) - removed, [], start
        for found in SPLIT.finditer(self.text, start):
            while last + 1 < 2 * self._size and (end < at + removed or end + shift < place):
                last += 1
                end += self._chars[last]
            if place == end + shift and end >= at + removed and place >= at + len(inserted):
                break
            pieces.append(found[0])
            place = found.end()
        else:  # the rest of the text was encoded
            last = 2 * self._size - 1
        self.encoded += place - start
        leaves = range(first, last + 1)
        share = -(-len(pieces) // len(leaves)) if pieces else 1
        for k, leaf in enumerate(leaves):
            own = pieces[k * share:(k + 1) * share]
            self._chars[leaf], self._tokens[leaf] = sum(map(len, own)), sum(map(self._count.__getitem__, own))
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2


def count_edited(docs: DataFrame, vocabulary: str | None = None, key: str = "doc_id", text: str = "text", edits: str = "edits") -> DataFrame:
    """Token counts before and after edits: ``key``, ``n_tokens``, ``n_tokens_edited``,
    ``n_chars_encoded`` (characters encoded again) and ``edited`` (the new text).

    ``edits`` is an array of ``at``, ``removed`` (characters) and ``inserted``
    (text), applied in order.  A null or empty text has no tokens; null edits, and
    nulls within one, change nothing.  Repeated rows are counted as they come,
    other columns are not read, and an empty table gives an empty result.
    ``vocabulary`` is a rank file, by default ``byte_bpe_50k.tiktoken`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(path)
        for part in text_slices(batches, text):
            rows = []
            for body, changes in zip(part.column(text).to_pylist(), part.column(edits).to_pylist(), strict=True):
                tree = TokenTree(body or "", count)
                before = tree.tokens
                for e in changes or []:
                    if e:
                        tree.edit(e["at"] or 0, e["removed"] or 0, e["inserted"] or "")
                rows.append((before, tree.tokens, tree.encoded, tree.text))
            yield pa.record_batch([part.column(key), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(),) * 3 + (pa.string(),), strict=True))],
                                  names=[key, "n_tokens", "n_tokens_edited", "n_chars_encoded", "edited"])

    own = docs.select(key, text, edits)
    return own.mapInArrow(run, f"`{key}` {own.schema[key].dataType.simpleString()}, n_tokens long, n_tokens_edited long, n_chars_encoded long, edited string")
