"""Counts unigram tokens of texts with one trie for all distinct words.

A unigram tokenizer splits a pre-token into the pieces with the best total score.
The best score of a prefix doesn't depend on what follows, so distinct pre-tokens
are put into a trie and each shared prefix is scored once; the node at which a
pre-token ends holds its number of tokens.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.llm.text_arrays import range_hashes, with_text_columns

#: Splits text into words with their leading space, numbers, marks and white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A task forgets the words it has counted when it knows more than this many.
MAX_KNOWN = 500_000


def load_scores(path: str) -> dict[bytes, float]:
    """Piece scores from a file of base64 pieces and ranks, one pair per line.

    Ranks order the pieces by frequency, so the score of rank r is the log
    probability that Zipf's law gives it.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    norm = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(r + 1) - norm for piece, r in ranks.items()}


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all parts in a row, and where each part starts and ends."""
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate(([0], ends[:-1])).astype(np.int64), ends


class Pieces:
    """Scores of the pieces of a vocabulary, looked up by the hash of their bytes."""

    def __init__(self, scores: dict[bytes, float]):
        data, starts, ends = _joined(list(scores))
        hashes = range_hashes(data)(starts, ends) if scores else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.scores = np.fromiter(scores.values(), np.float64, len(scores))[order]
        self.longest = max(map(len, scores), default=1)
        self.worst = min(scores.values(), default=0.0) - 10
        self._likely = np.zeros(1 << 20, bool)
        self._likely[self.hashes >> np.uint64(44)] = True

    def score(self, hashes: np.ndarray) -> np.ndarray:
        """The score of each piece, minus infinity where there is none."""
        out = np.full(hashes.size, -np.inf)
        likely = np.flatnonzero(self._likely[hashes >> np.uint64(44)])
        wanted = hashes.ravel()[likely]
        if len(wanted):
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            out[likely] = np.where(self.hashes[at] == wanted, self.scores[at], -np.inf)
        return out.reshape(hashes.shape)


def count_tokens(words: Iterable[str], pieces: Pieces) -> dict[str, int]:
    """The number of tokens of each distinct word.

    Words in order of their bytes form a trie: neighbours that agree up to a depth
    share its node there. All nodes of one depth are scored together, each once,
    from the best scores of the shorter prefixes. A byte without a piece of its own
    counts as one token of low score.
    """
    ordered = sorted(set(words))
    if not ordered:
        return {}
    data, starts, ends = _joined([word.encode() for word in ordered])
    hashes = range_hashes(data)
    # The word at place i keeps the values of its prefix of length d at first[i] + d.
    first = starts + np.arange(len(starts))
    best, tokens = np.zeros(len(data) + len(starts)), np.zeros(len(data) + len(starts), np.int64)
    alive, depth = np.arange(len(starts)), 0
    while len(alive):
        depth += 1
        prefix = hashes(starts[alive], starts[alive] + depth)
        new = np.concatenate(([True], prefix[1:] != prefix[:-1]))
        node = alive[new]
        # One row for each place at which the last piece can begin.
        cuts = np.arange(max(0, depth - pieces.longest), depth)[:, None]
        score = pieces.score(hashes(starts[node] + cuts, starts[node] + depth))
        score[-1] = np.maximum(score[-1], pieces.worst)
        score += best[first[node] + cuts]
        last = score.argmax(axis=0)
        of = np.cumsum(new) - 1
        best[first[alive] + depth] = score[last, np.arange(len(node))][of]
        tokens[first[alive] + depth] = (tokens[first[node] + cuts[last, 0]] + 1)[of]
        alive = alive[ends[alive] - starts[alive] > depth]
    return dict(zip(ordered, tokens[first + ends - starts].tolist()))


def with_token_counts(docs: DataFrame, vocabulary: str | None = None, text: str = "text",
                      drop_text: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``n_pre_tokens`` of the whole text.

    ``vocabulary`` is a file of ranked pieces; by default ``byte_bpe_50k.tiktoken``
    in the folder that the environment variable TOKENIZER_DIR names. Null and empty
    texts have no tokens. Columns with these names are replaced.
    """
    scores = load_scores(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(scores))
    known: dict[str, int] = {}

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        split = regex.compile(PRE_TOKENS).findall
        texts = [split(value or "") for value in part[text].to_pylist()]
        if len(known) > MAX_KNOWN:
            known.clear()
        known.update(count_tokens(set().union(*texts).difference(known), shared.value))
        totals = [sum(map(known.__getitem__, words)) for words in texts]
        lengths = list(map(len, texts))
        return {"n_tokens": pa.array(totals, pa.int64()), "n_pre_tokens": pa.array(lengths, pa.int64())}

    return with_text_columns(docs, compute, "n_tokens long, n_pre_tokens long", text, drop_text)
