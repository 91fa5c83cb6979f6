"""Aligns the tokens of two tokenizers and counts aligned pairs over a corpus.

Where tokens of both tokenizers end at the same byte, a text is cut into groups; the
tokens of a group are linked with each other. How many documents link a pair of ids
tells which ids stand for each other.

Both tokenizers cut before a single space between words, so every distinct word is
aligned once per task. Each task sums its documents' pairs. All distinct pairs get a
minimal perfect hash, the tasks' sums become dense vectors indexed by it, and a tree
of partial sums adds the vectors up. A second pass aligns the documents again and
looks up the counts, comparing the keys stored beside them.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowtide.llm.perfect_hash import PARTS, PerfectHash, build_part, part_of
from flowtide.llm.storage import stored
from flowtide.llm.text_arrays import free_name, slices, with_text_columns
from flowtide.llm.token_counts import PRE_TOKENS

#: Distinct pairs whose counts every task holds at once; more are looked up in further rounds.
MAX_HELD_PAIRS = 16_000_000
#: Distinct pairs that a task sums before it passes them on.
MAX_SUMMED_PAIRS = 4_000_000
#: A task forgets its aligned words when it knows more than this many.
MAX_KNOWN = 400_000
#: Tasks whose sums are added up together.
FAN_IN = 64

ALIGNED = ", ".join(f"{name} long" for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")) + ", groups string"
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer from the content of its JSON file, whose ids must follow
    the order of its merges."""

    def __init__(self, content: str):
        model = json.loads(content)["model"]
        printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
        # Bytes without a printable character of their own use those from U+0100 on.
        other = (b for b in range(256) if b not in printable)
        byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(other)}
        merged = ["".join(merge if isinstance(merge, list) else merge.split(" ")) for merge in model["merges"]]
        if [model["vocab"][token] for token in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the ids of a byte-level tokenizer must follow the order of its merges")
        ranks = {bytes(map(byte.__getitem__, token)): model["vocab"][token] for token in [*byte, *merged]}
        self.pieces = sorted(ranks, key=ranks.__getitem__)
        self.lengths = np.array(list(map(len, self.pieces)))
        self.encode = tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words with their leading spaces in a row, and how many each word has."""
        ids = np.array(self.encode("".join(words)), np.int64)
        stops = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(w.encode()) for w in words]), "right")
        return ids, np.diff(stops, prepend=0)


class SentencePieceTokenizer:
    """A sentencepiece tokenizer that puts a space before each text, from its model's bytes."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self.pieces = []
        for i in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(i)
            self.pieces.append(bytes([int(piece[3:5], 16)]) if self._model.is_byte(i)
                               else piece.replace("▁", " ").encode())
        self.lengths = np.array(list(map(len, self.pieces)))

    def encode(self, text: str) -> list[int]:
        """The ids of a text that begins with a space."""
        return self._model.encode(text[1:])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words with their leading spaces in a row, and how many each word has."""
        return _flat(self._model.encode([w[1:] for w in words], num_threads=1))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(itertools.chain.from_iterable(lists), np.int64, counts.sum()), counts


@lru_cache(maxsize=4)
def load_tokenizer(content: str | bytes) -> ByteLevelTokenizer | SentencePieceTokenizer:
    """The tokenizer with this JSON text or these model bytes."""
    tokenizer = (ByteLevelTokenizer if isinstance(content, str) else SentencePieceTokenizer)(content)
    if any(re.search(r"\S ", piece.decode(errors="replace")) for piece in tokenizer.pieces):
        raise ValueError("a tokenizer with pieces of several words can't be aligned word by word")
    return tokenizer


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


class _Places(dict):
    """Numbers words in the order in which they are first asked for. Words with white space
    at an end have -1, unless a space marks them as whole."""

    def __missing__(self, word: str) -> int:
        if not word.startswith(" ") and (not word or word != word.strip()):
            return -1
        self[word] = place = len(self)
        return place


class Aligner:
    """Aligned words. Word ``i`` has the counts ``sizes[:, i]``, named by ``SIZES``, and
    the distinct pairs ``pairs[starts[i]:starts[i + 1]]``. With a ``table`` of counts, the
    last two sizes are filled and ``groups[i]`` tells the word's tokens as text."""

    SIZES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

    def __init__(self, first: str, second: bytes, table: PairTable | None = None):
        self.tokenizers = load_tokenizer(first), load_tokenizer(second)
        self.width = len(self.tokenizers[1].pieces)
        self.table = table
        self.forget()

    def forget(self) -> None:
        self.known = _Places()
        self.groups: list[str] = []
        self.sizes = np.zeros((len(self.SIZES), 0), np.int64)
        self.starts = np.zeros(1, np.int64)
        self.pairs = np.zeros(0, np.uint64)

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts in a row, and the bounds of each text in it."""
        if len(self.known) > MAX_KNOWN:
            self.forget()
        found, before = [], len(self.known)
        for text in texts:
            places = [self.known[w] for w in text.split(" ")] if text else []
            if -1 in places:
                # Runs of white space stay with the words around them. Words with white
                # space at an end are kept apart by a leading space.
                places = [self.known[w if w == w.strip() else " " + w] for w in _WORD_GAP.split(text)]
            found.append(places)
        if len(self.known) > before:
            self._add(list(itertools.islice(self.known, before, None)))
        words, counts = _flat(found)
        return words, np.concatenate(([0], np.cumsum(counts)))

    @staticmethod
    def _encoded(tokenizer, runs: list[tuple[bool, list[str]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words in a row, how many each has, and which words they spell."""
        spelt = lambda ids: b"".join(map(tokenizer.pieces.__getitem__, ids))
        parts = []
        for together, run in runs:
            if together:
                ids, counts = tokenizer.encode_words(run)
                if spelt(ids.tolist()) == "".join(run).encode():
                    parts.append((ids, counts, np.ones(len(run), bool)))
                    continue
            lists = list(map(tokenizer.encode, run))
            parts.append((*_flat(lists), np.array([spelt(ids) == w.encode() for ids, w in zip(lists, run)])))
        return tuple(map(np.concatenate, zip(*parts)))

    def _add(self, new: list[str]) -> None:
        # Words are encoded together, except those with white space at an end and those
        # with a character that sentencepiece takes for a space.
        runs = [(together, [" " + w for w in run] if together else [w if w[0] == " " else " " + w for w in run])
                for together, run in itertools.groupby(new, lambda w: w[0] != " " and "▁" not in w)]
        encoded = [self._encoded(tokenizer, runs) for tokenizer in self.tokenizers]
        fits = encoded[0][2] & encoded[1][2]
        (n_a, a, ends_a), (n_b, b, ends_b) = (
            (counts * fits, ids[np.repeat(fits, counts)], np.cumsum(tokenizer.lengths[ids[np.repeat(fits, counts)]]))
            for tokenizer, (ids, counts, _) in zip(self.tokenizers, encoded))
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        of_a, of_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        owner = np.zeros(len(cuts), np.int64)
        owner[of_a] = np.repeat(np.arange(len(new)), n_a)

        # Repeats of an id within a group are multiplied, not listed.
        (key_a, times_a), (key_b, times_b) = (
            np.unique(of * width + ids, return_counts=True)
            for of, ids, width in ((of_a, a, len(self.tokenizers[0].pieces)), (of_b, b, self.width)))
        group_a, id_a = np.divmod(key_a, len(self.tokenizers[0].pieces))
        group_b, id_b = np.divmod(key_b, self.width)
        first_b = np.searchsorted(group_b, np.arange(len(cuts) + 1))
        partners = np.diff(first_b)[group_a]
        at_b = _ranges(first_b[group_a], partners)
        pairs = (np.repeat(id_a, partners) * self.width + id_b[at_b]).astype(np.uint64)
        times = np.repeat(times_a, partners) * times_b[at_b]
        starts = np.searchsorted(np.repeat(owner[group_a], partners), np.arange(len(new) + 1))
        counts = self.table.look_up(pairs) if self.table else np.zeros(len(pairs), np.int64)
        is_best = counts == self.table.best[np.repeat(id_a, partners)] if self.table else counts

        n_groups = np.bincount(owner, minlength=len(new))
        if self.table:
            self.groups += self._told(a, b, of_a, of_b, n_groups)
        self.sizes = np.hstack((self.sizes, np.stack((
            n_a, n_b, n_groups, _sums(times, starts), _sums(times * is_best, starts), _sums(times * counts, starts)))))
        self.starts = np.concatenate((self.starts, starts[1:] + len(self.pairs)))
        self.pairs = np.concatenate((self.pairs, pairs))

    @staticmethod
    def _told(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray,
              n_groups: np.ndarray) -> list[str]:
        """Each word's groups as text, such as ``5,7|9;2|3,1``."""
        last = lambda of: np.append(of[1:] != of[:-1], True)[:len(of)]
        ids = np.concatenate((a, b))
        mark = np.concatenate((np.where(last(of_a), "|", ","), np.where(last(of_b), ";", ",")))
        order = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), np.concatenate((of_a, of_b))))
        told = [""] * (2 * len(ids))
        told[::2], told[1::2] = map(str, ids[order].tolist()), mark[order].tolist()
        groups = "".join(told).split(";")
        ends = np.cumsum(n_groups).tolist()
        return [";".join(groups[i:j]) for i, j in zip([0] + ends, ends)]

    def _broken(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which texts have a word that a tokenizer doesn't reproduce."""
        return _sums(self.sizes[0, words] == 0, bounds) > 0

    def counts(self, words: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """The counts of each text."""
        fits = ~self._broken(words, bounds)
        return {name: _sums(sizes[words], bounds) * fits for name, sizes in zip(self.SIZES, self.sizes)}

    def told(self, words: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The groups of each text."""
        groups = list(map(self.groups.__getitem__, words.tolist()))
        return ["" if broken else ";".join(groups[a:b])
                for a, b, broken in zip(bounds[:-1].tolist(), bounds[1:].tolist(), self._broken(words, bounds).tolist())]

    def document_pairs(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of all texts, and how many of the texts link each."""
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        fits = ~self._broken(words, bounds)[text]
        text, words = np.divmod(_distinct(text[fits] * max(len(self.known), 1) + words[fits])[0], max(len(self.known), 1))
        counts = np.diff(self.starts)[words]
        pairs = self.pairs[_ranges(self.starts[words], counts)]
        every = np.uint64(len(self.tokenizers[0].pieces) * self.width)
        linked, _ = _distinct(np.repeat(text, counts).astype(np.uint64) * every + pairs)
        return _distinct(linked % every)


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, of = np.unique(pairs, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, of, counts)
    return distinct, total


def _rows(df: DataFrame, schema: str, run: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Applies ``run`` to the rows of each partition, one at a time."""
    names = [field.split()[0] for field in schema.split(", ")]
    types = [{"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]] for field in schema.split(", ")]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in source for i in range(len(batch))
                for row in zip(*(column.to_pylist() for column in batch.slice(i, 1))))
        for row in run(rows):
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

    return df.mapInArrow(batches, schema)


def pair_counts(docs: DataFrame, files: Broadcast, text: str = "text") -> DataFrame:
    """How many documents link each pair of ids, in parts of a perfect hash.

    A row has the ``part``, its bit arrays (``sizes``, ``bits``), and in the order of
    the hash its pairs (``keys``) with their ``counts``, all as packed numbers. ``files``
    has the contents of both tokenizers' files.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, node = Aligner(*files.value), TaskContext.get().partitionId() // FAN_IN
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]

        def passed_on() -> pa.RecordBatch:
            pairs, counts = _summed(*map(np.concatenate, zip(*held)))
            part = part_of(pairs)
            order = np.argsort(part, kind="stable")
            pairs, counts = pairs[order], counts[order]
            parts, starts = np.unique(part[order], return_index=True)
            cut = lambda x: [p.tobytes() for p in np.split(x, starts[1:])] if len(parts) else []
            return pa.RecordBatch.from_pydict({
                "part": pa.array(parts, pa.int32()), "node": pa.array([node] * len(parts), pa.int32()),
                "pairs": pa.array(cut(pairs), pa.binary()), "counts": pa.array(cut(counts), pa.binary())})

        for batch in batches:
            for piece in slices(batch, text):
                held.append(aligner.document_pairs(*aligner.align(piece[text].to_pylist())))
                if sum(len(pairs) for pairs, _ in held) > MAX_SUMMED_PAIRS:
                    held = [_summed(*map(np.concatenate, zip(*held)))]
                    if len(held[0][0]) > MAX_SUMMED_PAIRS // 2:
                        yield passed_on()
                        held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        yield passed_on()

    def build(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, group in itertools.groupby(rows, itemgetter(0)):
            keys = np.zeros(0, np.uint64)
            for _, pairs in group:
                keys = np.union1d(keys, np.frombuffer(pairs, np.uint64))
            sizes, bits, keys = build_part(keys)
            yield part, sizes.tobytes(), bits.tobytes(), keys.tobytes()

    def scatter(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (part, node), group in itertools.groupby(rows, itemgetter(0, 1)):
            _, _, _, sizes, bits = next(group)
            numbers = PerfectHash({part: (np.frombuffer(sizes, np.int64), np.frombuffer(bits, np.uint8))}).numbers
            total = np.zeros(0, np.int64)
            for _, _, _, pairs, counts in group:
                at = numbers(np.frombuffer(pairs, np.uint64))
                total = np.pad(total, (0, max(0, at.max() + 1 - len(total))))
                total[at] += np.frombuffer(counts, np.int64)
            yield part, total.tobytes()

    def add(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, group in itertools.groupby(rows, itemgetter(0)):
            total = np.zeros(0, np.int64)
            for _, counts in group:
                counts = np.frombuffer(counts, np.int64)
                total = np.pad(total, (0, max(0, len(counts) - len(total))))
                total[:len(counts)] += counts
            yield part, total.tobytes()

    in_parts = lambda df, *keys: df.repartition(*keys).sortWithinPartitions(*keys)
    sums = stored(docs.select(F.col(f"`{text}`")).mapInArrow(count, "part int, node int, pairs binary, counts binary"))
    functions = stored(_rows(in_parts(sums.select("part", "pairs"), "part"),
                             "part int, sizes binary, bits binary, keys binary", build))
    # Each node's function comes before the sums that it numbers.
    first_rows = (functions.join(sums.select("part", "node").distinct(), "part")
                  .select("part", "node", F.lit(0).alias("at"), F.col("sizes").alias("x"), F.col("bits").alias("y")))
    rows = first_rows.unionByName(sums.select("part", "node", F.lit(1).alias("at"), F.col("pairs").alias("x"),
                                              F.col("counts").alias("y")))
    vectors = _rows(rows.repartition("part", "node").sortWithinPartitions("part", "node", "at"),
                    "part int, counts binary", scatter)
    totals = _rows(in_parts(vectors, "part"), "part int, counts binary", add)
    return stored(functions.join(totals, "part"))


class PairTable:
    """Counts of pairs, looked up by perfect hash; ``best`` holds each first id's highest."""

    def __init__(self, rows: list, best: np.ndarray):
        rows = sorted(rows, key=itemgetter("part"))
        self.hash = PerfectHash({r["part"]: (np.frombuffer(r["sizes"], np.int64), np.frombuffer(r["bits"], np.uint8))
                                 for r in rows})
        packed = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows] or [np.zeros(0, kind)])
        small = lambda x: x.astype(np.min_scalar_type(x.max(initial=0)))
        self.keys, self.counts, self.best = small(packed("keys", np.uint64)), small(packed("counts", np.int64)), best

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for those that this table doesn't hold."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64)
        at = self.hash.numbers(pairs)
        return np.where((at >= 0) & (self.keys[at] == pairs), self.counts[at], 0).astype(np.int64)


def _best_counts(counts: DataFrame, width: int, size: int) -> np.ndarray:
    """The highest count of any pair of each first id."""

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(size, np.int64)
        for batch in batches:
            for keys, found in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist()):
                np.maximum.at(best, (np.frombuffer(keys, np.uint64) // np.uint64(width)).astype(np.int64),
                              np.frombuffer(found, np.int64))
        ids = np.flatnonzero(best)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int32()), "best": pa.array(best[ids], pa.int64())})

    out = np.zeros(size, np.int64)
    # As many rows as the vocabulary has ids at most.
    found = counts.select("keys", "counts").mapInArrow(highest, "id int, best long").groupBy("id").agg(F.max("best")).toPandas()
    out[found.iloc[:, 0]] = found.iloc[:, 1]
    return out


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, text: str = "text",
                 drop_text: bool = False, held_pairs: int = MAX_HELD_PAIRS) -> DataFrame:
    """``docs`` with the aligned tokens of two tokenizers and corpus-wide counts.

    ``byte_level`` is the JSON file of a byte-level BPE tokenizer, ``pieces`` a
    sentencepiece model that puts a space before texts; by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names. Both read the text after a space, without special
    tokens. Added columns: ``n_a``, ``n_b`` (tokens of each), ``n_groups``, ``n_links``
    (pairs of tokens in a common group), ``n_best`` (links whose pair is in as many
    documents as any pair of its first id), ``count_sum`` (documents with the pair,
    summed over links) and ``groups`` (ids as ``a1,a2|b1;a3|b2``).

    Null and empty texts have no tokens, nor do texts that a tokenizer doesn't
    reproduce: their counts are 0 and ``groups`` is empty. Rows are documents of their
    own, repeated ones too. Existing columns with the added names are replaced.

    Tasks hold the counts of ``held_pairs`` pairs at once. If the corpus has more, the
    documents are read once more for each further set of pairs.
    """
    folder = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(byte_level or folder("byte_bpe_50k.json"), encoding="utf-8") as file:
        first = file.read()
    with open(pieces or folder("piece_bpe_32k.model"), "rb") as file:
        second = file.read()
    spread = docs.sparkSession.sparkContext.broadcast
    files = spread((first, second))
    counts = pair_counts(docs, files, text)
    best = _best_counts(counts, len(load_tokenizer(second).pieces), len(load_tokenizer(first).pieces))

    out, rounds = docs, _rounds(counts, held_pairs)
    for number, parts in enumerate(rounds):
        # At most ``held_pairs`` pairs, or those of one part.
        table = spread(PairTable(counts.where(F.col("part").isin(parts)).collect(), best))
        if not number:
            out = with_text_columns(out, _look_up(files, table, text), ALIGNED, text, drop_text and len(rounds) == 1)
            continue
        out = stored(out)
        names = {name: free_name(out.columns, name) for name in ("n_best", "count_sum")}
        out = with_text_columns(out, _look_up(files, table, text, names), ", ".join(f"`{n}` long" for n in names.values()), text)
        out = out.withColumns({name: F.col(name) + F.col(more) for name, more in names.items()}).drop(*names.values())
    return out.drop(text) if drop_text else out


def _rounds(counts: DataFrame, held_pairs: int) -> list[list[int]]:
    """The parts whose pairs are looked up together."""
    rounds, held = [[]], 0
    for part, size in counts.select("part", F.length("keys") / 8).orderBy("part").collect():
        if held and held + size > held_pairs:
            rounds.append([])
            held = 0
        rounds[-1].append(part)
        held += size
    return rounds


def _look_up(files: Broadcast, table: Broadcast, text: str, names: dict[str, str] | None = None):
    """Computes the aligned columns of texts, or only those in ``names`` under new names."""
    aligners: list[Aligner] = []

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        if not aligners:
            aligners.append(Aligner(*files.value, table.value))
        words = aligners[0].align(part[text].to_pylist())
        found = {name: pa.array(counts, pa.int64()) for name, counts in aligners[0].counts(*words).items()}
        if names:
            return {new: found[name] for name, new in names.items()}
        return found | {"groups": pa.array(aligners[0].told(*words), pa.string())}

    return compute
