"""Whole batches of text as byte and word arrays, the ground of the text operators.

Texts reach Python as Arrow batches. Words, their hashes and n-gram hashes of
all texts of a batch are found with array operations on the UTF-8 bytes, so no
text becomes Python strings word by word. A batch is cut into slices of a few
megabytes, which bounds a task's memory whatever the number of rows in a batch;
one very long text makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2_000_000

_rng = np.random.default_rng(20240607)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GRAM_CODES = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_table(is_word: Callable[[int], bool]) -> np.ndarray:
    """Lookup table that tells which byte values belong to words."""
    return np.array([is_word(b) for b in range(256)])


#: Words end at ASCII white space; every other byte belongs to a word.
SPACED_WORDS = byte_table(lambda b: not (b == 0x20 or 0x09 <= b <= 0x0D))
#: Words are runs of ASCII letters, digits and non-ASCII characters.
PLAIN_WORDS = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:size], _powers[1][:size]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives 64-bit hashes of the bytes between starts and ends."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * down[starts])


class Texts:
    """The texts of one slice: ``data`` holds their bytes, text ``i`` those from
    ``offsets[i]`` to ``offsets[i + 1]``. A null text has no bytes."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        self.offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        first, last = int(self.offsets[0]), int(self.offsets[-1])
        self.data = (np.frombuffer(data, np.uint8)[first:last] if last > first
                     else np.zeros(0, np.uint8))
        self.offsets = self.offsets - first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of a value per byte."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


class Words:
    """The words of a slice: word ``j`` spans bytes ``starts[j]`` to ``ends[j]``;
    text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: Texts, table: np.ndarray, lower: bool = False):
        self.data = LOWER[texts.data] if lower else texts.data
        edge = np.zeros(len(self.data) + 1, bool)
        edge[texts.offsets] = True
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = table[self.data]
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        self.bounds = np.searchsorted(self.starts, texts.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return range_hashes(self.data)(self.starts, self.ends)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes (none if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for j in range(size):
        total += words[j:j + n] * _GRAM_CODES[j]
    return mixed(total)


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows that hold a few megabytes of text each."""
    column = batch[text].cast(pa.large_string()).fill_null("")
    _, offsets, _ = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield batch.slice(start, end - start)
        start = end


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, lengthened until it differs from all ``taken`` names in any case."""
    taken = {t.lower() for t in taken}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]],
                      schema: str, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``df`` with columns that ``compute`` derives from its text column.

    ``compute`` takes a slice of rows and returns one array per field of
    ``schema``. Columns of ``df`` that have such a name already are replaced.
    """
    added = StructType.fromDDL(schema)
    taken = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in taken]
    passed = [c for c in kept if not (drop_text and c == text)]
    source = df.select(*(F.col(f"`{c}`") for c in kept),
                       *([F.col(f"`{text}`")] if text not in kept else []))
    out = StructType([df.schema[c] for c in passed] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = compute(part)
                yield pa.RecordBatch.from_arrays(
                    [part[c] for c in passed]
                    + [found[f.name] for f in added], names=out.names)

    return source.mapInArrow(run, out)
