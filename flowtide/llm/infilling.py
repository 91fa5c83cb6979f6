"""Fill-in-the-middle training texts, cut with a learned rank index.

A text is cut at two of its unit boundaries, drawn by rank, and its parts are put in
another order behind marks. The boundary offsets of a text grow almost evenly with
their rank, so straight lines predict them: each segment's line is off by no more than
a fixed bound, and one small number per boundary, its residual, makes the prediction
exact. The index takes a byte per boundary in place of a full offset.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtide.llm.text_arrays import Texts, byte_table, with_text_columns

#: Lines are off by this many bytes at most, so that residuals fit one byte.
MAX_ERROR = 127
MARKS = ("<P>", "<S>", "<M>")

_LETTER = byte_table(lambda b: chr(b) in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_CODE_POINT = byte_table(lambda b: b & 0xC0 != 0x80)


class RankIndex:
    """Finds the offset of any rank in rising ``offsets``, given as several lists in a row.

    ``bounds`` are the ranks at which the lists start, and the end of the last. No
    segment crosses them.
    """

    def __init__(self, offsets: np.ndarray, bounds: np.ndarray):
        self.residuals = np.zeros(len(offsets), np.int8)
        first, last = bounds[:-1], bounds[1:] - 1
        first, last = first[last >= first], last[last >= first]
        settled = []
        while len(first):
            slope = (offsets[last] - offsets[first]) / np.maximum(last - first, 1)
            sizes = last - first + 1
            starts = np.cumsum(sizes) - sizes
            step = np.arange(sizes.sum()) - np.repeat(starts, sizes)
            rank = np.repeat(first, sizes) + step
            error = offsets[rank] - np.repeat(offsets[first], sizes) - (np.repeat(slope, sizes) * step).astype(np.int64)
            near = np.maximum.reduceat(np.abs(error), starts) <= MAX_ERROR
            kept = np.repeat(near, sizes)
            self.residuals[rank[kept]] = error[kept]
            settled.append((first[near], offsets[first[near]], slope[near]))
            # Segments that stray too far are halved.
            first, last = first[~near], last[~near]
            middle = (first + last) // 2
            first, last = np.concatenate((first, middle + 1)), np.concatenate((middle, last))
        ranks, values, slopes = (np.concatenate(x) for x in zip(*settled)) if settled else (np.zeros(0, np.int64),) * 3
        order = np.argsort(ranks)
        self.ranks, self.values, self.slopes = ranks[order], values[order], slopes[order]

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of these ranks."""
        segment = np.searchsorted(self.ranks, ranks, "right") - 1
        predicted = self.values[segment] + (self.slopes[segment] * (ranks - self.ranks[segment])).astype(np.int64)
        return predicted + self.residuals[ranks]


def unit_index(texts: Texts) -> tuple[RankIndex, np.ndarray]:
    """The rank index of all unit boundaries, and where each text's ranks start.

    Units are runs of ASCII letters and single other characters. The end of a text is
    its last boundary.
    """
    letter = _LETTER[texts.data]
    begins = _CODE_POINT[texts.data]
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    counts = texts.per_text(begins)
    bounds = np.concatenate(([0], np.cumsum(counts + 1)))
    offsets = np.empty(bounds[-1], np.int64)
    ends = np.zeros(len(offsets), bool)
    ends[bounds[1:] - 1] = True
    offsets[ends], offsets[~ends] = texts.offsets[1:], np.flatnonzero(begins)
    return RankIndex(offsets, bounds), bounds


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, cut_percent: int = 90,
                   suffix_first_percent: int = 20, drop_text: bool = False) -> DataFrame:
    """``docs`` with each text cut in three and put in the order in which a model fills
    in the middle.

    Added columns: ``n`` (units, see :func:`unit_index`), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Form ``psm`` is ``<P>prefix<S>suffix<M>middle``,
    ``spm`` is ``<S>suffix<P>prefix<M>middle``, and ``plain`` the text itself, with null
    lengths. ``cut_percent`` of the texts are cut, and ``suffix_first_percent`` of
    these begin with the suffix. Empty texts and texts that contain a mark stay plain; a
    null text gives an empty output.

    Seed and key decide the form and both cuts, so equal keys are cut alike where the
    texts have equally many units; a null key counts as empty. Existing columns with the
    added names are replaced.
    """

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = Texts(part[text])
        index, bounds = unit_index(texts)
        units = np.diff(bounds) - 1
        digests = [hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).digest()[:16]
                   for k in part[key].to_pylist()]
        draws = np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)
        cuts = np.sort(draws[:, :2] % (units + 1)[:, None], axis=1)
        chars = np.concatenate(([0], np.cumsum(_CODE_POINT[texts.data])))
        ends = chars[index.offsets(bounds[:-1, None] + cuts)] - chars[texts.offsets[:-1, None]]

        forms, outputs = [], []
        for value, (prefix, middle), (_, _, is_cut, order) in zip(part[text].to_pylist(), ends.tolist(), draws.tolist()):
            value = value or ""
            if not value or is_cut % 100 >= cut_percent or any(mark in value for mark in MARKS):
                forms.append("plain")
                outputs.append(value)
                continue
            first, last = f"<P>{value[:prefix]}", f"<S>{value[middle:]}"
            forms.append("spm" if order % 100 < suffix_first_percent else "psm")
            outputs.append((last + first if forms[-1] == "spm" else first + last) + f"<M>{value[prefix:middle]}")
        plain = np.array([form == "plain" for form in forms])
        return {"n": pa.array(units, pa.int64()), "form": pa.array(forms, pa.string()),
                "prefix_chars": pa.array(ends[:, 0], pa.int64(), mask=plain),
                "middle_chars": pa.array(ends[:, 1] - ends[:, 0], pa.int64(), mask=plain),
                "output": pa.array(outputs, pa.string())}

    return with_text_columns(docs, compute, "n long, form string, prefix_chars long, middle_chars long, output string",
                             text, drop_text)


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
