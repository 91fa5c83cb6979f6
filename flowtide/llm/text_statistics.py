"""Statistics of whole texts that quality rules and quality scores read."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtide.llm.text_arrays import SPACED_WORDS, Texts, Words, byte_table, gram_hashes, mixed, with_text_columns

REPEAT_WORDS = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_text_chars",
          "n_upper", "n_digits", "n_marks", "n_shouts", "n_lines", "n_distinct_words")

_LINES = byte_table(lambda b: b != 0x0A)
_CLASSES = {
    "n_symbols": byte_table(lambda b: chr(b) in "#*$%&|<>"),
    "n_upper": byte_table(lambda b: 0x41 <= b <= 0x5A),
    "n_digits": byte_table(lambda b: 0x30 <= b <= 0x39),
    "n_marks": byte_table(lambda b: chr(b) in ".,;:?()'\"-"),
    "n_shouts": byte_table(lambda b: b == 0x21),
}
_CODE_POINT = byte_table(lambda b: b & 0xC0 != 0x80)


def _times_seen(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, how often its text has it; and whether it is the first such."""
    _, first, where, count = np.unique(mixed(values + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)),
                                       return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(values), bool)
    is_first[first] = True
    return count[where], is_first


def with_statistics(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with one count per name in ``COUNTS``.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` words in five-word
    runs that the text has at least twice. A null or empty text has zeros. Columns
    with these names are replaced.
    """

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = Texts(part[text])
        words = Words(texts, SPACED_WORDS)
        owner = np.repeat(np.arange(len(texts)), words.counts)
        hashes = words.hashes()
        per_text = lambda who, flags: np.bincount(who[flags], minlength=len(texts))
        chars = _CODE_POINT[texts.data]
        out = {"n_words": words.counts, "n_text_chars": texts.per_text(chars),
               "word_chars": texts.per_text(chars & SPACED_WORDS[texts.data])}
        out |= {name: texts.per_text(table[texts.data]) for name, table in _CLASSES.items()}

        lines = Words(texts, _LINES)
        in_words = np.concatenate(([0], np.cumsum(SPACED_WORDS[texts.data])))
        written = in_words[lines.ends] > in_words[lines.starts]
        line_owner = np.repeat(np.arange(len(texts)), lines.counts)[written]
        _, first = _times_seen(lines.hashes()[written], line_owner)
        out["n_lines"] = np.bincount(line_owner, minlength=len(texts))
        out["n_dup_lines"] = per_text(line_owner, ~first)

        _, first = _times_seen(hashes, owner)
        out["n_distinct_words"] = per_text(owner, first)
        runs = gram_hashes(hashes, REPEAT_WORDS)
        inside = np.flatnonzero(owner[:len(runs)] == owner[REPEAT_WORDS - 1:]) if len(runs) else np.zeros(0, int)
        seen, _ = _times_seen(runs[inside], owner[inside])
        repeated = np.zeros(len(hashes), bool)
        for j in range(REPEAT_WORDS):
            repeated[inside[seen > 1] + j] = True
        out["n_repeat_words"] = per_text(owner, repeated)
        return {name: pa.array(out[name], pa.int64()) for name in COUNTS}

    return with_text_columns(docs, compute, ", ".join(f"{c} long" for c in COUNTS), text, drop_text)


RATIOS = ("log_words", "word_length", "symbol_share", "upper_share", "digit_share", "mark_share", "shout_share",
          "dup_line_share", "repeat_share", "distinct_share", "line_words")


def ratios() -> dict[str, Column]:
    """Shares and means of the counts, comparable between short and long texts."""
    def share(a: str, b: str) -> Column:
        return F.col(a) / F.greatest(F.col(b), F.lit(1))

    return dict(zip(RATIOS, (
        F.log1p("n_words"), share("word_chars", "n_words"), share("n_symbols", "n_words"),
        share("n_upper", "word_chars"), share("n_digits", "word_chars"), share("n_marks", "n_words"),
        share("n_shouts", "n_words"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"),
        share("n_distinct_words", "n_words"), F.log1p(share("n_words", "n_lines")))))
