"""Finds secrets with one automaton for all rules.

The rules' regular expressions are compiled together: a position automaton,
subset construction, and minimisation into one transition array. Every byte of a
text is read once, whatever the number of rules. The bytes of a slice are laid
out as many lanes of equal length that step through the array together; lanes
start as if nothing preceded them, and are rerun from the true state of the lane
before until both runs agree. Texts in which a rule's final state is reached are
then matched rule by rule, leftmost and without overlaps, to get the spans.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowtide.llm.text_arrays import Texts, with_text_columns

LANE_BYTES = 1024


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds the secret; of its matches those whose group ``group``
    has at least ``least`` characters count. ``pattern`` uses literals, classes,
    groups, ``|``, ``?``, ``*`` and ``+``, on ASCII characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


def any_case(words: str) -> str:
    """Pattern text in which every letter stands for both of its cases."""
    return re.sub("[A-Za-z]", lambda m: f"[{m[0].upper()}{m[0].lower()}]", words)


RULES = (
    Rule("assign", "(" + any_case("password|passwd|secret|token|api_?key")
         + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "[0-9a-f]+", 0, 32),
    Rule("private_key", "-----BEGIN( [A-Z]+)* PRIVATE KEY-----"),
)


class _Positions:
    """Position automaton of the rules: ``chars[p]`` are the bytes that position
    ``p`` reads, ``follow[p]`` the positions after it."""

    def __init__(self) -> None:
        self.chars: list[frozenset[int]] = []
        self.follow: list[set[int]] = []

    def leaf(self, chars: frozenset[int]):
        self.chars.append(chars)
        self.follow.append(set())
        p = len(self.chars) - 1
        return {p}, {p}, False

    def chain(self, a, b):
        for p in a[1]:
            self.follow[p] |= b[0]
        return a[0] | (b[0] if a[2] else set()), b[1] | (a[1] if b[2] else set()), a[2] and b[2]

    def repeat(self, a):
        for p in a[1]:
            self.follow[p] |= a[0]
        return a


_EMPTY = (set(), set(), True)


def _add(auto: _Positions, rule: Rule):
    """Adds one rule's pattern to the automaton; returns its first and last positions."""
    text, at, groups = rule.pattern, 0, 0

    def char() -> int:
        nonlocal at
        if text[at] == "\\":
            if text[at + 1] == "x":
                at += 4
                return int(text[at - 2:at], 16)
            at += 1
        at += 1
        return ord(text[at - 1])

    def item():
        nonlocal at, groups
        if text[at] == "(":
            at += 1
            groups += 1
            out = choice(rule.least if groups == rule.group else 1)
            at += 1
            return out
        if text[at] == "[":
            at += 1
            chars: set[int] = set()
            while text[at] != "]":
                low = char()
                if text[at] == "-" and text[at + 1] != "]":
                    at += 1
                    chars.update(range(low, char() + 1))
                else:
                    chars.add(low)
            at += 1
            return auto.leaf(frozenset(chars))
        return auto.leaf(frozenset([char()]))

    def sequence(least: int):
        nonlocal at, groups
        out, length = _EMPTY, 0
        while at < len(text) and text[at] not in "|)":
            start, mark = at, groups
            part = copy = item()
            sign = text[at] if at < len(text) and text[at] in "?*+" else ""
            if sign == "+":
                # The run that closes a measured part holds all characters it still lacks.
                wanted = least - length if text[at + 1:at + 2] in ("", ")", "|") else 1
                end = at
                for _ in range(wanted - 1):
                    at, groups = start, mark
                    copy = item()
                    part = auto.chain(part, copy)
                    at = end
                auto.repeat(copy)
            elif sign == "*":
                part = (*auto.repeat(part)[:2], True)
            elif sign == "?":
                part = (*part[:2], True)
            at += bool(sign)
            length += 0 if sign in ("?", "*") else 1
            out = auto.chain(out, part)
        return out

    def choice(least: int):
        nonlocal at
        first, last, empty = sequence(least)
        while at < len(text) and text[at] == "|":
            at += 1
            b = sequence(least)
            first, last, empty = first | b[0], last | b[1], empty or b[2]
        return first, last, empty

    return choice(rule.least if rule.group == 0 else 1)


@dataclass(frozen=True)
class Automaton:
    """``classes`` maps a byte to its column; ``steps[state * columns + column]``
    is the next state times ``columns``; ``found`` tells in which states a rule
    has matched."""

    classes: np.ndarray
    steps: np.ndarray
    found: np.ndarray
    columns: int


@functools.lru_cache(maxsize=8)
def compiled(rules: tuple[Rule, ...]) -> Automaton:
    """One minimal deterministic automaton that reports a match of any rule."""
    auto = _Positions()
    starts: set[int] = set()
    ends: set[int] = set()
    for rule in rules:
        first, last, _ = _add(auto, rule)
        starts |= first
        ends |= last
    kinds: dict[tuple[int, ...], int] = {}
    classes = np.zeros(256, np.uint8)
    for b in range(256):
        reads = tuple(p for p, chars in enumerate(auto.chars) if b in chars)
        classes[b] = kinds.setdefault(reads, len(kinds))
    reads = [frozenset(k) for k in kinds]

    states: dict[frozenset[int], int] = {frozenset(): 0}
    todo, steps = [frozenset()], []
    for state in todo:
        after = starts.union(*(auto.follow[p] for p in state))
        row = []
        for read in reads:
            nxt = frozenset(after & read)
            if nxt not in states:
                states[nxt] = len(states)
                todo.append(nxt)
            row.append(states[nxt])
        steps.append(row)
    table = np.array(steps)
    found = np.array([bool(s & ends) for s in states])

    block, count = found.astype(np.int64), 0
    while len(np.unique(block)) != count:  # split blocks until all their states step alike
        count = len(np.unique(block))
        _, block = np.unique(np.column_stack((block, block[table])), axis=0, return_inverse=True)
        block = block.ravel()
    block = (block - block[0]) % (block.max() + 1)  # the start state is 0
    size, columns = block.max() + 1, len(reads)
    small, hit = np.zeros((size, columns), np.int32), np.zeros(size, bool)
    small[block], hit[block] = block[table] * columns, found
    return Automaton(classes, small.ravel(), hit, columns)


def _runs(auto: Automaton, data: np.ndarray) -> np.ndarray:
    """For every byte, whether a rule has just matched there."""
    lanes = max(1, -(-len(data) // LANE_BYTES))
    padded = np.zeros(lanes * LANE_BYTES, np.uint8)
    padded[:len(data)] = data
    read = np.ascontiguousarray(auto.classes[padded].reshape(lanes, LANE_BYTES).T)
    seen = np.zeros((LANE_BYTES, lanes), np.int32)
    state = np.zeros(lanes, np.int32)
    for j in range(LANE_BYTES):
        state = auto.steps[state + read[j]]
        seen[j] = state
    redo = np.flatnonzero(seen[-1, :-1] != 0) + 1
    entered = np.zeros(lanes, np.int32)
    while len(redo):
        redo = redo[entered[redo] != seen[-1, redo - 1]]
        entered[redo] = state = seen[-1, redo - 1]
        lane, ended = redo, []
        for j in range(LANE_BYTES):
            state = auto.steps[state + read[j, lane]]
            differs = state != seen[j, lane]
            lane, state = lane[differs], state[differs]
            if not len(lane):
                break
            seen[j, lane] = state
        else:
            ended = lane[lane + 1 < lanes] + 1
        redo = np.asarray(ended, np.int64)
    return auto.found[seen // auto.columns].T.ravel()[:len(data)]


def find_spans(text: str, rules: tuple[Rule, ...]) -> list[tuple[int, int, int]]:
    """Spans of one text as (start, rule number, end), by start and then rule."""
    found = []
    for k, rule in enumerate(rules):
        for m in re.finditer(rule.pattern, text):
            if m.end(rule.group) - m.start(rule.group) >= rule.least:
                found.append((m.start(), k, m.end()))
    return sorted(found)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: the kind, start and end of every secret in the
    text, in code points, end exclusive, ordered by start and rule.

    A null or empty text has none. Equal rows get equal results; a column that
    is called ``secrets`` already is replaced.
    """

    automaton = compiled(rules)

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        column = part[text]
        texts = Texts(column)
        # A zero byte between texts keeps matches from crossing them.
        ends = texts.offsets[1:] + np.arange(len(texts))
        data = np.insert(texts.data, texts.offsets[1:], 0)
        hits = np.unique(np.searchsorted(ends, np.flatnonzero(_runs(automaton, data))))
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for i in hits.tolist():
            out[i] = [{"kind": rules[k].kind, "start": a, "end": b}
                      for a, k, b in find_spans(column[i].as_py(), rules)]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return {"secrets": pa.array(out, pa.list_(kind))}

    return with_text_columns(docs, compute, "secrets array<struct<kind:string,start:long,end:long>>", text)
