"""Extracts the main text of web pages with a suffix array per host.

Markup splits a page into blocks and tells headers, menus, forms and the like from
articles. Where it doesn't, repetition does: the token streams of a host's pages
are joined, their suffixes sorted, and every long run of tokens that several
different pages share is boilerplate. Large hosts are read in groups of pages, and
their runs are counted over all groups. Blocks that such runs cover are removed and
the unique ones kept. A declared article is kept even where its words also stand
elsewhere, as a quotation or a mirrored page does.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowtide.llm.text_arrays import SPACED_WORDS, Texts, Words, gram_hashes, mixed

#: Runs of this many tokens that this many different pages share are boilerplate.
RUN_TOKENS = 8
SHARED_PAGES = 3
#: A host's pages are read in groups of about this many characters.
GROUP_CHARS = 1_000_000
#: Up to so many divided hosts are broadcast; beyond that they are joined by a shuffle.
MAX_BROADCAST_HOSTS = 100_000

#: Elements whose content is no text of the page.
HIDDEN = "script style template noscript svg math head title iframe object canvas audio video textarea".split()
#: Elements around the content that never hold the article.
AROUND = "nav footer aside button select dialog menu fieldset".split()
MAIN = "article main".split()
#: Elements that do not end a block of text.
INLINE = ("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small "
          "span strike strong sub sup time tt u var wbr").split()
VOID = "area base br col embed hr img input link meta param source track wbr".split()
#: A class, id or role that has one of these words marks content around an article...
AROUND_NAMES = ("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                "footer header masthead menu nav navbar navigation newsletter notice notices pagination popup promo promotion "
                "related reply replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
                "complementary contentinfo search alert").split()
#: ...if its other words only say which part of the page it is. Single letters say nothing.
PART_NAMES = ("area articles bar block bottom box buttons column container entry global group holder inner item items left "
              "links list main mobile module outer page panel placeholder post posts primary right secondary section site "
              "slot stories thread top unit widgets wrap wrapper").split()
#: Beside these words, and inside an article without other words, a header holds the article's own title.
ARTICLE_NAMES = "entry page post".split()
#: Elements whose content is text up to their end tag, whatever it looks like.
RAW = "script style textarea title".split()

_ATTRIBUTES = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in RAW}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

_HIDDEN, _AROUND, _MAIN, _INLINE, _VOID, _AROUND_NAMES, _PART_NAMES, _ARTICLE_NAMES = map(
    frozenset, (HIDDEN, AROUND, MAIN, INLINE, VOID, AROUND_NAMES, PART_NAMES, ARTICLE_NAMES))
#: Elements that end when another one of them, or a heading, begins.
_CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())

IN_MAIN, PLAIN, OUTSIDE = 2, 1, 0


def _markup(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """The page's markup in order: start, end, whether it is an end tag, name and attributes.

    Comments, declarations and elements with raw text have no name. The scan only moves
    forward: where an end is missing once, it isn't looked for again. A comment or raw text
    without an end takes the rest of the page, a ``<`` without a later ``>`` is text, and
    after an unclosed quote tags end at their first ``>``.
    """
    at, quotes, sections = html.find("<"), True, True
    while at >= 0:
        closing, name, attributes = False, "", ""
        tag = _TAG_NAME.match(html, at)
        if tag:
            whole = _ATTRIBUTES.match(html, tag.end()) if quotes else None
            quotes = whole is not None
            end = whole.end() if whole else html.find(">", tag.end()) + 1
            if not end:
                return
            closing, name, attributes = bool(tag[1]), tag[2].lower(), html[tag.end():end - 1]
            if name in _RAW_END and not closing:
                last = _RAW_END[name].search(html, end)
                end, name = last.end() if last else len(html), ""
        elif html.startswith("<!--", at):
            end = html.find("-->", at + 4) + 3
            end = end if end > 2 else len(html)
        elif html.startswith(("<!", "<?"), at):
            end = html.find("]]>", at) + 3 if sections and html.startswith("<![CDATA[", at) else 0
            if end == 2:
                sections, end = False, 0
            end = end or html.find(">", at) + 1
            if not end:
                return
        else:
            at = html.find("<", at + 1)
            continue
        yield at, end, closing, name, attributes
        at = html.find("<", end)


def _is_around(name: str, in_article: bool) -> bool:
    """Whether a class, id or role says so: ``comment-list`` does, ``has-sidebar`` doesn't."""
    words = {w for w in map(str.lower, _NAME_WORD.findall(name)) if len(w) > 1}
    marks = words & _AROUND_NAMES
    if marks == {"header"} and (in_article and words == marks or words & _ARTICLE_NAMES):
        return False
    return bool(marks) and words - marks <= _PART_NAMES


def _marks(attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is named as a part around the article, and whether it isn't shown."""
    around = unseen = False
    if attributes and not attributes.isspace():
        for key, *values in _ATTRIBUTE.findall(attributes):
            key, value = key.lower(), "".join(values)
            if key in ("class", "id", "role"):
                around = around or any(_is_around(name, in_article) for name in value.split())
            unseen = unseen or key == "hidden" or key == "style" and _NOT_SHOWN.search(value) is not None
    return around, unseen


class _Open:
    """The open elements: name, place, wrapper and whether their text is hidden. Positions are
    kept by name, so that an end tag finds its element without a search."""

    def __init__(self, top: tuple):
        self.top, self.elements = top, []
        self.by_name: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def push(self, name: str, *state) -> None:
        self.by_name.setdefault(name, []).append(len(self.elements))
        if name not in _INLINE:
            self.blocks.append(len(self.elements))
        self.elements.append((name, state))

    def cut(self, depth: int) -> None:
        while len(self.elements) > depth:
            name, _ = self.elements.pop()
            self.by_name[name].pop()
            if name not in _INLINE:
                self.blocks.pop()

    def state(self, depth: int | None = None) -> tuple:
        """What holds inside the innermost element, or the innermost of the first ``depth``."""
        depth = len(self.elements) if depth is None else depth
        return self.elements[depth - 1][1] if depth else self.top


class _Wrapper:
    """A form, or an element that isn't shown or is named as a part around the article. It
    may still turn out to wrap the article or the page."""

    def __init__(self, outer: _Wrapper | None, is_form: bool):
        self.outer, self.is_form = outer, is_form
        self.chars, self.holds_article, self.outside = 0, False, False


def _settle(wrappers: list[_Wrapper], chars: int) -> None:
    """Decides which wrappers stand around the article: those that hold none, but
    not a form with most of the page's ``chars``. Outer ones come first."""
    for w in reversed(wrappers):
        if w.outer:
            w.outer.chars += w.chars
            w.outer.holds_article |= w.holds_article
    for w in wrappers:
        wraps = w.holds_article or w.is_form and 2 * w.chars > chars
        w.outside = not wraps or w.outer is not None and w.outer.outside


def page_blocks(html: str) -> list[tuple[int, str]]:
    """A page's blocks of text in order, each with where it stands: in a declared
    article, in a part around it, or in neither.

    Neither its name nor a form makes an element a part around the article if it
    is or holds a declared article; articles that hold comments count as well.
    """
    blocks: list[tuple[int, _Wrapper | None, str]] = []
    words: list[str] = []
    wrappers: list[_Wrapper] = []
    place, wrapper, hidden = PLAIN, None, False
    stack = _Open((place, wrapper, hidden))
    at = 0

    def end_block() -> None:
        text = " ".join(entities.unescape("".join(words)).split())
        if text:
            blocks.append((place, wrapper, text))
            if wrapper and place != OUTSIDE:
                wrapper.chars += len(text)
        words.clear()

    for start, end, closing, name, attributes in _markup(html):
        if not hidden:
            words.append(html[at:start])
        at = end
        if name == "br":
            words.append(" ")
        if not name or name in _VOID:
            if name == "hr":
                end_block()
            continue
        if closing:
            if not stack.by_name.get(name):
                continue
            depth = stack.by_name[name][-1]
            if name in _INLINE and stack.blocks and stack.blocks[-1] > depth:
                continue
            if name not in _INLINE or stack.state(depth)[:2] != (place, wrapper):
                end_block()
            stack.cut(depth)
        else:
            named, unseen = _marks(attributes, place == IN_MAIN)
            around = name in _AROUND or name == "header" and place != IN_MAIN
            wraps = not around and name not in _MAIN and (
                name == "form" or name not in ("html", "body") and (named or unseen and name not in _INLINE))
            if name not in _INLINE or around or wraps:
                end_block()
                if name in _CLOSED_BY_NEXT and stack.elements and stack.elements[-1][0] == name:
                    stack.cut(len(stack.elements) - 1)
                    place, wrapper, hidden = stack.state()
            if attributes.endswith("/") and name in _INLINE:
                continue
            inner = OUTSIDE if around or place == OUTSIDE else IN_MAIN if name in _MAIN else place
            if wraps:
                wrapper = _Wrapper(wrapper, name == "form")
                wrappers.append(wrapper)
            elif name in _MAIN and inner == IN_MAIN and wrapper and not hidden:
                wrapper.holds_article = True
            stack.push(name, inner, wrapper, hidden or name in _HIDDEN or unseen and name in _INLINE)
        place, wrapper, hidden = stack.state()
    if not hidden:
        words.append(html[at:])
    end_block()
    _settle(wrappers, sum(len(text) for stands, _, text in blocks if stands != OUTSIDE))
    return [(OUTSIDE if w and w.outside else stands, text) for stands, w, text in blocks]


def repeated_tokens(tokens: np.ndarray, pages: np.ndarray) -> np.ndarray:
    """Which tokens lie in a run of ``RUN_TOKENS`` that ``SHARED_PAGES`` pages share.

    Suffixes are ranked by their first 1, 2, 4 and 8 tokens; runs are equal where
    ranks are, and one page's runs end with it.
    """
    n = len(tokens)
    covered = np.zeros(n + 1, np.int64)
    if n < RUN_TOKENS:
        return covered[:n] > 0
    _, rank = np.unique(tokens, return_inverse=True)
    length = 1
    while length < RUN_TOKENS:
        step = min(length, RUN_TOKENS - length)
        _, rank = np.unique(rank[:len(rank) - step].astype(np.int64) * n + rank[step:], return_inverse=True)
        length += step
    start = np.flatnonzero(pages[:len(rank)] == pages[RUN_TOKENS - 1:])
    order = start[np.lexsort((pages[start], rank[start]))]  # the suffix array, pages in order
    ranks, owner = rank[order], pages[order]
    new = np.ones(len(order), bool)
    new[1:] = (ranks[1:] != ranks[:-1]) | (owner[1:] != owner[:-1])
    sharing = np.bincount(ranks[new], minlength=n)
    at = order[sharing[ranks] >= SHARED_PAGES]
    np.add.at(covered, at, 1)
    np.add.at(covered, at + RUN_TOKENS, -1)
    return np.cumsum(covered)[:n] > 0


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little")


class Site:
    """The pages of one host, or a group of them, as blocks and tokens."""

    def __init__(self, pages: list[str]):
        self.parsed = [page_blocks(p) for p in pages]
        self.flat = [(i, place, text) for i, blocks in enumerate(self.parsed) for place, text in blocks]
        self.words = Words(Texts(pa.array([t for _, _, t in self.flat], pa.large_string())), SPACED_WORDS)
        self.tokens = self.words.hashes()
        self.page = np.repeat(np.array([i for i, _, _ in self.flat], np.int64), self.words.counts)
        # Pages that are copies of each other are one page here.
        self.streams: dict[str, int] = {}
        self.same = np.array([self.streams.setdefault("\n".join(t for _, t in blocks), i)
                              for i, blocks in enumerate(self.parsed)], np.int64)
        self.first = self.same[self.page] == self.page if len(self.page) else np.zeros(0, bool)

    def runs(self, host: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where runs of ``RUN_TOKENS`` start among the tokens of different pages,
        a hash of each run and its host, and the page it is on."""
        tokens, page = self.tokens[self.first], self.page[self.first]
        grams = mixed(gram_hashes(tokens, RUN_TOKENS) ^ np.uint64(_hash(host))).view(np.int64)
        start = np.flatnonzero(page[:len(grams)] == page[len(page) - len(grams):])
        return start, grams[start], page[start]


def shared_candidates(pages: list[str], host: str) -> tuple[np.ndarray, np.ndarray]:
    """Each run of a group of pages with up to ``SHARED_PAGES`` different pages that hold it, as hashes."""
    site = Site(pages)
    _, runs, page = site.runs(host)
    names = np.zeros(len(pages), np.uint64)
    for stream, i in site.streams.items():
        names[i] = _hash(stream)
    order = np.lexsort((page, runs))
    runs, page = runs[order], page[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (page[1:] != page[:-1])
    runs, page = runs[new], page[new]
    few = np.ones(len(runs), bool)
    few[SHARED_PAGES:] = runs[SHARED_PAGES:] != runs[:-SHARED_PAGES]
    return runs[few], names.view(np.int64)[page[few]]


def main_texts(pages: list[str], host: str = "", shared: np.ndarray | None = None) -> list[str]:
    """The main text of each page of one host. If they are only a group of its
    pages, ``shared`` has the hashes of their runs that are boilerplate on the host."""
    site = Site(pages)
    flat, words, first = site.flat, site.words, site.first
    seen = repeated_tokens(site.tokens[first], site.page[first])
    if shared is not None and len(shared):
        start, runs, _ = site.runs(host)
        at = start[np.isin(runs, shared)]
        for step in range(RUN_TOKENS):
            seen[at + step] = True
    share = np.zeros(len(site.tokens))
    share[first] = seen
    total = np.concatenate(([0], np.cumsum(share)))
    covered = (total[words.bounds[1:]] - total[words.bounds[:-1]]) * 2 > words.counts
    kept: list[list[str]] = [[] for _ in pages]
    declared = {i for i, place, _ in flat if place == IN_MAIN}
    for (i, place, text), repeated in zip(flat, covered.tolist()):
        if place == IN_MAIN or place == PLAIN and i not in declared and not repeated:
            kept[i].append(text)
    return ["\n".join(kept[i if i in declared else site.same[i]]) for i in range(len(pages))]


def _undeclared_hosts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hosts of pages that declare no article, once per task."""
    found: set[str] = set()
    for batch in batches:
        for host, html in zip(batch["host"], batch["page_html"]):
            name = host.as_py()
            if name not in found and all(place != IN_MAIN for place, _ in page_blocks(html.as_py())):
                found.add(name)
                yield pa.RecordBatch.from_arrays([pa.array([name], pa.string())], ["host"])


def _group_runs(group: pa.Table) -> pa.Table:
    runs, pages = shared_candidates(group["page_html"].to_pylist(), group["host"][0].as_py())
    return pa.table({"part": pa.array(np.full(len(runs), group["part"][0].as_py(), np.int64)), "run": runs, "page": pages})


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html",
                      group_chars: int = GROUP_CHARS) -> DataFrame:
    """``pages`` with ``text`` in place of the markup: the article's blocks in page
    order, one per line, with character references decoded.

    A null or empty page has an empty text. Pages whose address names no host form
    a host of their own. Hosts with more than ``group_chars`` characters are read
    in several groups, chosen by a hash of the page. Where some of their pages declare
    no article, runs are first counted over all groups. Repeated rows get equal texts; a column called ``text`` is replaced, all others come back as they were.
    """
    kept = [c for c in pages.columns if c != html and c.lower() != "text"]
    host = F.coalesce(F.regexp_extract(F.lower(F.col(f"`{url}`")), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    hosts = (pages.select(host.alias("host"), F.length(F.col(f"`{html}`")).alias("chars")).groupBy("host")
             .agg(F.sum("chars").alias("chars")).where(F.col("chars") > group_chars)
             .select("host", F.ceil(F.col("chars") / group_chars).alias("groups"))).persist()
    divided = F.broadcast(hosts) if hosts.count() <= MAX_BROADCAST_HOSTS else hosts
    rows = (pages.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"), F.col(f"`{url}`").alias("page_url"), F.coalesce(F.col(f"`{html}`"), F.lit("")).alias("page_html"),
                         host.alias("host"))
            .join(divided, "host", "left")
            .withColumn("host_group", F.pmod(F.xxhash64("page_url", F.xxhash64("page_html")), F.coalesce("groups", F.lit(1))))
            .drop("page_url"))

    def texts(group: pa.Table, shared: np.ndarray | None = None) -> pa.Table:
        found = main_texts(group["page_html"].to_pylist(), group["host"][0].as_py(), shared)
        return group.select(["kept"]).append_column("text", pa.array(found, pa.string()))

    def run(group: pa.Table) -> pa.Table:
        return texts(group)

    def run_with_shared(group: pa.Table, shared: pa.Table) -> pa.Table:
        return texts(group, shared["run"].to_numpy())

    schema = StructType([rows.schema["kept"], StructField("text", StringType())])
    # Only pages that declare no article need the runs of other groups.
    silent = (rows.where(F.col("groups").isNotNull()).select("host", "page_html")
              .mapInArrow(_undeclared_hosts, "host string").distinct().persist())
    if silent.isEmpty():
        return rows.drop("groups").groupBy("host", "host_group").applyInArrow(run, schema).select("kept.*", "text")
    parts = rows.drop("groups").withColumn("part", F.xxhash64("host", "host_group"))
    counted = parts.select("host", "part", "page_html").join(silent, "host", "left_semi")
    shared = (counted.groupBy("part").applyInArrow(_group_runs, "part long, run long, page long")
              .groupBy("run").agg(F.collect_set("page").alias("on"), F.collect_set("part").alias("parts"))
              .where(F.size("on") >= SHARED_PAGES).select("run", F.explode("parts").alias("part")))
    return parts.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(run_with_shared, schema).select("kept.*", "text")
