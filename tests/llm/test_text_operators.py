"""Operators on single texts, against plain versions that read one text at a time."""

import hashlib
import itertools
import os
import random
import time
import re
from collections import Counter

import numpy as np

from flowtide.llm import decontamination, html_text, quality_rules, quality_score, secret_scan, token_counts
from flowtide.llm.text_statistics import with_statistics

SCHEMA = "doc_id long, text string, secrets string, n_words string"


def documents(spark, texts):
    """Rows with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "old", "old") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


# --- secrets -----------------------------------------------------------------

# All credentials below are made up for the tests.
SECRET_PARTS = ["password", "Token", "api_key", "apikey", "SECRET", "=", ": ", "='", " ", "\n", "é", "abcdefgh12",
                "AKIA", "ABCDEFGH1234", "0123456789abcdef" * 2, "abc", "token=", "ab", "x" * 9,
                "-----BEGIN RSA PRIVATE KEY-----"]
PLAIN_RULES = [
    ("assign", r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD])|(?:[pP][aA][sS][sS][wW][dD])|(?:[sS][eE][cC][rR][eE][tT])"""
     r"""|(?:[tT][oO][kK][eE][nN])|(?:[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]


def plain_secrets(text):
    return sorted((m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(PLAIN_RULES)
                  for m in re.finditer(p, text or "") if len(m.group(g)) >= least)


def test_secrets_equal_a_rule_by_rule_scan(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(SECRET_PARTS, k=rng.randint(0, 9))) for _ in range(800)]
    texts += [None, "", "token=" + " " * 5000 + "abcdefgh", "f" * 9000, ("lorem " * 300 + "token: ") * 3 + "abcdefgh"]
    texts += texts[:5]
    got = by_id(secret_scan.scan_secrets(documents(spark, texts)))
    kinds = [r[0] for r in PLAIN_RULES]
    for i, text in enumerate(texts):
        base = [(s["start"], kinds.index(s["kind"]), s["end"]) for s in got[i]["secrets"] if s["kind"] in kinds]
        assert base == plain_secrets(text), text
    assert got[0]["n_words"] == "old"
    assert any(s["kind"] == "private_key" for r in got.values() for s in r["secrets"])


def test_automaton_reports_every_text_with_a_match():
    rules = secret_scan.RULES
    auto = secret_scan.compiled(rules)
    rng = random.Random(6)
    for _ in range(500):
        text = "".join(rng.choices(SECRET_PARTS, k=8)) + rng.choice(["", "a" * 3000, " " * 3000]) + "=abcdefgh"
        if secret_scan.find_spans(text, rules):
            assert secret_scan._runs(auto, np.frombuffer(text.encode(), np.uint8)).any()


# --- statistics and quality --------------------------------------------------

def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    repeated = {i + j for i, r in enumerate(runs) if seen[r] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(7)
    parts = ["a", "b", "é€", "word", " ", "  ", "\n", "\t", "\r\n", "#", "x<y", "a b c d e ", "line\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)] + [None, "", "a b c d e " * 9000, " \n "]
    got = by_id(with_statistics(documents(spark, texts)))
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_statistics(text)
        assert r["secrets"] == "old"


def labelled(spark, count):
    """Made-up prose, and made-up junk full of symbols, which is labelled 0."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = []
    for i in range(count):
        words = rng.choices(vocabulary, k=rng.randint(20, 90))
        bad = i % 4 == 0
        rows.append((i, " ".join(w + ("###" if bad and j % 2 else "") for j, w in enumerate(words)), int(not bad)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 2 == 0] + [(None, 1), (4, None)], "doc_id long, quality int")
    return docs, labels, {i: q for i, _, q in rows}


def test_learned_rules_reject_junk_and_keep_prose(spark):
    docs, labels, truth = labelled(spark, 900)
    rules = quality_rules.fit_rules(docs, labels)
    assert rules and all(r.precision >= 0.95 for r in rules) and "symbol_share" in str(rules[0])
    got = by_id(quality_rules.judge_documents(docs, rules))
    assert all(got[i]["kept"] == bool(q) for i, q in truth.items())


def test_rules_without_labels_only_apply_the_base_limits(spark):
    docs = documents(spark, [None, "", "too short", " ".join(map(str, range(12))), "a b c d e " * 9])
    assert quality_rules.fit_rules(docs, spark.createDataFrame([], "doc_id long, quality int")) == []
    got = by_id(quality_rules.judge_documents(docs, []))
    assert [got[i]["kept"] for i in range(5)] == [False, False, False, True, False]


def test_scores_separate_held_out_documents(spark):
    docs, labels, truth = labelled(spark, 900)
    got = by_id(quality_score.score_quality(docs, labels))
    held = [i for i, r in got.items() if r["held_out"]]
    assert len(got) == 900 and 100 < len(held) < 260
    assert np.mean([got[i]["predicted"] == truth[i] for i in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_scores_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = by_id(quality_score.score_quality(documents(spark, [None, "", "some text"]), none))
    assert [got[i]["score"] for i in range(3)] == [0.5] * 3
    assert quality_score.score_quality(documents(spark, ["a"]).limit(0), none).count() == 0


# --- benchmark passages ------------------------------------------------------

def plain_overlap(text, items):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(text), set(), set()
    for name, item in items:
        own = cut(item)
        size = min(13, len(own))
        for a, b in itertools.product(range(len(own) - size + 1 if own else 0), range(len(words) - size + 1)):
            if own[a:a + size] == words[b:b + size]:
                hit.update(range(b, b + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_overlaps_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdé", k=3)) for _ in range(60)]
    prose = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=n))
    items = [(i, prose(rng.choice([4, 12, 13, 14, 40]))) for i in range(12)] + [(90, None), (91, ""), (92, "!!"), (7, "same id")]
    items.append((93, items[3][1]))
    texts = [None, "", "?", items[0][1].upper()]
    for _ in range(60):
        own = rng.choice(items[:12])[1].split()
        a = rng.randint(0, len(own))
        texts.append(" ".join([prose(rng.randint(0, 50)), *own[a:a + rng.randint(3, 40)], prose(rng.randint(0, 50))]))
    texts += texts[5:9]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    got = by_id(decontamination.find_contamination(docs, benchmark))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r["n_words"], r["n_hit"], r["items"]) == plain_overlap(text, items)
        assert r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"])
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not r["contaminated"] for r in got.values())
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_items_without_an_id_are_found_too(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    benchmark = spark.createDataFrame([(None, passage), (5, "some other item")], "item_id long, text string")
    got = by_id(decontamination.find_contamination(documents(spark, [f"so {passage}", "clean"]), benchmark))
    assert (got[0]["n_hit"], got[0]["items"], got[0]["contaminated"]) == (13, [], True)
    assert not got[1]["contaminated"]


# --- tokens ------------------------------------------------------------------

def test_token_counts_equal_the_best_split_of_each_word():
    scores = {b"a": -3.013, b"b": -3.517, b"ab": -4.0231, b"ba": -4.5377, b"abab": -5.0419, b" ": -2.0573, b" a": -3.1617, b"bb": -9.0}
    worst = min(scores.values()) - 10

    def best(raw):
        options = [(0.0, 0)] if not raw else []
        for n in range(1, len(raw) + 1):
            if raw[:n] in scores or n == 1:
                score, count = best(raw[n:])
                options.append((score + scores.get(raw[:n], worst), count + 1))
        return max(options, key=lambda x: round(x[0], 9))

    words = ["".join(w) for n in range(1, 7) for w in itertools.product("ab ", repeat=n)] + ["", "é", "ac"]
    got = token_counts.count_tokens(words, token_counts.Pieces(scores))
    assert got == {w: best(w.encode())[1] for w in words}
    assert got["abab"] == 1 and got[""] == 0 and got["é"] == 2


def test_token_counts_of_documents(spark, tmp_path):
    import base64
    pieces = [bytes([b]) for b in range(256)] + [b"the", b" the", b" cat"]
    path = tmp_path / "pieces"
    path.write_bytes(b"\n".join(base64.b64encode(p) + b" %d" % r for r, p in enumerate(reversed(pieces))))
    got = by_id(token_counts.with_token_counts(documents(spark, ["the the cat", None, "", "zz " * 20000]), str(path)))
    assert [got[i]["n_tokens"] for i in range(4)] == [3, 0, 0, 60000]


# --- pages -------------------------------------------------------------------

def page(body, host="a.example"):
    return f"http://{host}/{hashlib.md5(body.encode()).hexdigest()}", f"<html><head><title>T</title></head><body>{body}</body></html>"


def test_rules_are_judged_by_rows_that_did_not_grow_them():
    rng = np.random.default_rng(9)
    fold = np.arange(600) % 3 == 0
    value = rng.random(600)
    high = value > 0.7
    learned = quality_rules.learn_rules({"share": value}, high, fold)
    assert len(learned) == 1 and learned[0].precision == 1.0
    # The same pattern does not hold in the other fold, so no rule may come of it.
    assert quality_rules.learn_rules({"share": value}, high & ~fold, fold) == []


def test_main_text_of_marked_up_pages(spark):
    cases = [
        (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
        ("<nav><a>Home</a></nav><article><h1>A &lt;b&gt;</h1><p>One\n <b>two</b>three<p>Four<br>five</article><footer>F</footer>",
         "A <b>\nOne twothree\nFour five"),
        ("<article><p>Text</p><div class='comments'><p>me too</p></div><aside>x</aside><script>'</p>'</script></article>", "Text"),
        ("<main><form><input>Name</form><p>Body</p></main><div class=\"cookie-notice\">We use cookies</div>", "Body"),
        ("<header>Site</header><div id=content><p>Alpha</p><table><tr><td>1<td>2</table></div><!-- <p>no</p> -->", "Alpha\n1\n2"),
        ("<article><p>never closed", "never closed"), ("<style>p{}</style><p>x < y</p>", "x < y"),
    ]
    rows = [(i, None if i % 3 == 0 else f"http://h{i}.example/", html, "old") for i, (html, _) in enumerate(cases)]
    pages = spark.createDataFrame(rows + rows[3:5], "page_id long, url string, html string, text string")
    got = html_text.extract_main_text(pages).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        assert r["text"] == cases[r["page_id"]][1]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_names_and_forms_never_hide_the_article():
    text = lambda html: html_text.main_texts([html])[0]
    for html in ("<div class='content has-sidebar'><p>Body</p></div>", "<div id=page class='no-header'>Body</div>",
                 "<article class='post comments-open'>Body</article>", "<article class='post comments'>Body</article>",
                 "<div class=widget><nav>Home</nav><main>Body</main></div>", "<form id=f><div>Body</div></form>",
                 "<form><nav>Home</nav><div class=search><article>Body</article></div></form>",
                 "<div class='cookie-notice'>We use cookies</div><p>Body</p>", "<p>Body</p><form>Name</form>",
                 "<p>Body <span class=ad>Buy</span></p>", "<div class=comments><form>Your comment</form></div>Body"):
        assert text(html) == "Body", html


def test_parts_around_the_article_are_left_out():
    text = lambda html: html_text.main_texts([html])[0]
    for name in ("comment-list", "comments-area", "comments-section", "ad-slot", "related-posts", "site-header", "site-footer",
                 "top-menu", "adSlot", "c-comment__list", "post-comments", "sidebar-1"):
        for body in (f"<article><p>Body</p><div class='x {name}'>Other</div></article>", f"<div id={name}>Other</div><p>Body</p>"):
            assert text(body) == "Body", body
    for html in ("<p>Body</p><div hidden>x</div>", "<p>Body</p><div style='color:red;display: none'>x</div>",
                 "<p>Bo<span hidden>x</span>dy</p>", "<div style=display:none><article>Body</article></div>",
                 "<article><div class=header>Body</div></article>", "<div class=entry-header>Body</div>",
                 "<p class='not hidden' data-hidden title='display:none'>Body</p>"):
        assert text(html) == "Body", html


def test_broken_markup_is_read_once():
    # Made-up pages of unclosed markup: a scan that starts again at every tag would take minutes.
    n = 100_000
    for part in ("a <b ", "<![CDATA[ ", "<!x ", "<a b='", "<a \"'>", "<b>", "<i><p></b>", "<div class=menu>", "</p>", "<!--", "<a <a x",
                 "<title", "<textarea>", "&#", "<a class "):
        for html in (part * n, "<i>" + part * n + "</i>" * n, part * n + "'>\""):
            started = time.process_time()
            html_text.page_blocks(html)
            assert time.process_time() - started < 10, part
    assert html_text.main_texts(["a < b <i c='x>d</i> <p>e", "<p title='>'>f</p>g <h"]) == ["a < b d\ne", "f\ng <h"]


def test_pages_keep_columns_of_any_name(spark):
    names = ["url", "host", "groups", "host_group", "page_html", "page_url", "part", "kept", "a b.c"]
    rows = [[f"http://{i % 2}.example/{i}", *(f"{name}{i}" for name in names[1:]), f"<p>{i}</p>"] for i in range(6)]
    pages = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in [*names, "html"]))
    for group_chars in (1_000_000, 10):
        got = html_text.extract_main_text(pages, group_chars=group_chars)
        assert got.columns == [*names, "text"]
        assert sorted(map(list, got.collect())) == sorted(r[:-1] + [str(i)] for i, r in enumerate(rows))


def test_repeated_runs_of_a_host_are_removed_where_markup_is_silent(spark):
    rng = random.Random(10)
    notice = "All rights to these pages stay with the people who wrote them down"
    bodies = [" ".join(str(rng.random()) for _ in range(30)) for _ in range(12)]
    rows = [page(f"<div>{notice}</div><div>{b}</div>") for b in bodies] + [page(f"<div>{notice}</div>", "b.example")]
    got = {r["url"]: r["text"] for r in html_text.extract_main_text(
        spark.createDataFrame(rows, "url string, html string")).collect()}
    assert [got[u] for u, _ in rows] == bodies + [notice]


def test_texts_do_not_depend_on_the_size_of_the_host(spark):
    rng = random.Random(11)
    notice = "All rights to these pages stay with the people who wrote them down"
    bodies = [" ".join(str(rng.random()) for _ in range(30)) for _ in range(60)]
    rows = [page(f"<div>{notice}</div><div>{b}</div>" if i % 10 == 0 else f"<article>{b}</article>")
            for i, b in enumerate(bodies)]
    rows += [page(f"<div>{notice}</div><div>{b}</div>", f"{i}.example") for i, b in enumerate(bodies[:2])]
    pages = spark.createDataFrame(rows, "url string, html string")
    for group_chars in (1_000_000, 1500):
        got = {r["url"]: r["text"] for r in html_text.extract_main_text(pages, group_chars=group_chars).collect()}
        assert [got[u] for u, _ in rows] == bodies + [f"{notice}\n{b}" for b in bodies[:2]]


def test_repeated_tokens_equal_a_count_of_all_runs():
    rng = np.random.default_rng(3)
    tokens, pages = rng.integers(0, 2, 400), np.sort(rng.integers(0, 9, 400))
    owners = {}
    run = lambda i: tuple(tokens[i:i + 8])
    whole = [i for i in range(393) if pages[i] == pages[i + 7]]
    for i in whole:
        owners.setdefault(run(i), set()).add(pages[i])
    expected = {i + j for i in whole if len(owners[run(i)]) >= 3 for j in range(8)}
    assert set(np.flatnonzero(html_text.repeated_tokens(tokens, pages))) == expected


def test_article_text_of_stored_pages(spark, sf001):
    rows = html_text.extract_main_text(spark.read.parquet(os.path.join(sf001, "pages.parquet"))).collect()
    assert len(rows) == 250 and all(r["text"] and "track(" not in r["text"] and "©" not in r["text"] for r in rows)
