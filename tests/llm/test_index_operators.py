"""Vector search, token alignment and infilling, against plain versions."""

import bisect
import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowtide.llm import infilling, token_alignment, vector_search
from flowtide.llm.perfect_hash import PARTS, PerfectHash, build_part, part_of
from flowtide.llm.text_arrays import Texts

#: Made-up texts with what tokenizers treat specially.
ODD_TEXTS = [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a \n b\tc", "\n", "x\r\n y", "<|endoftext|> <s> </s>",
             "a▁b", "▁", "naïve café 你好 🙂🙂 é", " z 　y", "it's 12,345.67!!!", "   indent\n    more", "x\x00y",
             "<P> in a text", "=" * 500, " " * 700 + "end", "ab" * 3000, "The same words. " * 40]


def sentences(rng, count):
    words = ["tokens", "of", "two", "vocabularies", "Alignment", "zu", "größer", "l'été", "42", "(x)", "don't", "aaa\nbbb"]
    return [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(count)]


# --- nearest vectors ---------------------------------------------------------

def exact_neighbours(rows, queries, k):
    """Each query's nearest keys with their cosines, by comparing all rows."""
    keys, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    found = {}
    for key, vector in queries:
        cosines = vectors @ (np.array(vector, float) / np.linalg.norm(vector))
        order = [i for i in np.lexsort((keys, -cosines.round(12))) if keys[i] != key][:k]
        found[key] = [(int(keys[i]), cosines[i]) for i in order]
    return found


def neighbours(df):
    found = defaultdict(list)
    for row in df.orderBy("query_id", "rank").collect():
        found[row["query_id"]].append((row["vec_id"], row["score"]))
        assert row["rank"] == len(found[row["query_id"]])
    return found


def made_up_vectors(rng, count, size=16):
    centres = rng.normal(size=(40, size))
    return [(i, (centres[i % 40] + 0.6 * rng.normal(size=size)).tolist()) for i in range(count)]


def test_most_true_neighbours_are_found(spark):
    rows = made_up_vectors(np.random.default_rng(3), 4000)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(6)
    queries = [r for r in rows if r[0] % 20 == 0]
    got = neighbours(vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), held=100))
    expected = exact_neighbours(rows, queries, 5)
    assert set(got) == set(expected)
    shared = [len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected]
    assert np.mean(shared) / 5 >= 0.9
    right = {(q, i): s for q, found in exact_neighbours(rows, queries, 4000).items() for i, s in found}
    assert all(abs(s - right[q, i]) < 1e-12 for q, found in got.items() for i, s in found)


def test_copies_ties_and_invalid_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = ([(i, [1.0, 2.0, 0.0]) for i in range(30)] + [(30, [2.0, 4.0, 0.0]), (31, [0.0, 1.0, 1.0]), (32, [1e150, 0.0, 0.0])]
            + [(31, [0.0, 1.0, 1.0])])
    odd = [(50, None), (51, [0.0, 0.0, 0.0]), (52, [1.0, None, 0.0]), (53, [nan, 1.0, 0.0]), (54, [inf, 1.0, 0.0]),
           (55, [1.0, 2.0]), (None, [1.0, 2.0, 0.0]), (56, [])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, score string")
    got = neighbours(vector_search.nearest_vectors(vectors, vectors, recall=1.0))
    expected = exact_neighbours(sorted({i: v for i, v in rows}.items()), rows, 5)
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in f] for q, f in expected.items()}


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = neighbours(vector_search.nearest_vectors(vectors, vectors))
    assert {q: [i for i, _ in found] for q, found in got.items()} == {1: [2, 3], 2: [1, 3], 3: [2, 1]}
    assert neighbours(vector_search.nearest_vectors(vectors.where("vec_id = 1"), vectors.where("vec_id = 1"))) == {}
    assert neighbours(vector_search.nearest_vectors(vectors.where("false"), vectors)) == {}


# --- token alignment ---------------------------------------------------------

def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**63, 20_000).astype(np.uint64))
    built = {p: build_part(keys[part_of(keys) == p]) for p in range(PARTS)}
    numbers = PerfectHash({p: b[:2] for p, b in built.items()}).numbers(keys)
    assert sorted(numbers.tolist()) == list(range(len(keys)))
    assert (np.concatenate([b[2] for _, b in sorted(built.items())])[numbers] == keys).all()
    assert (PerfectHash({}).numbers(keys[:3]) == -1).all()


def plain_alignment(texts):
    """Both tokenizers over whole texts, links one by one."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        pieces = [token_alignment.load_tokenizer(file.read()).pieces for file in (a, b)]
    aligned, documents = [], Counter()
    for text in texts:
        sides = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        spelt = [[p[i] for i in ids] for p, ids in zip(pieces, sides)]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelt):
            aligned.append([])
            continue
        ends = [list(accumulate(map(len, s))) for s in spelt]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in cuts]
        for side in (0, 1):
            for i, end in zip(sides[side], ends[side]):
                groups[bisect.bisect_left(cuts, end)][side].append(i)
        aligned.append(groups)
        documents.update({(x, y) for a, b in groups for x in a for y in b})
    best = Counter()
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    out = []
    for groups in aligned:
        links = [(x, y) for a, b in groups for x in a for y in b]
        out.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                    sum(documents[link] == best[link[0]] for link in links), sum(documents[link] for link in links),
                    ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)))
    return out


@pytest.mark.parametrize("held_pairs", [token_alignment.MAX_HELD_PAIRS, 60])
def test_alignment_equals_whole_texts_encoded_one_by_one(spark, held_pairs):
    texts = ODD_TEXTS + sentences(random.Random(7), 60)
    docs = spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate(texts)], "doc_id long, text string, n_best_ string, n_a int")
    got = token_alignment.align_tokens(docs.repartition(5), held_pairs=held_pairs).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == texts and {r["n_best_"] for r in got} == {"x"}
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert [tuple(r[n] for n in names) for r in got] == plain_alignment(texts)


def test_alignment_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs).count() == 0


# --- filling in the middle ----------------------------------------------------

def test_rank_index_gives_every_offset():
    rng = np.random.default_rng(9)
    lists = [np.cumsum(rng.integers(0, high, size)) for high, size in ((2, 1), (3, 5000), (2000, 3000), (2, 2))]
    lists.append(np.concatenate((np.arange(500), 10**6 + np.arange(500))))
    offsets, bounds = np.concatenate(lists), np.cumsum([0, *map(len, lists)])
    index = infilling.RankIndex(offsets, bounds)
    assert (index.offsets(np.arange(len(offsets))) == offsets).all()
    assert len(infilling.RankIndex(np.cumsum(rng.integers(1, 9, 5000)), np.array([0, 5000])).ranks) < 100
    assert len(infilling.unit_index(Texts(pa.array([], "string")))[0].ranks) == 0


def plain_infilling(key, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_a_plain_version_and_can_be_undone(spark):
    texts = ODD_TEXTS * 8 + sentences(random.Random(8), 100)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, output string").repartition(4)
    cut = infilling.fill_in_middle(docs).withColumn("restored", infilling.restored_text(F.col("output"), F.col("form")))
    got = cut.orderBy("doc_id").collect()
    assert [tuple(r[c] for c in ("n", "form", "prefix_chars", "middle_chars", "output")) for r in got] == [
        plain_infilling(i, t) for i, t in enumerate(texts)]
    assert [r["restored"] for r in got] == [t or "" for t in texts]
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.where("false")).count() == 0
