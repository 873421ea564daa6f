"""Url verdicts, vector codes and ranked search against plain Python on small rows.

All urls and texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import part_codes, ranked_search, url_filter

RULES = [
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "shop.org", "/sale/"),
    url_filter.Rule("allow", "www.shop.org", "/sale/"),
]


def judged(spark, urls, **options):
    rows = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(urls)], "page_id long, url string, host string, `a.b` string")
    return url_filter.judge_urls(rows, RULES, **options)


def test_the_longest_rule_decides(spark):
    cases = {
        "http://A.Org/x?y#z": ("a.org", "/x", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://m.shop.org/sale/1": ("m.shop.org", "/sale/1", "shop.org/sale/", "block"),
        "http://www.shop.org/sale/?/x": ("www.shop.org", "/sale/", "www.shop.org/sale/", "allow"),
        "http://workshop.org/sale/1": ("workshop.org", "/sale/1", "org/", "allow"),
        "x://a.org/SALE/://b": ("a.org", "/SALE/://b", "org/", "allow"),
        "http://a.org": ("a.org", "", None, None),
        "http://a.org?x=/": ("a.org", "", None, None),
        "http://a.forg/": ("a.forg", "/", None, None),
        "a.org/x": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    found = judged(spark, list(cases)).orderBy("page_id")
    assert found.columns == ["page_id", "url", "a.b", "host", "path", "rule", "verdict", "url_score"]
    for row, (host, path, rule, verdict) in zip(found.collect(), cases.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule), row
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")
        assert (row.url_score is None) == (rule is not None)
    assert found.where("url is null or url = ''").select(F.max(F.abs("url_score"))).first()[0] == 0


def test_the_model_judges_urls_without_rules(spark):
    rng = random.Random(1)

    def url(host, word):
        return f"http://{host}/{word}/{rng.choice(['river', 'stone', 'garden'])}{rng.randint(1, 999)}"

    known = [url("m.shop.org/sale", "cheap-pills") for _ in range(300)] + [url("a.org", "essays") for _ in range(900)]
    asked = [url("b.net", "cheap-pills") for _ in range(40)] + [url("b.net", "essays") for _ in range(40)]
    long = "http://b.net/" + "essays/" * 5000
    found = judged(spark, [*known, *asked, long, *asked[:1] * 2]).where("rule is null").orderBy("page_id")
    assert [r.verdict for r in found.collect()] == ["block"] * 40 + ["allow"] * 41 + ["block"] * 2
    # The counts are read in place; as a column of the rows they would be copied for each of them.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "subquery" in plan and "AS _counts" not in plan
    pages = spark.createDataFrame([(x, "z") for x in [*known, *asked]], "url string, verdict string")
    kept = url_filter.keep_allowed(pages, RULES)
    assert kept.columns == pages.columns and kept.count() == 940


def test_scores_equal_a_plain_model(spark):
    urls = [("abab", "allow"), ("abc", "allow"), ("ccb", "block"), ("", "block"), (None, "allow")]
    counts = url_filter._count(spark.createDataFrame(urls, "url string, verdict string"))
    seen = {"allow": Counter(), "block": Counter()}

    def padded(text):
        return ["<"] * url_filter.CONTEXT + list(text) + [">"]

    def ending(marks, at, size):
        return tuple(marks[at - size + 1 : at + 1]) if size <= at + 1 else ("none", *marks[: at + 1])

    for text, kind in urls[:4]:
        for at in range(url_filter.CONTEXT - 1, len(padded(text))):
            seen[kind].update(ending(padded(text), at, size) for size in range(url_filter.CONTEXT + 2))

    def log_chance(kind, text):
        marks, total = padded(text), 0.0
        for at in range(url_filter.CONTEXT, len(marks)):
            chance = 1 / url_filter.ALPHABET
            for size in range(url_filter.CONTEXT + 1):
                context = seen[kind][ending(marks, at - 1, size)]
                chance = (seen[kind][ending(marks, at, size + 1)] + url_filter.SMOOTHING * chance) / (context + url_filter.SMOOTHING)
            total += math.log(chance)
        return total / (len(marks) - url_filter.CONTEXT)

    asked = spark.createDataFrame([("abc",), ("ccd",), ("é",)], "url string").withColumn("text", F.col("url"))
    for row in url_filter.with_url_score(asked, counts, "url", "score").collect():
        assert row.score == pytest.approx(log_chance("allow", row.text) - log_chance("block", row.text), rel=1e-6)


def test_urls_of_an_empty_table(spark):
    assert judged(spark, []).count() == 0


def coded_plainly(vectors):
    """Codes, errors and codebooks by comparing every part with every entry."""
    usable = sorted((x for x in vectors if x[1] and all(y is not None and math.isfinite(y) for y in x[1])), key=lambda x: x[0])
    whole = np.array([[math.floor(256 * y) for y in x[1]] for x in usable]).reshape(len(usable), part_codes.PARTS, -1)
    books = whole[: part_codes.ENTRIES].transpose(1, 0, 2).copy()
    for step in range(part_codes.ROUNDS + 1):
        distances = ((whole[:, :, None] - books[None]) ** 2).sum(3)
        nearest = distances.argmin(2)
        if step < part_codes.ROUNDS:
            for position, entry in np.ndindex(books.shape[:2]):
                own = whole[nearest[:, position] == entry, position]
                if len(own):
                    books[position, entry] = own.sum(0) // len(own)
    codes = ["".join(f"{x:02x}" for x in row) for row in nearest]
    return {x[0]: (code, int(error)) for x, code, error in zip(usable, codes, distances.min(2).sum(1), strict=True)}, books


def test_prefixes_share_their_distances(monkeypatch):
    monkeypatch.setattr(part_codes, "LEAVES", 7)  # many runs of leaves
    rng = np.random.default_rng(2)
    leaves = np.unique(rng.integers(-3, 3, (400, 4)), axis=0)
    entries = rng.integers(-3, 3, (20, 4))
    codes, least = part_codes.nearest_entries(leaves, entries)
    distances = ((leaves[:, None] - entries) ** 2).sum(2)
    assert (codes == distances.argmin(1)).all() and (least == distances.min(1)).all()


def test_vector_codes_equal_comparing_all_entries(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, (rng.integers(-9, 9, 32) / 100).tolist(), f"g{i % 3}" if i % 4 else None) for i in range(700)]
    vectors += [(1000 + i, vectors[7][1], "copies") for i in range(300)]
    odd = [(2000, None, "g1"), (2001, [None] * 32, "g1"), (2002, [float("nan")] * 32, None), (2003, [float("inf")] * 32, None)]
    table = spark.createDataFrame([(*x, "z") for x in [*vectors, *odd]], "vec_id long, embedding array<float>, label string, code string")
    vectors = [tuple(x)[:3] for x in table.collect()]
    expected, books = coded_plainly(vectors)
    found = part_codes.fit_codebooks(table.repartition(5))
    assert (found == books).all()
    coded = part_codes.encode_vectors(table, found)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    rows = part_codes.with_group_error(coded, "label", "label_error").collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == expected and len(rows) == len(expected)
    sums = Counter()
    for vec_id, _, label in vectors:
        sums[label] += expected.get(vec_id, ("", 0))[1]
    assert all(r.label_error == sums[r.label] for r in rows)
    one = next(r for r in rows if r.vec_id == 5)
    restored = np.floor(np.float32(vectors[5][1]).astype(float) * 256) - part_codes.decode(one.code, books) * 256
    assert (restored**2).sum() == one.error


def test_codes_of_few_and_of_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(1, [1e300] * 16), (2, [-1.0] * 16), (None, [0.0] * 16)], schema)
    codes = {r.vec_id: (r.code, r.error) for r in part_codes.encode_vectors(few, part_codes.fit_codebooks(few)).collect()}
    assert codes == {1: ("00" * 16, 0), 2: ("01" * 16, 0), None: ("02" * 16, 0)}
    none = spark.createDataFrame([(1, None)], schema)
    assert part_codes.encode_vectors(none, part_codes.fit_codebooks(none)).count() == 0
    with pytest.raises(ValueError, match="multiple"):
        part_codes.fit_codebooks(spark.createDataFrame([(1, [1.0] * 15)], schema))


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def ranked_plainly(docs, items, k):
    """The ranking by scoring every document for every query."""
    lower = {x: x + 32 for x in range(ord("A"), ord("Z") + 1)}
    held = [(i, Counter(TERM.findall((text or "").translate(lower)))) for i, text in docs]
    held = [(i, x) for i, x in held if x]
    total = sum(sum(x.values()) for _, x in held)
    spread = Counter(term for _, x in held for term in x)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(TERM.findall((text or "").translate(lower)))
    result = []
    for item, terms in asked.items():
        scores = []
        for i, counts in held:
            scale = 50 + 50 * sum(counts.values()) * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * spread[x] + 1))) * (10**9 * counts[x] // (1000 * counts[x] + 20 * scale))
                for x in terms & counts.keys()
            )
            if score > 0:
                scores.append((-score, math.inf if i is None else i))
        best = enumerate(sorted(scores)[:k], 1)
        result += [(item, rank, None if i == math.inf else i, -score) for rank, (score, i) in best]
    return Counter(result)


@pytest.fixture(scope="module")
def searched():
    rng = random.Random(8)
    names = [f"{a}{b}" for a in "river stone Été 市場 ñandú x9".split() for b in range(12)]

    def text(size):
        return "".join(rng.choice(names) + rng.choice([" ", ", ", "_", "\n", "\x7f", "-"]) for _ in range(size))

    docs = [(i, text(rng.randint(1, 40))) for i in range(400)] + [(500, text(30_000)), (501, None), (502, ""), (503, " ?! ")]
    docs += [(600 + i, docs[3][1]) for i in range(40)] + [docs[5], docs[5], (None, docs[3][1]), (None, "river1")]
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(20, None), (21, "unknown"), (22, docs[3][1]), (3, "stone1"), (None, "x91")]
    return docs, items


@pytest.mark.parametrize("query_bytes", [1 << 20, 200])
def test_ranking_equals_scoring_all_documents(spark, monkeypatch, searched, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)  # with 200, queries come in several blocks
    docs, items = searched
    table = spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, score int").repartition(3)
    found = ranked_search.search_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert Counter(tuple(r) for r in found.collect()) == ranked_plainly(docs, items, 7)


def test_terms_of_one_character_count_in_every_document(spark):
    docs = [(i, " ".join("abcdefghijklmnopqrstuvwxyz0123456789"[i % 7 :: 5])) for i in range(200)]
    items = [(i, letter) for i, letter in enumerate("aeiou1357")] + [(20, "a b c d e 1 2 3")]
    table = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    found = ranked_search.search_documents(table, spark.createDataFrame(items, "item_id long, text string"), k=150)
    assert Counter(tuple(r) for r in found.collect()) == ranked_plainly(docs, items, 150)


def test_bounds_leave_no_document_out(spark, monkeypatch, searched):
    monkeypatch.setattr(ranked_search, "WIDTH", 16)  # many terms share a place
    monkeypatch.setattr(ranked_search, "STEP", 3)
    docs, items = searched
    docs = [x for x in docs if x[0] is not None]
    queries = ranked_search.Queries.read(items)
    collection = ranked_search._measure(spark.createDataFrame(docs, "doc_id long, text string"), queries)
    best, scored = ranked_search.Ranking(queries, collection, 7), []
    exact = best._exact
    monkeypatch.setattr(best, "_exact", lambda document, *x: scored.append(len(document)) or exact(document, *x))
    for at in range(0, len(docs), 50):
        part = docs[at : at + 50]
        best.add(np.array([x[0] for x in part]), ranked_search.terms(pa.array([x[1] for x in part], pa.string())))
    found = Counter(zip((queries.ids[x] for x in best.item), best.document.tolist(), best.score.tolist(), strict=True))
    assert found == Counter((item, doc, score) for item, _, doc, score in ranked_plainly(docs, items, 7).elements())
    assert sum(scored) < len(docs) * len(queries.ids) / 2


def test_search_without_documents_or_queries(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search_documents(docs.where("false"), items).count() == 0
    assert ranked_search.search_documents(docs, items.where("false")).count() == 0
