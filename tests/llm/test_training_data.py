"""Training-data operators on small rows built here, odd ones included, against plain Python.

All texts are made up for the tests, the insults and the junk included.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import (
    language_id,
    line_rules,
    mixing,
    near_duplicates,
    packed_tokens,
    packing,
    ppm,
    projected_neighbours,
    quality_model,
    toxicity,
)
from tessera.llm.components import connected_components
from tessera.llm.tokenizing import PieceEncoder

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, score string, epoch string, row_key string, node string"
WORDS = "river stone market window garden letter winter bridge copper lantern meadow harbour".split()


def sentence(rng, count=12):
    return " ".join(rng.choice(WORDS) for _ in range(count)).capitalize() + "."


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "one", "é ü ñ", "a  b\n\n c,d.e", " ".join(rng.choice(WORDS) for _ in range(60_000))]
    texts += ["\n".join(sentence(rng) for _ in range(5)) for _ in range(30)]
    base = texts[-1].split(" ")
    texts += [" ".join([*base[:-1], word]) for word in ("first", "second")]
    rows = [(i, text) for i, text in enumerate(texts)]
    return [*rows, rows[8], rows[8], (9, "another text under a used id"), (None, "no id at all"), (None, None)]


def table(spark, rows):
    return spark.createDataFrame([(*x, None, "s", "x", "y", "z", "w") for x in rows], SCHEMA).repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name,spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_pieces_encode_like_the_whole_text(name, spaced):
    encoder, rng = PieceEncoder(tokenizer(name), spaced, kept_bytes=10_000), random.Random(1)
    plain = Tokenizer.from_file(tokenizer(name))
    parts = ["a", "Word", " ", "  ", "\n", "\t", "'s", ",", ".", "é", "É", "1", "½", "!", "́", "İ", "\x85", "\x01", "　", "ß", "٣", "$$", "#", "&", "x" * 200]
    assert encoder.encode("Hello <|endoftext|> world") == np.array(plain.encode("Hello <|endoftext|> world", add_special_tokens=False).ids, "<u4").tobytes()
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 20)))
        whole = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole, ascii(text)


def test_packed_bits_round_trip():
    rng = np.random.default_rng(0)
    for bits in range(1, 33):
        ids = rng.integers(0, 1 << bits, 1003, dtype=np.uint64).astype(np.uint32)
        data = packed_tokens.pack_bits(ids, bits)
        assert len(data) == bits * 126 and (packed_tokens.unpack_bits(data, bits, 1003) == ids).all()


def test_token_shards_round_trip(spark, odd_rows, scratch_dir):
    path = tokenizer("byte_bpe_50k.json")
    packed_tokens.write_token_shards(table(spark, odd_rows), f"{scratch_dir}/shards", path, end_id=2)
    found = packed_tokens.read_token_documents(spark, f"{scratch_dir}/shards").orderBy("start").collect()
    encode = PieceEncoder(path, True).tokenizer.encode
    expected = Counter((x, (*encode(t or "", add_special_tokens=False).ids, 2)) for x, t in odd_rows)
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == expected
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids) and found[0].doc_id is None
    shard = spark.read.parquet(f"{scratch_dir}/shards/manifest").orderBy("shard").first()
    reader = packed_tokens.ShardReader(shard.uri)
    assert reader.document(reader.documents - 1).tolist() == found[shard.n_docs - 1].ids


def test_packing_holds_every_id_once(spark, odd_rows):
    pieces = packing.pack_documents(table(spark, odd_rows), tokenizer("word_bpe_49k.json"), end_id=1, size=64).collect()
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)[:200]
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) <= 64
        if sequence > 1 << 62:
            break
    assert sum(p.length for p in pieces) == sum(p.doc_tokens for p in pieces if p.start == 0)
    whole = [p.ids for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == 6]
    encoded = PieceEncoder(tokenizer("word_bpe_49k.json"), False).encode(dict(odd_rows[:8])[6])
    assert [x for ids in whole for x in ids] == [*np.frombuffer(encoded, "<u4").tolist(), 1]


def test_packing_merges_leftovers_of_few_tasks_at_once(spark):
    # One text in each task, so every text is a leftover.
    docs = spark.range(0, 40, 1, 40).select(F.col("id").alias("doc_id"), F.lit("river stone").alias("text"))
    pieces = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), end_id=1).collect()
    together = Counter(p.sequence_id for p in pieces)
    assert sorted(p.doc_id for p in pieces) == list(range(40))
    assert sorted(together.values()) == [8, 16, 16]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 8])
def test_near_duplicates_match_comparing_all_pairs(spark, odd_rows, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)  # with 8, groups are dealt out in blocks
    rng = random.Random(2)
    base = [rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(120)]
    rows = list(odd_rows)
    for i in range(60):  # copies of one text with up to six changed words
        copy = list(base)
        for _ in range(i % 7):
            copy[rng.randrange(120)] = f"changed{rng.random()}"
        rows.append((1000 + i, " ".join(copy)))
    rows = [x for x in rows if x[0] is not None]
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if x == group[i] else x for x in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    expected = Counter((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))
    found = near_duplicates.near_duplicates(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    kept = near_duplicates.drop_near_duplicates(table(spark, rows))
    assert kept.columns == table(spark, rows).columns
    assert kept.count() == len({g for i, g in enumerate(group) if sets[i]}) + len({rows[i][0] for i in range(len(rows)) if not sets[i]})


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_scaled_copies_tie(spark):
    rng = np.random.default_rng(9)
    base = rng.standard_normal(16)
    vectors = [(i, (base * (1 + i / 7)).tolist()) for i in range(40)] + [(100 + i, rng.standard_normal(16).tolist()) for i in range(400)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = projected_neighbours.nearest_neighbours(frame, frame.where("vec_id in (0, 3)"), k=5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5, 0, 1, 2, 4, 5]


@pytest.mark.parametrize("block", [projected_neighbours.BLOCK_ROWS, 300])
def test_neighbours_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(projected_neighbours, "BLOCK_ROWS", block)  # with 300, rows and queries come in several blocks
    rng = np.random.default_rng(4)
    vectors = [(i, rng.standard_normal(16).tolist()) for i in range(1500)]
    vectors += [(2000 + i, vectors[3][1]) for i in range(30)]  # copies tie, the smallest ids win
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (3004, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>")
    found = projected_neighbours.nearest_neighbours(frame, frame.where("vec_id % 50 = 3 or vec_id >= 3000"), k=5).collect()
    matrix, ids = np.array([x[1] for x in vectors]), np.array([x[0] for x in vectors])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    queries = [i for i in ids if i % 50 == 3]
    for query in queries:
        cosines = np.round(matrix @ matrix[ids == query][0], 12)
        cosines[ids == query] = -2
        best = ids[np.lexsort((ids, -cosines))[:5]].tolist()
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)]
        hits += len({*own} & {*best})
        if query == 3:
            assert own == [2000, 2001, 2002, 2003, 2004]
    assert len(found) == 5 * len(queries) and hits >= 0.9 * 5 * len(queries)


def test_shortages_go_to_siblings_before_ancestors():
    tokens = {("web", "en"): 10, ("web", "de"): 500, ("books", "en"): 500}
    given = mixing.leaf_budgets(tokens, {("web",): 1, ("books",): 1}, 200, max_epochs=1)
    assert given == {("web", "en"): 10, ("web", "de"): pytest.approx(90), ("books", "en"): pytest.approx(100)}


def test_children_without_weight_or_name():
    # What a child of weight 0 holds is no room for its parent.
    tokens = {("a", "x"): 20, ("a", "y"): 500, ("b", "z"): 500}
    given = mixing.leaf_budgets(tokens, {("a", "y"): 0, ("a", "x"): 1}, 100, max_epochs=1)
    assert given == {("a", "x"): 20, ("a", "y"): 0, ("b", "z"): pytest.approx(80)}
    # Unnamed languages share a small part, however many there are.
    tokens = {(x,): 10_000 for x in ("en", "de", "??", None)}
    given = mixing.leaf_budgets(tokens, {("en",): 0.6, ("de",): 0.4}, 1050, max_epochs=1)
    assert given == {("en",): pytest.approx(600), ("de",): pytest.approx(400), ("??",): pytest.approx(25), (None,): pytest.approx(25)}


def test_budgets_equal_handing_out_small_sums():
    """Hand out the budget bit by bit, each time down the path that is furthest behind its weight."""
    rng = random.Random(4)
    for _ in range(20):
        tokens = {(a, b, c): rng.choice([0, 5, 40, 200]) for a in "ab" for b in "xy" for c in "12"}
        weights = {x[:n]: rng.choice([0, 1, 2, 3]) for x in tokens for n in (1, 2, 3)}
        budget = rng.choice([50, 300, 5000])
        spent: Counter = Counter()

        def open_(node):
            if len(node) == 3:
                return spent[node] < tokens[node] * 2 - 1e-6
            return any(weights[x] and open_(x) for x in {x[: len(node) + 1] for x in tokens if x[: len(node)] == node})

        step = budget / 2000
        for _ in range(2000):
            node = ()
            while len(node) < 3:
                children = sorted({x[: len(node) + 1] for x in tokens if x[: len(node)] == node})
                children = [x for x in children if weights[x] and open_(x)]
                if not children:
                    break
                node = min(children, key=lambda x: spent[x] / weights[x])
            if len(node) < 3:
                break
            for n in (1, 2, 3):
                spent[node[:n]] += step
        given = mixing.leaf_budgets(tokens, weights, budget, max_epochs=2)
        assert sum(given.values()) == pytest.approx(sum(spent[x] for x in tokens), abs=9 * step)
        assert all(given[x] == pytest.approx(spent[x], abs=12 * step) for x in tokens), (tokens, weights, budget)


def test_words_are_counted_in_one_pass(spark):
    texts = [None, "", " \n", "a", " a\tb\x0b\x85c ", "x" + " " * 2_000_000 + "y"]
    frame = spark.createDataFrame([(x,) for x in texts], "text string").select(mixing.word_count(F.col("text")))
    assert [r[0] for r in frame.collect()] == [0, 0, 0, 1, 3, 2]


def test_mixture_meets_its_weights(spark):
    rows = [(i, "five words in every text", None, "big" if i % 10 else "small", *"xyzw") for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, {"source": F.col("source")}, {("big",): 0.7, ("small",): 0.3}, max_epochs=4)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts == {"big": 4200, "small": 1800}
    assert mixed.where("source = 'small'").groupBy("doc_id").count().where("count <> 3").count() == 0
    assert mixed.where("source = 'big'").distinct().count() == 4200


def test_line_rules(spark, odd_rows):
    rng = random.Random(3)
    clean = "\n".join(sentence(rng, 15) for _ in range(6))
    menu = "\n".join(" | ".join(rng.sample(WORDS, 8)) for _ in range(6))
    found = {r.doc_id: r for r in line_rules.measure_lines(table(spark, [(1, clean), (2, menu), (3, None)])).collect()}
    assert [found[i].kept for i in (1, 2, 3)] == [True, False, False]
    assert found[2].n_symbols == 42 and found[1].n_words == 90 and found[3].n_words == 0
    text = clean + "\nRead more: click here."
    assert [r.text for r in line_rules.clean_lines(table(spark, [(1, text)])).collect()] == [clean]
    assert line_rules.measure_lines(table(spark, odd_rows)).count() == len(odd_rows)


def test_lines_and_words_of_one_character_repeat_only_within_their_text(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    docs = spark.createDataFrame([(i, "\n".join(letters)) for i in range(150)], "doc_id long, text string").coalesce(1)
    assert {r.n_dup_lines for r in line_rules.measure_lines(docs).collect()} == {0}
    measures = quality_model.style(pa.array([" ".join(letters)] * 150))
    assert (measures == measures[0]).all()


def test_stock_phrases_fail_a_line_by_their_share(spark):
    rng = random.Random(12)
    long = f"{sentence(rng, 20)} Bake each cookie until golden, then log in to the diary. {sentence(rng, 20)}"
    inside = "A design in copper.\nHer blog in winter."
    text = f"{long}\n{inside}\nPlease sign in to subscribe."
    docs = table(spark, [(1, text), (2, f"{long} Sign"), (3, f"in the garden.\n{long}")]).coalesce(1)
    cleaned = {r.doc_id: r.text for r in line_rules.clean_lines(docs).collect()}
    assert cleaned == {1: f"{long}\n{inside}", 2: f"{long} Sign", 3: f"in the garden.\n{long}"}


def labelled_texts():
    rng = random.Random(6)
    good = ["\n".join(sentence(rng) for _ in range(rng.randint(2, 9))) for _ in range(600)]
    junk = [" ".join(rng.choice(WORDS).upper() + "!!" for _ in range(60)) for _ in range(60)]
    junk += [" ".join(rng.choice(WORDS) + rng.choice(["$$$", "###"]) for _ in range(60)) for _ in range(60)]
    return good, junk


def test_quality_is_learned_without_bad_examples(spark):
    good, junk = labelled_texts()
    frame = lambda texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality_model.fit_quality_model(frame(good[:250]), frame(good[250:500] + junk[::2]))
    assert 0.7 < model.prior < 0.95
    assert (model.score(pa.array(good[500:])) >= 0.3).mean() > 0.95 and (model.score(pa.array(junk[1::2])) < 0.3).mean() > 0.8


def test_toxic_spans(spark):
    rng = random.Random(7)
    rows = [(sentence(rng, 60), 0) for _ in range(300)]
    for _ in range(80):
        words = sentence(rng, 60).split()
        words[rng.randrange(60)] = rng.choice(["blockhead", "nitwit"])
        rows.append((" ".join(words), 1))
    model = toxicity.fit_toxicity_model(spark.createDataFrame(rows, "text string, toxic long"))
    asked = [(1, "A quiet river and, é, you nitwit, a stone bridge."), (2, "A quiet river and a stone bridge."), (3, None)]
    found = {r.doc_id: r for r in toxicity.score_toxicity(table(spark, asked), model).collect()}
    (span,) = found[1].spans
    assert asked[0][1].encode()[span.start : span.stop].decode() == "nitwit,"
    assert found[1].score > 0.5 > max(found[2].score, found[3].score) and not found[2].spans


def test_toxic_words_of_few_documents_are_learned(spark):
    # Invented texts; "grolbash" stands for an insult.
    rng = random.Random(12)
    rows = [(sentence(rng, 30), 0) for _ in range(200)]
    rows += [(f"{sentence(rng)} You grolbash, go {sentence(rng)}", 1) for _ in range(4)]
    model = toxicity.fit_toxicity_model(spark.createDataFrame(rows, "text string, toxic long"))
    asked = [(0, f"{sentence(rng)} What a grolbash! {sentence(rng)}"), (1, sentence(rng, 40))]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, asked), model).collect()}
    assert found[0] > found[1] and found[1] < 0.5


def test_toxic_words_of_every_partition_are_learned(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MOST_WINDOWS", 150)
    rng = random.Random(10)
    rows = []
    for insult in ("blockhead", "nitwit"):  # one after the other, as if stored apart
        for _ in range(150):
            words = sentence(rng, 60).split()
            words[30] = insult
            rows += [(" ".join(words), 1), (sentence(rng, 60), 0)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "text string, toxic long")
    model = toxicity.fit_toxicity_model(docs)
    asked = [(1, "A quiet river, you nitwit, a stone bridge."), (2, "A quiet river, you blockhead, a stone bridge.")]
    assert all(r.score > 0.5 and r.spans for r in toxicity.score_toxicity(table(spark, asked), model).collect())


def test_toxic_words_of_short_texts_are_learned(spark):
    rng = random.Random(11)
    rows = [(sentence(rng, rng.randint(1, 9)), 0) for _ in range(300)]
    rows += [(f"{sentence(rng, rng.randint(1, 9))} {rng.choice(['blockhead', 'nitwit'])}", 1) for _ in range(80)]
    rows += [("", 0), (None, 0)]
    model = toxicity.fit_toxicity_model(spark.createDataFrame(rows, "text string, toxic long"))
    asked = [(1, "You nitwit"), (2, "A stone bridge"), (3, "blockhead")]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, asked), model).collect()}
    assert min(found[1], found[3]) > 0.5 > found[2]


def test_languages(spark):
    rng = random.Random(8)
    other = "fluss stein markt fenster garten brief brücke kupfer wiese hafen straße".split()
    rows = [(" ".join(rng.choice(x) for _ in range(40)), lang) for x, lang in ((WORDS, "en"), (other, "de")) for _ in range(60)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(1, "The BRIDGE and the garden"), (2, "brücke garten"), (3, "12 + 34"), (4, None), (5, "щшжц ячсм")]
    found = {r.doc_id: r for r in language_id.identify_language(table(spark, asked), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"] and found[5].rejected


def test_next_byte_chances_sum_to_one():
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("abcde "), size=40)) for _ in range(200)]
    keys, _ = ppm._sequences(ppm.words(pa.array(texts)))
    counted = [np.unique(ppm._low(keys, size), return_counts=True) for size in range(1, 7)]
    totals = []
    for sequences, count in counted:
        context, at = np.unique(sequences >> np.uint64(8), return_inverse=True)
        totals.append((context, np.bincount(at, count).astype(np.int64)))
    kept = [(x[n >= 5], n[n >= 5]) for x, n in counted]
    trie = ppm.Trie([x[0] for x in kept], [x[1] for x in kept], totals)
    for context in [*keys[::997], np.uint64(0x7A7A7A7A7A00)]:
        every = (context & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert np.exp(trie.log_chances(every)).sum() == pytest.approx(1)


def test_likelihoods(spark, odd_rows):
    found = ppm.score_texts(table(spark, odd_rows), table(spark, odd_rows[::2])).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    counts = Counter(x for _, text in odd_rows[::2] for x in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    base = lambda text: sum(np.log10((counts[x] + 1) / (total + kinds + 1)) for x in tokens(text))
    expected = sorted((len(tokens(t)), sum(counts[x] > 0 for x in tokens(t)), round(base(t), 6)) for _, t in odd_rows)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 and r.train_tokens == total for r in found)


@pytest.mark.parametrize("least_share,rows", [(2e-7, 1_000_000), (0.01, 1_000_000), (0.01, 50)])
def test_likelihoods_use_every_trained_sequence(spark, monkeypatch, least_share, rows):
    monkeypatch.setattr(ppm, "LEAST_SHARE", least_share)
    monkeypatch.setattr(ppm, "LOOKED_UP_ROWS", rows, raising=False)
    rng = random.Random(9)
    trained = [sentence(rng, 30) for _ in range(40)] + ["Zephyr quartz jynx."]
    asked = ["Zephyr quartz jynx.", "The zephyr stone, wholly new: ü.", sentence(rng), "", None]
    found = ppm.score_texts(table(spark, list(enumerate(asked))), table(spark, list(enumerate(trained))))
    keys, _ = ppm._sequences(ppm.words(pa.array(trained), lower=True))
    counted = [np.unique(ppm._low(keys, size), return_counts=True) for size in range(1, 7)]
    totals = [np.unique(ppm._low(keys, size) >> np.uint64(8), return_counts=True) for size in range(1, 7)]
    trie = ppm.Trie([x[0] for x in counted], [x[1] for x in counted], totals)
    chance = lambda text: trie.log_chances(ppm._sequences(ppm.words(pa.array([text], "string"), lower=True))[0]).sum()
    expected = {i: pytest.approx(chance(text) / np.log(10)) for i, text in enumerate(asked)}
    assert {r.doc_id: r.score for r in found.collect()} == expected


def test_empty_tables(spark, scratch_dir):
    docs = table(spark, [])
    labelled = spark.createDataFrame([], "text string, toxic long, lang string")
    packed_tokens.write_token_shards(docs, f"{scratch_dir}/none", tokenizer("byte_bpe_50k.json"), end_id=2)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        packed_tokens.read_token_documents(spark, f"{scratch_dir}/none"),
        packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), end_id=1),
        near_duplicates.near_duplicates(docs),
        near_duplicates.drop_near_duplicates(docs),
        mixing.mix_sources(docs, {"source": F.col("source")}, {}),
        line_rules.measure_lines(docs),
        quality_model.score_quality(docs, quality_model.fit_quality_model(docs, docs)),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(labelled)),
        language_id.identify_language(docs, language_id.fit_language_model(labelled)),
        ppm.score_texts(docs, docs),
        projected_neighbours.nearest_neighbours(vectors, vectors, 5),
    ]
    assert [x.count() for x in results] == [0] * len(results)


def test_pipeline_stages_keep_the_columns(spark, any_tables_dir):
    docs = corpus_pipeline.queries.documents(spark, any_tables_dir)
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, any_tables_dir), name.replace(" ", "-"))
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0
    packed = corpus_pipeline.pack_sequences(spark, docs, any_tables_dir)
    assert packed.where("start = 0").count() == sizes[-1]
