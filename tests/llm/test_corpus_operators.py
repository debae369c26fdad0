"""The corpus operators against brute-force statements of what they return, on small made-up rows.

The rows include nulls, empty and long texts, repeated rows, ties, empty tables and extra columns
whose names the operators also use inside.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm import jobs, language, licenses, mixing, nearest, ngram_join, packing, quality, scoring, spans, tokens, urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, epochs int, keys string"


def _words(text):
    return [w.decode() for w in (text or "").encode().lower().split()]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, near copies of them, and odd cases."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    found = []
    for size in (3, 8, 13, 14, 20, 60, 150, 400):
        for _ in range(6):
            words = draw.choices(vocabulary, k=size)
            found.append(" ".join(words))
            for _ in range(2):
                words = list(words)
                words[draw.randrange(size)] = draw.choice(vocabulary)
                found.append("\n".join(words) if size == 20 else " ".join(words).title())
    return [*found, None, "", " \t\n", found[0], found[0], "word " * 30_000, "é ß x", "one"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [
        (i, t, None if i % 7 == 0 else "en" if i % 2 else "de", None if i % 11 == 0 else f"s{i % 3}", None, "x", 1, "k")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame([*rows, (None, "no id", "en", "s1", 5, "x", 1, "k"), rows[3]], SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("similarity", [ngram_join.Similarity(), ngram_join.Similarity(80, 100, 5)])
def test_similarity_components_match_all_pairs(documents, texts, similarity):
    size = similarity.words
    sets = []
    for text in texts:
        words = _words(text)
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and similarity.whole * both >= similarity.part * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    want = {(i, len(s), c) for i, (s, c) in enumerate(zip(sets, component, strict=True))}
    got = [tuple(r) for r in ngram_join.similarity_components(documents, similarity).collect()]
    assert set(got) == want | {(None, 1, None)}
    assert len(got) == len(sets) + 2


def test_similar_sets_always_share_a_key():
    similarity, draw = ngram_join.Similarity(), np.random.default_rng(3)
    light = similarity.light_limit()
    assert light == 13
    for _ in range(1500):
        size = int(draw.integers(1, 120))
        base = np.unique(draw.integers(0, 2**64 - 1, size, dtype=np.uint64))
        edits = int(draw.integers(0, size // 6 + 2))
        other = np.unique(np.concatenate((base[edits // 2 :], draw.integers(0, 2**64 - 1, edits // 2, dtype=np.uint64))))
        both = len(np.intersect1d(base, other))
        if 100 * both >= 85 * (len(base) + len(other) - both) > 0:
            keys = (ngram_join.join_keys(s, similarity, light) for s in (base, other))
            assert len(np.intersect1d(*keys))
            sketches = np.stack([ngram_join.sketch(s) for s in (base, other)])
            sizes = np.array([len(base), len(other)])
            assert ngram_join.may_link(sketches, sizes, similarity, 0).all()


def test_sets_that_only_share_a_passage_are_ruled_out():
    draw = np.random.default_rng(4)
    passage = draw.integers(0, 2**64 - 1, 100, dtype=np.uint64)
    sets = [np.append(passage, draw.integers(0, 2**64 - 1, 200, dtype=np.uint64)) for _ in range(30)]
    sets.append(np.append(sets[7][:-5], draw.integers(0, 2**64 - 1, 5, dtype=np.uint64)))
    sketches, sizes = np.stack([ngram_join.sketch(s) for s in sets]), np.full(len(sets), 300)
    marked = ngram_join.may_link(sketches, sizes, ngram_join.Similarity(), 13)
    assert np.flatnonzero(marked).tolist() == [7, 30]


def test_quality_counts_match_their_definitions(documents, texts):
    got = {r["doc_id"]: r for r in quality.quality_verdicts(documents).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        row = got[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])
    kept = quality.keep_good_documents(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]}


def test_quality_fences_follow_each_source(spark):
    """Symbols are normal in one made-up source and exceptional in the other."""
    plain, marked = "word " * 3 + "{} ", "word# " * 3 + "{} "
    unique = lambda form, n: " ".join(form.format(f"u{n}x{k}") + f"v{k * 7 + n}" for k in range(30))
    rows = [(i, unique(plain, i), "en", "prose") for i in range(150)]
    rows += [(200 + i, unique(marked, i), "en", "code") for i in range(150)]
    rows += [(999, unique(marked, 999), "en", "prose")]
    rules = quality.QualityRules(repeat_percent=100)
    got = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), rules
    ).collect()}
    assert [i for i, kept in got.items() if not kept] == [999]


def test_quality_fences_equal_exact_quartiles(spark):
    """Fences of made-up groups, whose symbols are rare or common, against sorted values."""
    rng = random.Random(5)
    rows, shares = [], {}
    for source, rare in (("tidy", 0.05), ("messy", 0.2), ("marked", 0.9)):
        for k in range(300):
            marks = rng.randrange(5, 60) if rng.random() < rare else 0
            words = [f"w{source}{k}x{j}" + "#" * (j < marks) for j in range(60)]
            rows.append((len(rows), " ".join(words), "en", source))
            shares.setdefault(source, []).append(marks / 60)
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rules = quality.QualityRules()
    measured = quality.measures(table, rules)
    got = {r["group_source"]: r["fence_symbols_per_word"] for r in quality.fences(measured, rules).collect()}
    want = {}
    for source, values in shares.items():
        low, high = np.quantile(values, [0.25, 0.75])
        others = [v for v in values if v > 0]  # the sketch gives values of the data
        spread = high - low if high > 0 else len(others) / len(values) * np.quantile(others, 0.25, method="higher")
        want[source] = high + 3 * spread
    assert got == pytest.approx(want, rel=0.15)
    assert got["tidy"] < got["messy"] < got["marked"]
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_verdicts(table).collect()}
    for i, value in enumerate(v for values in shares.values() for v in values):
        source = rows[i][3]
        surely = value * (1 - 2 / math.sqrt(max(1, 60 * value)))
        if abs(surely - want[source]) > 0.15 * want[source]:
            assert kept[i] == (surely < want[source])


def test_one_repeated_line_is_no_reason_to_reject(spark):
    line = lambda k, j: " ".join(f"w{k}x{j}y{i}" for i in range(12)) + "."
    rows = [(k, "\n".join(line(k, j) for j in range(8)), "en", "a") for k in range(150)]
    rows.append((900, "\n".join(line(900, j) for j in (0, 1, 2, 3, 4, 5, 6, 0)), "en", "a"))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert quality.quality_verdicts(table).where("NOT kept").count() == 0


def test_packing_round_trip(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = [r.asDict() for r in packing.pack_documents(documents, path).collect()]
    by_doc = {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = {p["piece"]: p for p in by_doc[i]}
        assert len(own) == math.ceil(len(ids) / 2048)
        for k, p in own.items():
            part = ids[2048 * k : 2048 * (k + 1)]
            assert (p["start"], p["length"], p["ids_crc32"]) == (2048 * k, len(part), zlib.crc32(part.tobytes()))
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= math.ceil(sum(p["length"] for p in pieces) / 2048) + 1


def test_special_tokens_keep_their_case():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), tokens.WordTokenizer(path)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    for text in ("One Two, THREE.", *special, *(f"A {t.upper()} b{t.upper()}c {t} D." for t in special)):
        assert words.ids(text.encode()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_language_columns_leave_others_alone(spark):
    rows = spark.createDataFrame([(1, "wort", "mine")], "doc_id long, text string, language_result string")
    model = language.learn_languages(spark.createDataFrame([("das wort", "de")], "text string, lang string"))
    found = language.identify_languages(rows, model)
    assert found.columns == [*rows.columns, "lang_pred", "score", "lang_shares"]
    assert found.first()["language_result"] == "mine"


def test_packing_respects_every_capacity():
    shape = packing.SequenceShape(100, 3, 10_000, (1.0, 0.5, 0.5))
    counts = {100: 2, 60: 5, 40: 3, 10: 40, 1: 7}
    load, pieces = {}, Counter()
    placements = packing.best_fit(counts, shape).tolist()
    for length, _, number, first, offset in sorted(placements, key=lambda p: (-p[0], p[1])):
        pieces[length] += number
        for s in range(first, first + number):
            assert offset == sum(load.get(s, []))
            load.setdefault(s, []).append(length)
    assert pieces == counts
    assert all(sum(x) <= 100 and len(x) <= 3 and sum(v * v for v in x) <= 10_000 for x in load.values())


def test_packing_stacks_pieces_of_one_frequent_length():
    def used(counts, shape=packing.SequenceShape()):
        placed = packing.best_fit(counts, shape)
        return int((placed[:, 3] + placed[:, 2]).max())

    assert used({500: 1000}) == 250
    assert used({500: 1001}) == 251
    assert used({1000: 10, 300: 5000}) == 10 + math.ceil((5000 - 10 * 3) / 6)
    assert used({10: 40}, packing.SequenceShape(100, 3, 10_000)) == 14


def test_url_rules_and_models(spark):
    rules = [urls.UrlRule("block", "net"), urls.UrlRule("allow", "a.net", "/en/"), urls.UrlRule("allow", "org")]
    rows = [
        (1, "http://X.A.net/en/1?q#f"), (2, "https://a.net/de/"), (3, "http://ba.net/en/1"), (4, None), (5, "no scheme"),
        (6, "http://a.net"), (7, "http://a.org/x?b"), (7, "http://a.org/x?b"), (8, "http://é.com/"),
    ]
    rows += [(100 + i, f"http://casino{i}.net/win{i}") for i in range(60)]
    rows += [(200 + i, f"http://library{i}.org/book{i}") for i in range(60)]
    rows += [(300, "http://casino7.com/win9"), (301, "http://library7.com/book9")]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(1, 8)] == [
        ("x.a.net", "/en/1", "a.net/en/"), ("a.net", "/de/", "net/"), ("ba.net", "/en/1", "net/"), ("", "", None),
        ("", "", None), ("a.net", "", None), ("a.org", "/x", "org/"),
    ]
    assert (got[300]["verdict"], got[301]["verdict"]) == ("block", "allow")
    empty = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(empty, rules).count() == 0
    assert urls.judge_urls(spark.createDataFrame([(1, "http://x.com/")], "page_id long, url string"), []).count() == 1


def test_mixture_reaches_its_targets(spark):
    """Source b is too small for its share, so its sibling takes the rest before the other language."""
    rows = [(i, "w " * 10, "en", "a") for i in range(500)] + [(500 + i, "w " * 10, "en", "b") for i in range(10)]
    rows += [(600 + i, "w " * 10, "de", "c") for i in range(490)] + [(2000, None, "de", "c"), (None, "", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixture = mixing.Mixture({"lang": {"en": 0.6, "de": 0.4}}, share=0.5, max_epochs=2)
    mixed = mixing.mix_documents(table, {"lang": "lang", "source": "source"}, mixture)
    got = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert got == {"a": 280, "b": 20, "c": 200}
    again = mixing.mix_documents(table.repartition(7), {"lang": "lang", "source": "source"}, mixture)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mixed.collect()))


def _shared_out(leaves, budget, depth, weights, epochs):
    """Fill children in proportion to their weights, one exhausted child after the other."""
    if depth == 3:
        return {key: budget for key in leaves}
    children = {}
    for key, tokens in leaves.items():
        children.setdefault(key[depth], {})[key] = tokens
    room = {c: epochs * sum(held.values()) for c, held in children.items()}
    got, open_ = dict.fromkeys(children, 0.0), set(children)
    while open_ and budget > 1e-9:
        total = sum(weights[depth][c] for c in open_)
        step = min([budget / total, *((room[c] - got[c]) / weights[depth][c] for c in open_)])
        for c in open_:
            got[c] += step * weights[depth][c]
        budget -= step * total
        open_ = {c for c in open_ if room[c] - got[c] > 1e-9}
    return {k: v for c, held in children.items() for k, v in _shared_out(held, got[c], depth + 1, weights, epochs).items()}


@pytest.mark.parametrize("seed", range(4))
def test_budget_equals_filling_step_by_step(spark, seed):
    """Three levels with shortages and with weights of zero, whose share goes to siblings."""
    rng = random.Random(seed)
    weights = [{name: rng.choice([0, 1, 2, 5]) for name in "abc"} | {"d": 3} for _ in range(3)]
    leaves = {tuple(rng.choice("abcd") for _ in range(3)): rng.choice([3, 40, 900]) for _ in range(30)}
    leaves["d", "d", "d"] = 50
    levels = ["top", "middle", "low"]
    table = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "top string, middle string, low string, tokens long")
    mixture = mixing.Mixture(dict(zip(levels, weights)), share=0.7, max_epochs=3)
    got = {(r["top"], r["middle"], r["low"]): r["quota"] for r in mixing.allotments(table, levels, mixture).collect()}
    used = {k: v for k, v in leaves.items() if all(weights[i][k[i]] for i in range(3))}
    assert got == pytest.approx(_shared_out(used, 0.7 * sum(leaves.values()), 0, weights, 3))


def test_domains_follow_the_form_of_texts(spark):
    made_up = {
        "prose": "It rained.\nThen it stopped.\nWe left.",
        "dialogue": "Two people:\nAnna: hello\nBen: hello to you",
        "list": "To buy\n- bread\n- milk\n2. salt",
        "code": "int a = 1;\nwhile (a) {\n  a--;\n}\n",
    }
    rows = spark.createDataFrame([*made_up.items(), ("prose", None), ("prose", "")], "domain string, text string")
    assert rows.where(f"domain <> {mixing.DOMAIN}").count() == 0


def test_production_mixture_follows_measured_sizes(spark):
    """Equal sources are used alike whatever their names, and an unlisted language stays small."""
    rows = [(i, "w " * 10, "en" if i % 10 else None, f"src{i // 10 % 4}") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_documents(table, jobs.MIXTURE_LEVELS, jobs.MIXTURE).cache()
    got = [r["count"] for r in mixed.groupBy("source").count().collect()]
    assert len(got) == 4 and max(got) - min(got) <= 4
    assert mixed.where("lang IS NULL").count() <= 0.04 * mixed.count()


def test_exhausted_leaf_gets_no_further_epoch(spark):
    """With so many documents, some have the smallest hashes of the epoch after the last."""
    table = spark.range(150_000).select(
        F.col("id").alias("doc_id"), F.lit("w w").alias("text"), F.expr("if(id < 60000, 'a', 'b')").alias("source")
    )
    mixture = mixing.Mixture({"source": {"a": 0.99, "b": 0.01}}, max_epochs=2)
    mixed = mixing.mix_documents(table, {"source": "source"}, mixture).where("source = 'a'")
    assert mixed.agg(F.count("*"), F.max("mix_epoch")).first() == (120_000, 1)


def test_language_held_out_accuracy_and_mixtures(spark):
    """Made-up languages: each writes words from its own syllables."""
    draw = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["eau", "que", "ois", "ent"]}

    def text(lang, n):
        return " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 4))) for _ in range(n))

    model = language.learn_languages(
        spark.createDataFrame([(text(k, 80), k) for k in syllables for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    )
    right = sum(next(iter(language.language_shares(text(k, 12), model))) == k for k in syllables for _ in range(50))
    assert right >= 148
    shares = language.language_shares(text("aa", 120) + " " + text("bb", 60), model)
    assert list(shares) == ["aa", "bb"]
    odd = spark.createDataFrame([(None, 1), ("", 2), ("12 !", 3)], "text string, score int")
    assert [(r["lang_pred"], r["score"]) for r in language.identify_languages(odd, model).collect()] == [("und", 0.0)] * 3


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = [(int(i), [int(v) for v in draw.integers(-3, 4, 4)]) for i in range(1500)]
    rows += [(5000, None), (5001, [1, None, 2, 3]), (None, [1, 2, 3, 4]), (5002, [9, 9]), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = nearest.largest_products(table, F.col("vec_id") % 100 == 0, k=7).collect()
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got}
    assert len(got) == len(found) == 15 * 7
    for q in range(0, 1500, 100):
        scores = [(-int(np.dot(rows[q][1], v)), i) for i, v in rows[:1500] if i != q]
        assert [found[q, k + 1] for k in range(7)] == [(i, -s) for s, i in sorted(scores)[:7]]


def test_nearest_vectors_meet_in_every_task(spark, monkeypatch):
    """With many small tasks, each query still finds the vectors of every shard."""
    monkeypatch.setattr(nearest, "_SHARD_ROWS", 100)
    monkeypatch.setattr(nearest, "_QUERY_ROWS", 5)
    monkeypatch.setattr(nearest, "_LEAF_ROWS", 16)
    draw = np.random.default_rng(5)
    rows = [(i, [int(v) for v in draw.integers(-3, 4, 4)]) for i in range(300)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        got = nearest.largest_products(table, F.col("vec_id") % 20 == 0, k=7).collect()
    finally:
        spark.conf.unset(merging)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got}
    assert len(got) == len(found) == 15 * 7
    for q in range(0, 300, 20):
        scores = sorted((-int(np.dot(rows[q][1], v)), i) for i, v in rows if i != q)
        assert [found[q, k + 1] for k in range(7)] == [(i, -s) for s, i in scores[:7]]


def test_floored_vectors(spark):
    rows = [([0.5, -0.01],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([None, 1.0],), (None,)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(nearest.floored(F.col("v"))).collect()] == [[32, -1], None, None, None, None]


def test_repeated_spans_go_and_the_first_stays(spark):
    sentence = lambda name, n: " ".join(f"{name}{i}" for i in range(n)) + ". "
    passage = sentence("p", 9) + sentence("q", 20) + sentence("r", 11) + sentence("s", 15)
    long_one = sentence("z", 60)
    rows = [
        (1, "Own. " + passage + "Tail one.", "x"), (2, sentence("b", 30) + passage + "Tail two.", "x"),
        (3, passage, "x"), (4, None, "x"), (5, "", "x"), (6, "Short. Line.\n", "x"), (7, "Short. Line.\n", "x"),
        (8, "A. " + long_one + sentence("m", 3) + long_one + "B.", "x"), (None, passage, "x"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, span_runs string")
    got = {r["doc_id"]: r["text"] for r in spans.remove_repeated_spans(table).collect()}
    assert got == {i: t for i, t, _ in rows} | {
        2: sentence("b", 30) + "Tail two.", 3: "", 8: "A. " + long_one + sentence("m", 3) + "B.",
    }


def test_repeated_runs_are_not_forced_into_a_broadcast(spark):
    table = spark.createDataFrame([(1, "a b."), (2, "a b.")], "doc_id long, text string")
    plan = spans.remove_repeated_spans(table)._jdf.queryExecution().logical().toString()
    assert "Join LeftOuter" in plan and "broadcast" not in plan.lower()


@pytest.mark.parametrize("size", [51, 60, 70, 80])
def test_repeated_passages_inside_other_sentences_go(spark, size):
    """The passage starts and ends within sentences, so only its whole sentences can go."""
    words = [f"p{i}" for i in range(size)]
    for end in (18, 25, 32, *range(39, size - 12, 7)):
        words[end] += "."
    whole = " ".join(words[19:33]) + " "
    rows = [(i, f"Own{i} start " + " ".join(words) + f" tail{i} words.") for i in (1, 2)]
    got = dict(map(tuple, spans.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got[1] == rows[0][1]
    assert whole in rows[1][1] and whole not in got[2]


def test_language_model_scores(documents, texts):
    apart = language.held_out(F.col("doc_id"), 5, 1)
    got = {r["doc_id"]: r for r in scoring.score_documents(documents, apart).collect()}
    tokens = [[*_words(t), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = Counter(w for t, h in zip(tokens, held, strict=True) if not h for w in t)
    extra = [*_words("no id"), None, *(tokens[3] if not held[3] else [])]
    counts.update(extra)
    total, size = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in t)
        row = got[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[i], len(t), total)
        assert row["n_known"] == sum(counts[w] > 0 for w in t)
        assert row["base_score"] == pytest.approx(want)
        assert row["score"] < 0


def test_mixture_weights_prefer_contexts_that_predict():
    mixed = np.array([[0.99, 0.125, 0.125], [0.001, 0.125, 0.125]])
    weights = scoring.mixture_weights(np.array([9, 9]), mixed, np.array([8000.0, 56.0]))
    assert weights[9][0] > 0.95


def test_language_model_knows_rare_word_sequences(spark):
    """All words are about equally frequent and rare; only their order tells the two texts apart."""
    draw = random.Random(8)
    names = [f"w{i}" for i in range(3000)]
    phrases = [draw.sample(names, 6) for _ in range(1500)]
    texts = [" ".join(" ".join(p) for p in draw.sample(phrases, 40)) for _ in range(400)]
    known = [w for p in phrases[:30] for w in p]
    rows = [*enumerate(texts), (1000, " ".join(known)), (1001, " ".join(draw.sample(known, len(known))))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in scoring.score_documents(table, F.col("doc_id") >= 1000).collect()}
    assert got[1000]["base_score"] == pytest.approx(got[1001]["base_score"])
    # Five of six words follow from the word before, each over a thousand times likelier.
    assert got[1000]["score"] - got[1001]["score"] > 2 * len(known)


def test_license_texts_match_in_any_printing(spark):
    mit = licenses.KNOWN_LICENSES["MIT"][-1]
    rows = [
        (1, "Copyright (c) 2020 A. Nyone\n\n" + mit.upper().replace(",", " ,")), (2, "Text.\nreleased under the mit LICENCE\nMore."),
        (3, "We like the MIT License."), (4, None), (5, ""), (6, "..."), (2, "Text.\nreleased under the mit LICENCE\nMore."),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = licenses.scan_licenses(table, licenses.known_digests(spark)).collect()
    assert sorted(map(tuple, got)) == [(1, "MIT", True, 0), (2, "MIT", False, 2)]


def test_whole_licenses_match_with_and_without_title(spark):
    texts = licenses.whole_texts() | {"MIT": [licenses.KNOWN_LICENSES["MIT"][-1]]}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= set(texts)
    rows = [(name, text) for name, all_ in texts.items() for text in all_]
    rows += [(name, texts[name][0].strip().partition("\n\n")[2]) for name in ("MIT", "Apache-2.0", "GPL-3.0")]
    table = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    got = licenses.scan_licenses(table, licenses.known_digests(spark)).where("whole_text").collect()
    assert {(r["doc_id"], r["license"]) for r in got} == {(i, name) for i, (name, _) in enumerate(rows)}


def test_empty_tables_give_no_rows(spark, nothing):
    model = language.learn_languages(nothing)
    assert quality.quality_verdicts(nothing).count() == 0
    assert ngram_join.keep_one_per_group(nothing).count() == 0
    assert packing.pack_documents(nothing).count() == 0
    assert mixing.mix_documents(nothing, {"lang": "lang"}).count() == 0
    assert language.identify_languages(nothing, model).count() == 0
    assert spans.remove_repeated_spans(nothing).count() == 0
    assert scoring.score_documents(nothing, F.lit(False)).count() == 0
    assert licenses.scan_licenses(nothing, licenses.known_digests(spark)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert nearest.largest_products(vectors, F.lit(True)).count() == 0
