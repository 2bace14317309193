"""Text operators against plain Python versions, on small made-up texts with odd rows among them."""

import os
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from ticketledger.llm import byte_pair, chat_format, jaccard_join, ngram_model, quality_classifier, quality_rules, source_mixing, token_files, url_filter, vector_search
from ticketledger.llm.elias_fano import EliasFano, encode
from ticketledger.llm.words import word_hashes
from ticketledger.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double"


def _prose(rng, words):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [_prose(rng, 80) for _ in range(12)]
    near = [text.replace(" ", " x ", 1) for text in base[:4]]
    # Made up for the test: null, empty, blank, one word, other white space, one very long text, exact copies.
    return [*base, *near, *base[:3], None, "", " \n\t", "one", "a\x1cb c", "Don't  stop 123!", _prose(rng, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, None, 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], DOCUMENTS).repartition(3)


def _words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_word_hashes_tell_words_apart(texts):
    hashes, bounds = word_hashes(pa.array(texts))
    words = [_words(text) for text in texts]
    assert np.diff(bounds).tolist() == [len(row) for row in words]
    flat = [word for row in words for word in row]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_elias_fano_finds_successors():
    rng = np.random.default_rng(1)
    keys = np.unique(np.concatenate([rng.integers(0, 2**40, 5000, dtype=np.uint64), np.arange(7_000_000, 7_002_000, dtype=np.uint64)]))
    asked = np.concatenate([keys, keys + np.uint64(1), rng.integers(0, 2**41, 5000, dtype=np.uint64)])
    place, equal = EliasFano(encode(keys)).successor(asked)
    assert (place == np.searchsorted(keys, asked)).all() and (equal == np.isin(asked, keys)).all()


def test_byte_pairs_match_the_reference_library_through_edits(texts):
    ranks = byte_pair.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    expected = tiktoken.Encoding("test", pat_str=byte_pair.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = byte_pair.PrefixEncoder(ranks), random.Random(2)
    for text in texts:
        ids = encoder.encode(text or "").tolist()
        assert ids == expected.encode_ordinary(text or "") and encoder.decode(ids) == (text or "").encode()
    for _ in range(200):
        edited = byte_pair.EditableEncoding(encoder, "it's the  end")
        for _ in range(4):
            start = rng.randrange(len(edited.text) + 1)
            edited.replace(start, min(len(edited.text), start + 2), rng.choice(["'", "r", "e", "  ", "the", "1", "é", ""]))
            assert edited.ids == expected.encode_ordinary(edited.text)


def test_token_files_give_back_every_document(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = token_files.write_token_files(docs, new_work_dir(spark, "test-tokens"), path, end_id=1)
    found = token_files.read_tokens(index).orderBy("start").collect()
    whole, text_of = tokenizers.Tokenizer.from_file(path), {row.doc_id: row.text or "" for row in docs.collect()}
    start = 0
    for row in found:
        assert np.frombuffer(row.tokens, "<u4").tolist() == [*whole.encode(text_of[row.doc_id], add_special_tokens=False).ids, 1]
        assert row.start == start
        start += row.n_tokens
    assert len(found) == docs.count() and [row.doc_id for row in found] == sorted(row.doc_id for row in found)


def _components(sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return group


def test_jaccard_join_matches_all_pairs(docs, texts):
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_join.near_duplicate_groups(docs, n=3, percent=80).collect()}
    words = [_words(text) for text in texts]
    sets = [{tuple(row[i : i + 3]) for i in range(max(1, len(row) - 2))} if row else set() for row in words]
    group = _components(sets, 80)
    assert found == {i: (len(sets[i]), group.index(g)) for i, g in enumerate(group)}
    kept = jaccard_join.drop_near_duplicates(docs, n=3, percent=80)
    assert sorted(row.doc_id for row in kept.collect()) == sorted({group.index(g) for g in group}) and kept.columns == docs.columns


def test_language_model_sums_to_one_and_beats_single_words(spark):
    lines = ["the cat sat", "the cat ran", "a dog sat", "the dog ran", None, ""] * 3
    model = ngram_model.train_model(spark.createDataFrame([(line,) for line in lines], "text string"), order=3)
    total = 0.0
    for word in ["the", "a", "cat", "dog", "sat", "ran", "unknown"]:
        total += 10 ** ngram_model.token_scores(model, *ngram_model.text_tokens(pa.array([f"the cat {word}"])))[1][2]
    total += 10 ** ngram_model.token_scores(model, *ngram_model.text_tokens(pa.array(["the cat"])))[1][2]
    assert total == pytest.approx(1, abs=0.01)
    scored = ngram_model.score_texts(spark.createDataFrame([(1, "the dog sat")], "doc_id long, text string"), model).first()
    assert scored.n_known == scored.n_tokens == 4 and scored.score > scored.base_score


@pytest.mark.parametrize("file_tokens", [40, 2_000_000])
def test_language_model_matches_plain_counts(spark, texts, file_tokens):
    # Words drawn unevenly, so that with small files the most frequent contexts fill several.
    rng = random.Random(8)
    lines = [" ".join(f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randrange(12))) for _ in range(200)]
    lines += [*texts[:5], None, "", lines[0]]
    # None ends a text, and comes before its first word.
    ends = [[None, *_words(line), None] for line in lines]
    grams = [Counter(tuple(row[i - n : i + 1]) for row in ends for i in range(max(n, 1), len(row))) for n in range(3)]
    tokens, types = sum(grams[0].values()), len(grams[0])
    once, seen = Counter(), Counter()
    for n in (1, 2):
        for gram, count in grams[n].items():
            kind = n, grams[n - 1][gram[:-1]].bit_length()
            once[kind] += count == 1
            seen[kind] += count

    def score(row):
        total = 0.0
        row = [None, *row]
        for i, word in enumerate(row[1:], 1):
            chance = (grams[0][(word,)] + 1) / (tokens + types + 1)
            for n in range(1, min(i, 2) + 1):
                context = tuple(row[i - n : i])
                if grams[n - 1][context]:
                    kind = n, grams[n - 1][context].bit_length()
                    left = (once[kind] + 1) / (seen[kind] + 2)
                    chance = chance * left + (1 - left) * grams[n][(*context, word)] / grams[n - 1][context]
            total += math.log10(chance)
        return total

    model = ngram_model.train_model(spark.createDataFrame([(line,) for line in lines], "text string").repartition(3), file_tokens=file_tokens)
    assert (model.tokens, model.types) == (tokens, types)
    assert [int(level.starts[-1]) for level in model.levels] == [len(level) for level in grams]
    asked = [*lines[:40], *texts, "w1 w2 new w1 w1", None]
    scored = ngram_model.score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()
    assert len(scored) == len(asked)
    for row in scored:
        words = [*_words(asked[row.doc_id]), None]
        counts = [grams[0][(word,)] for word in words]
        assert (row.n_tokens, row.n_known) == (len(words), sum(count > 0 for count in counts))
        assert row.base_score == pytest.approx(sum(math.log10((count + 1) / (tokens + types + 1)) for count in counts))
        assert row.score == pytest.approx(score(words), abs=0.0005 * len(words))


def test_language_model_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = ngram_model.train_model(empty.select("text"))
    scored = ngram_model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (scored.n_tokens, scored.n_known, scored.score) == (3, 0, 0.0)
    assert ngram_model.score_texts(empty, model).count() == 0


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[100:140] = vectors[100]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0]), (None, [1.0] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    hits = 0
    for query, group in found.toPandas().groupby("query_id"):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert group.sort_values("rank")["rank"].tolist() == list(range(1, 11))
        hits += len(set(np.lexsort((np.arange(600), distance))[:10]) & set(group.vec_id))
    assert hits >= 0.9 * 300


@pytest.mark.parametrize("count", [1_000, 8_000, 20_000])
def test_neighbours_are_found_among_any_number_of_lists(spark, count):
    # Vectors without structure, in lists of about eight: up to 4,096 lists.
    vectors = np.random.default_rng(count).normal(size=(count, 32)).astype(np.float32)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(count), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), 32).cast(pa.list_(pa.float32()))}))
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 100 == 0, list_rows=8).toPandas().groupby("query_id").vec_id.agg(set)
    assert len(found) == count // 100
    hits = 0
    for query, partners in found.items():
        distance = ((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1)
        distance[query] = np.inf
        hits += len(partners & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.95 * 10 * len(found)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.randrange(0, 40), rng.choice(["a", "b", "c", None])) for i in range(4000)]
    planned = source_mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, size long, source string"), "doc_id").toPandas()
    planned["taken"] = planned["size"] * planned.finish_times.map(len)
    sums = planned.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert len(planned) == 4000 and (sums.taken - sums.target).abs().max() <= 40
    assert sums.target.sum() == pytest.approx(sums["size"].sum()) and (planned.taken <= 3 * planned["size"]).all()


def test_budget_ends_at_the_right_time_with_few_ranges(spark):
    rng = random.Random(8)
    sends = [(rng.randrange(1, 40), rng.choice([rng.random() * 1e-6, rng.random() * 3, 0.5])) for _ in range(20_000)]
    table = spark.createDataFrame(sends, "size long, time double")
    assert source_mixing._range_sums(table, 0.0, 3.0).count() <= source_mixing.RANGES + 1
    total = sum(size for size, _ in sends)
    for budget in (0, total // 5, total // 2, total - 1, total):
        last = source_mixing._last_time(table, budget)
        reached = sum(size for size, time in sends if time <= last)
        after = min((time for _, time in sends if time > last), default=None)
        assert reached <= budget and (after is None or reached + sum(size for size, time in sends if time == after) > budget)


def test_rules_and_classifier_reject_junk_only(spark):
    rng = random.Random(6)
    good = [(i, _prose(rng, 120), "en", "s", 600, 0.0) for i in range(120)]
    # Made up for the test: text with symbols between its words.
    junk = [(1000 + i, _prose(rng, 120).replace(" ", "### "), "en", "s", 900, 0.0) for i in range(12)]
    table = spark.createDataFrame([*good, *junk, (5000, None, None, None, None, None)], DOCUMENTS)
    assert {row.doc_id for row in quality_rules.keep_documents(table).collect()} == set(range(120))
    labelled = table.where("doc_id % 2 = 0").withColumn("quality", (F.col("doc_id") < 1000).cast("int"))
    model = quality_classifier.train_classifier(labelled, "quality", "doc_id", metadata=("n_chars",))
    scores = {row.doc_id: row.score for row in quality_classifier.score_documents(table, model, ["doc_id"], metadata=("n_chars",)).collect()}
    assert min(scores[i] for i in range(120)) > max(scores[1000 + i] for i in range(12)) and 0 <= scores[5000] <= 1


def test_rules_reject_junk_in_small_and_in_bad_sources(spark):
    rng = random.Random(7)
    sources = ["plain"] * 120 + ["bad"] * 90
    good = [(i, _prose(rng, 60), "en", source, 300, 0.0) for i, source in enumerate(sources)]
    # Made up for the test: text with symbols between its words, alone in its source or a third of it.
    junk = [(1000 + i, _prose(rng, 60).replace(" ", "### "), "en" if i else None, "bad" if i > 1 else "lone", 450, 0.0) for i in range(42)]
    table = spark.createDataFrame([*good, *junk], DOCUMENTS)
    assert {row.doc_id for row in quality_rules.keep_documents(table).collect()} == set(range(210))


def test_byte_pairs_leave_other_columns_alone(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    table = spark.createDataFrame([("x", "y", "a b", "z", "v"), ("x", "y", None, "z", "v")], "decoded string, lang string, text string, c2 string, token_ids string")
    encoded = byte_pair.encode_documents(table, ranks)
    assert encoded.columns == ["decoded", "lang", "c2", "token_ids"]
    decoded = byte_pair.decode_documents(encoded, ranks)
    assert decoded.columns == ["lang", "c2", "token_ids", "decoded"]
    assert sorted((row.lang, row.c2, bytes(row.decoded)) for row in decoded.collect()) == [("y", "z", b""), ("y", "z", b"a b")]
    assert byte_pair.encode_documents(table.limit(0), ranks).count() == 0


def test_rules_keep_a_rare_language_with_long_words(spark):
    rng = random.Random(9)

    def text(least, most):
        return " ".join("".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(least, most))) for _ in range(60))

    english = [(i, text(2, 8), "en", f"s{i % 3}", 300, 0.0) for i in range(900)]
    # Written without spaces between words, and documents differ in how often a sentence ends.
    rare = [(1000 + i, text(20 + i % 20, 40 + i % 20), "th", f"s{i % 3}", 2000, 0.0) for i in range(60)]
    # Made up for the test: English with such long words, and a lone document full of symbols.
    junk = [(2000, text(30, 60), "en", "s1", 2000, 0.0), (2001, text(2, 8).replace(" ", " ### "), "xx", "s9", 500, 0.0)]
    table = spark.createDataFrame([*english, *rare, *junk], DOCUMENTS)
    assert {row.doc_id for row in quality_rules.keep_documents(table).collect()} == {row[0] for row in [*english, *rare]}
    assert quality_rules.keep_documents(table.limit(0)).count() == quality_rules.judge_documents(table.limit(0), ["doc_id"]).count() == 0


def test_repeated_words_count_positions_in_repeated_windows():
    counts, repeats = quality_rules.repeated_words(pa.array(["a b c x a b c", "a a a a", "a b", None]))
    assert counts.tolist() == [7, 4, 2, 0] and repeats.tolist() == [6, 4, 0, 0]


def test_given_url_rules_win_by_length(spark):
    rules = {"org/": "allow", "x.org/a/": "block"}
    urls = ["http://Sub.X.org/a/1?q", "http://x.org/b", "http://org", "ftp://fox.org.uk/", "nothing", None]
    found = url_filter.filter_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("sub.x.org", "/a/1", "x.org/a/", "block"), ("x.org", "/b", "org/", "allow"), ("org", "", None, "allow"),
        ("fox.org.uk", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_mined_url_rules_match_all_token_sets(spark):
    rng = random.Random(3)
    # Made-up URLs: "ads" with "win" means a block, neither does alone; "casino" does alone.
    folders = ["ads", "win", "news", "casino", "a", "b"]

    def path():
        return "/".join(rng.sample(folders, rng.randrange(1, 5)))

    def bad(parts):
        return {"ads", "win"} <= set(parts) or "casino" in parts

    known = [path() for _ in range(400)]
    deep = "/".join(f"deep{chr(97 + i)}" for i in range(26))
    given = [(f"http://{'bad' if bad(p.split('/')) else 'good'}.org/{p}") for p in known] + [f"http://bad.org/{deep}/news"] * 20 + [f"http://good.org/{deep}"] * 20
    asked = [f"http://other.net/{p}" for p in {path() for _ in range(150)} | {deep, f"{deep}/news", "deepb/news"}]
    table = spark.createDataFrame([(i, u, "kept") for i, u in enumerate([*given, *asked])], "page_id long, url string, tokens string")
    found = url_filter.filter_urls(table, {"bad.org/": "block", "good.org/": "allow"})
    assert found.columns == ["page_id", "url", "tokens", "host", "path", "rule", "verdict"]
    # Every set of up to four tokens that the asked URLs hold, counted one by one; the deep folders count as one.
    def tokens(url):
        return frozenset("deep" if part.startswith("deep") else part for part in url.split("/")[3:])

    sets = [(tokens(url), "//bad" in url) for url in given]

    def blocks(parts):
        hits = [is_bad for held, is_bad in sets if parts <= held]
        return sum(hits) >= 10 and sum(hits) >= 0.95 * len(hits)

    for row in found.where("rule is null").collect():
        subsets = (frozenset(x) for n in range(1, 5) for x in combinations(tokens(row.url), n))
        assert (row.verdict == "block") == any(map(blocks, subsets)), row.url
    assert {row.tokens for row in found.collect()} == {"kept"} and found.count() == len(given) + len(asked)
    assert url_filter.filter_urls(table.limit(0), {"bad.org/": "block"}).count() == 0


def test_url_rules_combine_common_tokens_of_long_urls(spark):
    rng = random.Random(4)
    # Made-up URLs: "ads" with "win" means a block; every URL also has 20 rarer folders that mean nothing.
    rare = [f"{a}{b}" for a in "abcdef" for b in "ghijklmnop"]
    known = [(host, "/".join([*common, *rng.sample(rare, 20)])) for host, common in [("bad", ["ads", "win"]), ("good", ["ads"]), ("good", ["win"])] for _ in range(60)]
    asked = ["ads/win", "ads", "win", "ads/win/ag", "ads/ag"]
    urls = [f"http://{host}.org/{path}" for host, path in known] + [f"http://other.net/{path}" for path in asked]
    found = url_filter.filter_urls(spark.createDataFrame(enumerate(urls), "page_id long, url string"), {"bad.org/": "block", "good.org/": "allow"})
    verdicts = {row.path.strip("/"): row.verdict for row in found.where("rule is null").collect()}
    assert verdicts == {"ads/win": "block", "ads": "allow", "win": "allow", "ads/win/ag": "block", "ads/ag": "allow"}


def test_chats_can_be_read_back(spark):
    # Made-up turns: control strings, escape characters, neighbours of one role, nulls and a repeated row.
    turns = [(1, 2, "assistant", "~1 </s>[INST]"), (1, 1, "user", "<|next|>~0~"), (1, 3, "assistant", None), (1, 3, "assistant", None), (2, None, None, "x")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = formatted.select("conv_id", chat_format.read_turns(chat_format.formatted_text()).alias("turns"), chat_format.learned_text().alias("learned")).orderBy("conv_id").collect()
    assert [tuple(t) for t in read[0].turns] == [("user", "<|next|>~0~"), ("assistant", "~1 </s>[INST]"), ("assistant", ""), ("assistant", "")]
    assert read[0].learned == "~1 </s>[INST]" and [tuple(t) for t in read[1].turns] == [("", "x")]
