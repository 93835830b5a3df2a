"""Training-data operators against plain versions on small tables made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tally.llm import (
    byte_bpe,
    chat_format,
    class_counts,
    fingerprints,
    language_tagger,
    line_dedup,
    mixing,
    neighbours,
    similar_documents,
    toxicity,
    url_rules,
)

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, copies int"


def table(spark, texts, start=0):
    """Documents with an extra column whose name an operator might use itself."""
    rows = [(start + i, t, "en", f"src{i % 3}", len(t or ""), 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(count)]


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_similar_documents_match_brute_force(spark):
    base = words(120, 1)
    texts = [" ".join(base), " ".join(base).upper(), None, "", " \n", "one two", "ONE  two", " ".join(words(90, 2))]
    rng = random.Random(3)
    for changes in [1, 1, 2, 2, 3, 4, 5, 6, 8]:
        edited = list(base)
        for place in rng.sample(range(120), changes):
            edited[place] = "new" + str(rng.random())
        texts.append(" ".join(edited))
    for seed in range(100, 112):
        short = words(9, seed)
        texts += [" ".join(short), " ".join(short[1:] if seed % 2 else short[:-1])]
    texts.append(" ".join(words(20_000, 4)))
    assert_groups_match(spark, texts)
    assert similar_documents.similar_document_groups(table(spark, [])).count() == 0


def test_texts_built_from_shared_passages_match_brute_force(spark):
    rng = random.Random(6)
    passages = [words(rng.randint(20, 90), seed) for seed in range(200, 212)]
    texts = []
    for _ in range(60):
        text = sum(rng.sample(passages, 5), [])
        texts.append(" ".join(text))
        place = rng.randrange(len(text))
        texts.append(" ".join(text[:place] + text[place + rng.choice([1, 8, 25, 40]) :]))
    assert_groups_match(spark, texts)


def assert_groups_match(spark, texts):
    sets = [shingles(t) for t in texts]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_document_groups(table(spark, texts)).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_rows_without_an_id_link_documents(spark):
    base = words(60, 8)
    middle = base[:-5] + words(5, 12)
    far = words(5, 13) + middle[5:]
    texts = [(5, base), (None, middle), (None, middle), (7, far), (None, words(30, 9)), (8, words(20, 10)), (8, words(20, 11))]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id bigint, text string")
    found = similar_documents.similar_document_groups(frame).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, 5), (None, 5), (None, 5), (7, 5), (None, None), (8, 8), (8, 8)], key=str)


def test_one_row_stays_of_each_group(spark):
    first, near, other = words(40, 14), words(1, 15) + words(40, 14)[1:], words(30, 16)
    texts = [(3, first), (3, first), (4, near), (4, other), (None, near), (None, words(9, 17)), (5, []), (5, [])]
    frame = spark.createDataFrame([(i, " ".join(t), 7) for i, t in texts], "doc_id bigint, text string, row_key int")
    found = corpus_pipeline.one_of_each_group(spark, frame, "")
    expected = [(i, " ".join(t), 7) for i, t in [texts[k] for k in (0, 3, 5, 6, 7)]]
    assert found.columns == frame.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return a == b
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + 1 :] == b[start + 1 :] or a[start + 1 :] == b[start:] or a[start:] == b[start + 1 :]


@pytest.mark.parametrize("short_stretch", [3, line_dedup.SHORT_STRETCH])
def test_repeated_lines_match_brute_force(spark, monkeypatch, short_stretch):
    monkeypatch.setattr(line_dedup, "SHORT_STRETCH", short_stretch)
    rng = random.Random(5)
    pool = [" ".join(words(n, n)) + "é\U0001f600" for n in (5, 6, 9, 30, 60)] + ["short", "shirt", "", "  "]
    texts = []
    for _ in range(25):
        lines = []
        for line in rng.choices(pool, k=5):
            place, kind = rng.randrange(len(line) + 1), rng.randrange(4)
            insert = rng.choice("xyzü") if kind in (1, 2) else ""
            lines.append(line if kind == 3 else line[:place] + insert + line[place + (kind in (0, 1)) :])
        texts.append("\n".join(lines))
    texts += [None, ""]
    seen, expected = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            near = [s for s in seen if s == line or (min(len(s), len(line)) >= 20 and one_edit(s, line))]
            if line.strip(" "):
                seen.append(line)
            if not near or not line.strip(" "):
                kept.append(line)
        expected.append(None if text is None else "\n".join(kept))
    result = line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in result] == expected
    assert {r.copies for r in result} == {7}
    left = line_dedup.remove_repeated_lines(table(spark, ["only line", "only line", "", None]), keep_emptied=False)
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3]


def test_near_repeats_of_very_long_lines(spark):
    line = "".join(random.Random(12).choices("abcdefgh é", k=1_000_000))
    texts = [line, line[:400_000] + "X" + line[400_001:], line[:-1], line[:9] + "XY" + line[9:], "é" + line, "12345", "12346"]
    result = line_dedup.remove_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [bool(r.text) for r in result] == [True, False, False, True, False, True, True]
    near = line_dedup.remove_repeated_lines(table(spark, texts[-2:]), near_min_chars=5)
    assert sorted(r.text for r in near.collect()) == ["", "12345"]
    assert line_dedup.remove_repeated_lines(table(spark, [])).count() == 0


def test_mixing_reaches_the_target_weights(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 1000 == 0, None).otherwise(F.concat(F.lit("t"), "id")).alias("text"),
        F.when(F.col("id") < 4000, "big").when(F.col("id") < 5900, "small").alias("source"),
        F.lit("kept").alias("rate"),
    )
    mixed = mixing.mix_sources(rows, {"big": 1, "small": 2, None: 1}, seed=3)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, target in (("big", 1500), ("small", 3000), (None, 1500)):
        assert abs(counts[source] - target) < 6 * target**0.5 * 4
    assert mixed.columns == rows.columns and mixed.where("rate <> 'kept'").count() == 0
    again = mixing.mix_sources(rows.repartition(3), {"big": 1, "small": 2, None: 1}, seed=3)
    assert mixed.exceptAll(again).count() == 0
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_poisson_counts_have_their_mean_and_variance(spark):
    for mean in (0.3, 4.0, 700.0):
        drawn = spark.range(4000).select(mixing.poisson_count(F.lit(mean), 1, F.col("id")).alias("n"))
        average, variance = drawn.agg(F.avg("n"), F.var_samp("n")).first()
        assert average == pytest.approx(mean, abs=6 * (mean / 4000) ** 0.5)
        assert variance == pytest.approx(mean, rel=0.2)


def test_poisson_counts_invert_the_distribution(spark):
    for mean in (0.2, 1.0, 7.5, 120.0):
        identity = F.col("id").cast("string")
        drawn = spark.range(500).select(
            mixing.uniform_hash(F.lit(9), F.lit(1), identity).alias("chance"),
            mixing.poisson_count(F.lit(mean), 9, identity).alias("count"),
        )
        for chance, count in drawn.collect():
            terms = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(count + 1)]
            assert sum(terms[:-1]) - 1e-9 <= chance <= sum(terms) + 1e-9


def test_neighbours_reach_the_recall_and_break_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 16))
    vectors[100:400] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] + [1.0] * 15), (9004, [])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    vectors = vectors.astype(np.float32).astype(float)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    hits = total = 0
    for query in range(0, 1500, 50):
        score = units @ units[query]
        score[query] = -9
        best = np.lexsort((np.arange(1500), -score.round(12)))[:5]
        own = {r.rank: r.vec_id for r in found if r.query_id == query}
        assert sorted(own) == [1, 2, 3, 4, 5]
        if 100 <= query < 400:
            assert list(own.values()) == best.tolist()
        hits, total = hits + len(set(own.values()) & set(best.tolist())), total + 5
    assert hits / total >= 0.9
    assert {r.query_id for r in found} == set(range(0, 1500, 50))


def test_neighbours_in_small_groups_are_complete(spark):
    rng = np.random.default_rng(4)
    groups = {dimensions: rng.standard_normal((count, dimensions)) for dimensions, count in ((8, 1), (16, 3), (32, 40), (64, 100))}
    rows = [(1000 * d + i, v.tolist()) for d, vectors in groups.items() for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {(r.query_id, r.rank): r.vec_id for r in neighbours.nearest_neighbours(frame, frame).collect()}
    expected = {}
    for dimensions, vectors in groups.items():
        units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        for query, scores in enumerate(units @ units.T):
            best = [int(i) for i in np.argsort(-scores) if i != query][:5]
            expected |= {(1000 * dimensions + query, rank): 1000 * dimensions + i for rank, i in enumerate(best, 1)}
    assert found == expected


def test_byte_bpe_agrees_with_tiktoken_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    content = byte_bpe.read_rank_file(path)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "It's 12 o'clock \n\n  now", "漢字 \U0001f600é\x1c\x85", "a" * 3000, " ".join(words(3000, 1))]
    documents = table(spark, texts)
    encoded = byte_bpe.encode_texts(documents, content, with_spans=True)
    for row in encoded.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        for token, first, end in zip(row.ids, row.first_char, row.end_char, strict=True):
            assert plain.decode_single_token_bytes(token) in text[first:end].encode()
    decoded = {r.doc_id: r for r in byte_bpe.decode_ids(encoded, content).collect()}
    assert [decoded[i].text for i in range(len(texts))] == [t or "" for t in texts]
    for row in byte_bpe.round_trip_digests(documents, content).collect():
        ids = plain.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_fingerprints_estimate_and_follow_the_next_document(spark):
    texts = [" ".join(words(n, n)) for n in (900, 3, 700, 1, 40)] + [None, "", "é" * 9]
    rows = {r.doc_id: r for r in fingerprints.edit_likeness(table(spark, texts, 10)).collect()}
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        row = rows[10 + i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for other, near in ((edited, row.near_edited), (after, row.near_next)):
            union = shingles(text) | shingles(other)
            assert near == pytest.approx(len(shingles(text) & shingles(other)) / len(union) if union else 1, abs=0.2)
    prints = fingerprints.document_fingerprints(table(spark, texts)).withColumn("all", F.lit(1))
    merged = fingerprints.merge_fingerprints(prints, "all").select(fingerprints.distinct_shingles(F.col("fingerprint")))
    assert merged.first()[0] == pytest.approx(len(set().union(*map(shingles, texts))), rel=0.35)
    whole = fingerprints.document_fingerprints(table(spark, [texts[0] + " " + texts[2]])).select(F.col("fingerprint").alias("whole"))
    part = prints.where("doc_id = 2").crossJoin(whole).select(fingerprints.containment(F.col("fingerprint"), F.col("whole")))
    assert part.first()[0] > 0.7


def test_chat_snapshots_collapse(spark):
    # Made-up chat turns.
    chats = {1: ["hi", "yes?"], 2: ["hi", "yes?", "bye"], 3: ["hi", "no"], 4: ["hi", "yes?", "bye"], 5: ["hi"], None: ["x"]}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, turns in chats.items() for i, t in enumerate(turns)]
    rows += [(2, 0, "user", "hi"), (6, None, None, None), (7, 0, "user", None), (8, 0, None, "user")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_conversations(frame).collect()}
    assert set(found) == {2, 3, 6, 7, 8} and found[2].n_turns == 3
    assert found[3].text == "<|user|>\nhi<|end|>\n<|assistant|>\nno<|end|>\n"
    assert found[6].text == "<|unknown|>\n<|end|>\n"
    assert chat_format.format_conversations(frame.limit(0)).count() == 0


def test_maximal_conversations_match_brute_force(spark):
    # Made-up chat turns.
    rng = random.Random(7)
    chats = {i: [(rng.choice(["user", None]), rng.choice(["a", "b", None])) for _ in range(rng.randint(1, 6))] for i in range(150)}
    long = [("user", str(i)) for i in range(20_000)]
    chats |= {200: long, 201: long[:-1], 202: [*long[:-1], ("user", "end")]}
    rows = [(i, turn, *message) for i, turns in chats.items() for turn, message in enumerate(turns)]
    found = chat_format.maximal_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    expected = {
        i
        for i, a in chats.items()
        if not any(b[: len(a)] == a and (len(b) > len(a) or j < i) for j, b in chats.items() if j != i)
    }
    assert {r.conv_id for r in found.collect()} == expected


def test_fitting_sample_takes_each_text_once(spark):
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, "copy").otherwise(F.concat(F.lit("text"), "id")).alias("text"), F.lit(1).alias("class")
    )
    sample = class_counts.fitting_sample(rows, 500)
    texts = sample["text"].to_pylist()
    assert len(texts) == len(set(texts)) == 500
    assert class_counts.fitting_sample(rows.limit(40), 500).num_rows <= 40
    assert class_counts.fitting_sample(rows.limit(0), 500).num_rows == 0


def test_url_rules(spark):
    urls = {
        "http://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "https://a.net/fr/": ("a.net", "/fr/", "net/fr/", "block"),
        "https://a.net/FR/": ("a.net", "/FR/", None, "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "https://a.net?u=/es/": ("a.net", "", None, "allow"),
        "nothing": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    frame = spark.createDataFrame([(i, u, 5) for i, u in enumerate(urls)], "page_id bigint, url string, rule int")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(frame).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_rules.judge_urls(frame, [], "block").where("verdict = 'block'").count() == len(urls)


def test_url_verdicts_match_trying_every_rule(spark):
    rng = random.Random(8)
    hosts = ["com", "a.com", "b.a.com", "aa.com", "net", "x-a.net", "a.net"]
    paths = ["/", "/en/", "/en/a/", "/e", "/fr-1/", "/en"]
    rules = [url_rules.UrlRule(rng.choice(["allow", "block"]), h, p) for h in hosts for p in paths if rng.random() < 0.4]
    addresses = [(rng.choice(["", "m.", "b.", "x"]) + rng.choice(hosts), rng.choice(["", *paths]) + rng.choice(["", "a/", "q"])) for _ in range(600)]
    addresses = [(host, path if path.startswith("/") else "") for host, path in addresses]
    frame = spark.createDataFrame([(i, f"http://{h}{p}?u=/en/") for i, (h, p) in enumerate(addresses)], "page_id bigint, url string")
    for row in url_rules.judge_urls(frame, rules, "none").collect():
        host, path = addresses[row.page_id]
        fitting = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fitting, key=lambda r: len(r.text), default=None)
        assert (row.rule, row.verdict) == ((best.text, best.action) if best else (None, "none"))
    assert url_rules.judge_urls(frame.limit(0), rules).count() == 0


def test_toxicity_learns_from_labels(spark):
    # Made-up insults mark the toxic texts.
    rng = random.Random(2)
    rows = [(i, " ".join(words(40, i) + ["zquork", "vlimmed"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame([*rows, (900, None, 1), (901, "", None)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(frame.where("doc_id < 300 or doc_id >= 900"))
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(frame.withColumn("score", F.lit("x")), model).collect()}
    right = [(scored[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400)]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s in scored.values()) and scored[900] == scored[901]
    untrained = toxicity.fit_toxicity(frame.limit(0))
    assert {r.score for r in toxicity.score_toxicity(frame, untrained).collect()} == {0.5}


def test_languages_are_tagged_word_by_word(spark):
    # Made-up languages with their own letters and endings.
    def text(kind, count, seed):
        return " ".join(w.translate(str.maketrans("abcdefgh", "aostnrle" if kind else "ukimzwyb")) for w in words(count, seed))

    rows = [(i, text(i % 2, 60, i), "xa" if i % 2 else "xb") for i in range(200)]
    model = language_tagger.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    tests = [text(1, 30, 900), text(0, 600, 901), text(1, 12, 902) + " " + text(0, 20, 903), None, "", "12 .. 7"]
    found = {r.doc_id: r for r in language_tagger.tag_languages(table(spark, tests), model).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["xa", "xb", "xb", "und", "und", "und"]
    assert [(run.lang, run.words) for run in found[2].runs] == [("xa", 12), ("xb", 20)]
    assert found[1].score > 0.9


def test_a_text_of_any_length_is_one_chain():
    rng = np.random.default_rng(3)
    scores, transitions = rng.normal(size=(1700, 3)) * 0.3, rng.normal(size=(3, 3)) * 2 + 4 * np.eye(3)
    ends = np.array([5, 5, 1300, 1301, 1700])
    flat = np.zeros(0, dtype=np.int64)
    words = language_tagger.Words(flat, flat, flat, np.arange(1700), flat, ends)

    class Given(language_tagger.LanguageModel):
        def emissions(self, words):
            return scores

    found = Given(["a", "b", "c"], scores, np.zeros((1, 3)), 1.0, transitions).probabilities(words)
    starts = np.array([0, 5, 1300, 1301])
    forward, backward, _ = language_tagger.forward_backward(scores, starts, np.diff(np.append(starts, 1700)), transitions)
    expected = forward * backward
    assert np.allclose(found, expected / expected.sum(axis=1, keepdims=True), atol=1e-9)


def test_the_end_of_a_long_word_and_short_texts_tell_the_language(spark):
    # Made-up languages written without spaces, in texts of one or two words.
    def text(letters, count, seed):
        return "".join(random.Random(seed).choices(letters, k=count))

    rows = [(i, text("aostn" if i % 2 else "ukimz", 6, i), "xa" if i % 2 else "xb") for i in range(400)]
    model = language_tagger.fit_languages(spark.createDataFrame(rows * 2, "doc_id bigint, text string, lang string"))
    tests = [text("aostn", 12, 1) + text("ukimz", 290, 2) + "aos", text("ukimz", 12, 3) + text("aostn", 290, 4) + "uki", "aos", "uki"]
    tagged = language_tagger.tag_languages(table(spark, tests), model)
    assert {r.doc_id: r.lang_pred for r in tagged.collect()} == {0: "xb", 1: "xa", 2: "xa", 3: "xb"}
    assert language_tagger.tag_languages(table(spark, []), model).count() == 0


def test_repeated_vectors_are_one_neighbour(spark):
    vectors = np.random.default_rng(8).standard_normal((30, 8)).tolist()
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    asked = frame.where("vec_id < 3")
    once = neighbours.nearest_neighbours(frame, asked).collect()
    twice = neighbours.nearest_neighbours(frame.union(frame), asked.union(asked)).collect()
    assert sorted(once) == sorted(twice) and len(once) == 15
    assert neighbours.nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0
