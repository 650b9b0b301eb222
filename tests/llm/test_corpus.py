"""Every corpus operator against a brute-force version, on small rows with odd cases.

All texts are made up of random syllables for these tests.
"""

import hashlib
import json
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from murmur.llm import (archive, exact_dedup, language, mixing, packing, repeats, shingle_join,
                        url_rules, vector_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, key string, size long"


def _documents():
    rng = random.Random(3)
    word = lambda parts: "".join(rng.choices(parts, k=rng.randint(1, 3)))
    en, fr = ["th", "er", "ing", "on", "wh"], ["eau", "oi", "é", "eux", "que"]
    texts = [" ".join(word(fr if i % 3 == 0 else en) for _ in range(rng.randint(20, 120))) for i in range(40)]
    rows = [(i, t, "fr" if i % 3 == 0 else "en", f"s{i % 3}") for i, t in enumerate(texts)]
    near = texts[1].split()
    near[5] = "changed"
    rows += [(40, texts[0], "fr", "s0"), (41, texts[0], None, None), (42, " ".join(near), "en", "s1"),
             (43, texts[2] + " " + texts[4][:260], "en", "s1"), (44, None, None, "s2"), (45, "", "en", None),
             (46, "42 !", "en", "s0"), (47, "One", "en", "s0"), (48, "ab " * 3000, "en", "s2"), (49, "x" * 900, "en", "s2")]
    return [(*row, "clash", 7) for row in rows]


DOCS = _documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(links, ids):
    top = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            top[a] = top[b] = min(top[a], top[b])
    return top


def test_exact_duplicates_keep_the_largest_id(docs, none):
    groups = {}
    for i, text, *_ in DOCS:
        groups.setdefault(text or "", []).append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, fan_in=2).collect()} == expected
    kept = exact_dedup.drop_exact_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())
    assert kept.columns == docs.columns
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_archive_round_trip(spark, tmp_dir):
    rows = [(3, "http://a/", "x" * 200), (1, "http://b/\r\nWARC-Type: fake", "x" * 200), (2, None, "short"), (5, "u", "short"),
            (4, "v", None), (None, "w", "x" * 200)]
    archive.write_archive(spark.createDataFrame(rows, "id long, url string, html string"), f"{tmp_dir}/a", "id", "url", "html")
    assert spark.read.parquet(f"{tmp_dir}/a/payloads").count() == 3
    found = {r.record_id: r for r in archive.read_archive(spark, f"{tmp_dir}/a").collect()}
    for i, _, html in rows:
        r, body = found[None if i is None else str(i)], (html or "").encode()
        assert (bytes(r.payload), r.payload_bytes, r.payload_digest) == (body, len(body), hashlib.sha256(body).hexdigest())
        again = i in (3, None)
        assert (r.record_type, r.refers_to) == (("revisit", "1") if again else ("response", None))
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n") and rest == (b"" if again else body) + b"\r\n\r\n"


def test_url_rules_match_a_loop(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]
    urls = ["http://example.com/en/1", "x\ny://Example.com/en/1", "http://a.net/\nfr?\n", "https://WWW.Example.com/en/?q", "http://a.www.example.com/en/x/", "http://notexample.com/en/",
            "http://com/", "http://x.com", "http://a.net/es/1", "http://a.net/es", "http://a.org/es/#f", None, "no scheme", "http://",
            "x://y.com/p://example.com/en/"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_rules.judge_urls(frame, url_rules.rule_table(spark, rules), slice_rows=3).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(found[i]) == (i, host, path, rule, verdict)


def test_mix_comes_near_its_targets(docs, none):
    rows = mixing.mix_sources(docs, group_rows=5).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs, group_rows=5).collect()))
    source, taken, target = {d[0]: d[3] for d in DOCS}, Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 3000 for s in target)  # the longest text
    assert abs(taken["s0"] - target["s0"]) <= 120 and mixing.mix_sources(none).count() == 0
    assert mixing.take_mix(docs).columns == docs.columns


def test_pivotal_rounding_keeps_sums_and_means():
    rng, part, words = np.random.default_rng(1), np.full(7, 0.3), np.array([9, 7, 6, 5, 3, 2, 1])
    runs = [mixing.settle(part, words, rng.random(7)) for _ in range(4000)]
    settled = np.array([np.where(np.arange(7) == held, np.nan, copies) for copies, held in runs])
    assert np.nanmean(settled[:, 1:5]) == pytest.approx(0.3, abs=0.06)
    assert mixing.share_targets({0: 10, 1: 100}, {0: 5, 1: 1}, 3.0) == {0: 30.0, 1: 80.0}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([base, base[:8] + 0.05 * rng.standard_normal((8, 16)), 3 * base[:2], base[:2]]))]
    rows += [(50, None), (51, [0.0] * 16), (52, [float("nan")] * 16), (53, [None] + [1.0] * 15), (54, [])]
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block_rows=2).collect()}
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[:42]}
    links = [(a, b) for a in good for b in good if a < b and good[a] @ good[b] >= 0.9]
    degree, top = Counter(x for link in links for x in link), _groups(links, [i for i, _ in rows])
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (degree[i], top[i], top[i] == i) for i, _ in rows}


def test_languages_of_unseen_texts(docs, none):
    model = language.fit_centroids(docs.where("doc_id < 20"))
    found = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, *_ in DOCS[20:40])
    assert all(found[i].lang_pred == "und" and found[i].rejected and found[i].score == 0 for i in (44, 45, 46))
    assert language.identify_languages(docs, language.fit_centroids(none)).where("lang_pred != 'und'").count() == 0


def test_unlabelled_documents_stay_if_they_have_letters(spark, docs):
    kept = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, *_ in DOCS if i not in (44, 45, 46)]
    assert kept.columns == docs.columns


def test_shingle_groups_match_all_pairs(docs, none):
    sets = {}
    for i, text, *_ in DOCS:
        words = (text or "").lower().split()
        k = min(4, len(words))
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    top = _groups(links, list(sets))
    for long_column in (2, 32):
        found = shingle_join.near_duplicate_texts(docs, size=4, percent=85, long_column=long_column).collect()
        assert {tuple(r) for r in found} == {(i, len(s), top[i]) for i, s in sets.items()}
    assert shingle_join.near_duplicate_texts(none).count() == 0


def test_texts_apart_from_the_typical_one_meet_only_likely_relatives(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(160):
        words = list(base)
        for place in rng.sample(range(8), i % 5):
            words[place * 17 + 9] = f"new{rng.randrange(3)}" if i % 2 else f"own{i}"
        rows.append((i, " ".join(words)))
    sets = {i: {tuple(text.split()[j:j + 4]) for j in range(147)} for i, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    top = _groups(links, list(sets))
    assert 10 < len(set(top.values())) < 100

    met = []
    possible = shingle_join._possible
    monkeypatch.setattr(shingle_join, "_possible", lambda pairs, *rest: met.append(pairs.count()) or possible(pairs, *rest))
    found = shingle_join.near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string"), size=4, percent=85)
    assert {(r.doc_id, r.component_id) for r in found.collect()} == set(top.items())
    apart = sum(100 * len(s & sets[0]) < 85 * len(s | sets[0]) for s in sets.values())
    assert sum(met) < apart * len(rows) / 4


def test_few_texts_are_hashed_at_a_time():
    class Rows:
        def mapInPandas(self, run, schema):
            return run([pd.DataFrame({"id": range(1200), "text": ["one two"] * 1200})])

    sizes = [len(part) for part in shingle_join._batches(Rows(), lambda ids, texts: list(texts), "")]
    assert sum(sizes) == 1200 and max(sizes) <= 500


def test_outlines_discard_only_pairs_that_share_too_little(spark):
    base = np.arange(1, 201, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    sets = {b"base": base, b"near": np.concatenate([base[:185], base[:15] + np.uint64(7)]),
            b"half": np.concatenate([base[:100], base[:100] + np.uint64(7)]), b"part": base[:100]}
    outlines = spark.createDataFrame([(k, len(s), shingle_join.set_outline(s).tolist()) for k, s in sets.items()],
                                     "key binary, n long, bits array<long>")
    pairs = spark.createDataFrame([(b"base", k) for k in sets], "a binary, b binary")
    left = shingle_join._possible(pairs, outlines, 85).collect()
    assert {bytes(r.b) for r in left} == {b"base", b"near"}


def test_rows_that_share_an_id_link_by_their_own_texts(spark):
    one, other = " ".join(f"a{i}" for i in range(90)), " ".join(f"b{i}" for i in range(90))
    rows = [(1, one), (1, other), (1, other), (2, one + " end"), (3, other + " end")]
    found = shingle_join.near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1)]


def test_only_families_are_gathered_before_columns_meet(spark):
    cells = spark.createDataFrame([(1, "a", 10, False), (1, "a", 12, False), (1, "b", 9, True), (2, "a", 12, False), (2, "c", 7, True)],
                                  "shingle long, group string, n long, alone boolean")
    heads = shingle_join._heads(cells)
    assert sorted(map(tuple, heads.collect())) == [(1, "a", 10, 12), (1, "b", 9, 9), (2, "a", 12, 12), (2, "c", 7, 7)]
    branches = heads._jdf.queryExecution().optimizedPlan().children()
    assert ["Aggregate" in branches.apply(i).toString() for i in (0, 1)] == [True, False]


def test_only_the_near_copy_goes_of_rows_that_share_an_id(spark):
    one, other = " ".join(f"a{i}" for i in range(90)), " ".join(f"b{i}" for i in range(90))
    rows = [(-1, one), (2, one + " end"), (2, other), (None, one + " null")]
    kept = corpus_pipeline.distinct_contents(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect())) == [(-1, one), (2, other)]


def _word_level_tokenizer():
    vocabulary = {w: i + 2 for i, w in enumerate(sorted({w for d in DOCS for w in (d[1] or "").split()}))}
    return json.dumps({"version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
                       "pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None, "decoder": None,
                       "model": {"type": "WordLevel", "vocab": vocabulary, "unk_token": "ab"}}), vocabulary


def test_packed_pieces_hold_every_id_once(docs, none):
    tokenizer, vocabulary = _word_level_tokenizer()
    pieces = packing.pack_documents(docs, tokenizer, length=128, step=4, slice_rows=7).collect()
    ids = {i: np.array([vocabulary[w] for w in (t or "").split()] + [1], "<u4") for i, t, *_ in DOCS}
    held = {i: 0 for i in ids}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == held[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        held[p.doc_id] += p.length
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
    assert held == {i: len(x) for i, x in ids.items()}
    end = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert max(end.values()) <= 128 and packing.pack_documents(none, tokenizer).count() == 0


def _letter_run_tokenizer():
    """Cuts letters from punctuation and merges a few pairs; ``<|end|>`` is found even within words."""
    pattern = r"'s|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    symbols = sorted({c + e for c in map(chr, range(33, 127)) for e in ("", "</w>")})
    vocabulary = {s: i + 2 for i, s in enumerate([*symbols, "ab", "ab</w>", "..", "..</w>", "'s</w>"])}
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "post_processor": None, "decoder": None,
        "added_tokens": [{"id": 900, "content": "<|end|>", "single_word": False, "lstrip": False, "rstrip": False,
                          "normalized": False, "special": True}],
        "normalizer": {"type": "Lowercase"},
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                  "end_of_word_suffix": "</w>", "fuse_unk": False, "byte_fallback": False, "vocab": vocabulary,
                  "merges": ["a b", "a b</w>", ". .", ". .</w>", "' s</w>"]}})


def test_words_are_tokenised_once_without_their_punctuation():
    texts = ["Ab ab, ab. ab... ab's abs' 'sab ab", "", " x<|end|>ab, ab ", "a.b.c ..ab.. 4ab!4 ab\u0301. ab;\u0338 ab", "ab,ab"]
    tokenizer = _letter_run_tokenizer()
    for most_words in (0, 100):
        tokens = packing.WordTokens(tokenizer, most_words)
        for part in (texts, texts[::-1]):
            ids, at = tokens(pa.array(part))
            assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [
                tokens.tokenizer.encode(t, add_special_tokens=False).ids for t in part]
    tokens = packing.WordTokens(tokenizer)
    tokens(pa.array(["ab, ab. ab! ab; ab?"]))
    assert set(tokens.known) == {"ab", ",", ".", "!", ";", "?"}
    whole, _ = _word_level_tokenizer()
    assert packing.WordTokens(whole).words(pa.array(["ab, ab."])).to_pylist() == [["ab,", "ab."]]


def test_repeats_match_all_windows(docs, none):
    texts = {i: (t or "").encode() for i, t, *_ in DOCS}
    seen = Counter(t[j:j + 200] for t in texts.values() for j in range(len(t) - 199))
    expected = set()
    for i, text in texts.items():
        gone = bytearray(len(text))
        for j in range(len(text) - 199):
            if seen[text[j:j + 200]] > 1:
                gone[j:j + 200] = b"x" * 200
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        expected.add((i, len(text), len(text) - len(kept), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest()))
    assert {tuple(r) for r in repeats.remove_repeats(docs).drop("kept").collect()} == expected
    assert repeats.remove_repeats(none).count() == 0
