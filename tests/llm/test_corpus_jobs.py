"""Corpus operators against brute force, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodlake.llm import context_tree, exact_index, hilbert_shards, language_id, mixing, ngram_join, packing, quality_votes, toxicity, url_rules

SCHEMA = "doc_id long, text string, lang string, source string, size int, curve string"  # the last two clash with columns of the operators
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [a + b for a in "kotelamirusa" for b in ("an", "el", "ir", "o")]
    base = [" ".join(rng.choices(words, k=n)) for n in (60, 60, 200, 30, 8000)]
    near = [re.sub(r"\w+$", "end", base[0]), base[2] + " tail", "start " + base[2]]
    chain = [" ".join(f"w{i}" for i in range(k, k + 60)) for k in range(0, 12, 3)]  # neighbours link, the ends do not
    return [*base, *near, *chain, base[1], base[1], None, "", " \n ", "one", "One", "a b c", "caf\u00e9 \u00fcber \u00df", "x\u00a0y, z. <|endoftext|>", base[3].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", i, "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, 0, None)], SCHEMA).repartition(3)


def table(df):
    return df.toPandas().sort_values("doc_id", ignore_index=True)


def test_exact_copies(docs):
    got = table(exact_index.find_duplicates(docs))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(got) == docs.count()
    for r in got[got.doc_id.notna()].itertuples():
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert r.keep_id == max(same) and r.kept == (r.doc_id == max(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    kept = exact_index.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(texts.values()))


def test_overfull_buckets_split_until_they_fit(spark):
    crowded = [(k << 57) - (1 << 63) for k in range(16)]  # all begin with the bits 100
    hashes = spark.createDataFrame([(h,) for h in [*crowded, 0, 1 << 62]], "hash long")
    directory, depth = exact_index.grow_directory(hashes, capacity=8)
    buckets = Counter((r.depth, r.bucket) for r in directory.collect())
    assert depth == 4 and buckets == {(1, 0): 8, (4, 8): 1, (4, 9): 1}


def test_texts_with_one_hash_are_told_apart_by_their_bytes(docs, tmp_path):
    def quarter(body):  # four hashes for all texts
        return F.shiftleft((F.length(body) % 4).cast("long"), 62)

    index = exact_index.build_index(docs, str(tmp_path / "index"), capacity=1, hashed=quarter)
    entries = index.collect()
    assert {(r.depth, r.bucket) for r in entries} == {(2, b) for b in range(4)}
    for bucket in range(4):
        assert sorted(r.link for r in entries if r.bucket == bucket) == list(range(sum(r.bucket == bucket for r in entries)))
    assert sorted(exact_index.exact_duplicates(docs, index).collect(), key=str) == sorted(exact_index.find_duplicates(docs).collect(), key=str)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_jaccard_components(docs, size, percent):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}

    sets = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    got = table(ngram_join.jaccard_components(docs, size, percent)).dropna(subset="doc_id")
    assert {int(r.doc_id): (r.n_shingles, int(r.component_id)) for r in got.itertuples()} == {i: (len(s), part[i]) for i, s in sets.items()}
    assert any(i != p for i, p in part.items())


def test_mixing_pours_shortages_over_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, leaf string, tokens long")
    got = {r.leaf: r.quota for r in mixing.leaf_budgets(leaves, 200, ["top", "leaf"], {}, max_epochs=2).collect()}
    assert got == {"x": 20, "y": 80, "z": 100}
    got = {r.leaf: r.quota for r in mixing.leaf_budgets(leaves, 3000, ["top", "leaf"], {"top": {"a": 3.0}}, max_epochs=1).collect()}
    assert got == {"x": 10, "y": 1000, "z": 1000}


def test_mixture_takes_whole_epochs_and_a_prefix(docs):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    total = sum(len(WORD.findall(r.text or "")) for r in docs.collect())
    mixed = mixing.mix_sources(docs, levels, budget=2.5 * total, weights={}, max_epochs=3).toPandas()
    assert len(mixed) == docs.count() and mixed.copies.max() <= 3
    assert (mixed.tokens * mixed.copies).sum() <= 2.5 * total
    assert mixing.repeat_rows(mixing.mix_sources(docs, levels)).columns == docs.columns


def test_languages_are_told_apart_and_odd_texts_rejected(spark, docs):
    rng = random.Random(1)
    stems = {"aa": ["kanto", "belu", "miro"], "bb": ["schre", "ght", "wurz"]}
    rows = [(i, " ".join(rng.choices(stems[n], k=30)), n) for i, n in enumerate(["aa", "bb"] * 30)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_centroids(known.filter("doc_id < 40"))
    got = table(language_id.predict_language(known.filter("doc_id >= 40"), model))
    assert got.lang_pred.tolist() == [n for i, _, n in rows if i >= 40]
    odd = spark.createDataFrame([(1, None), (2, "123 !!"), (3, "")], "doc_id long, text string")
    assert table(language_id.predict_language(odd, model))[["lang_pred", "rejected"]].drop_duplicates().values.tolist() == [["und", True]]
    assert language_id.keep_identified(docs, model).columns == docs.columns


def test_quality_counts(docs):
    got = table(quality_votes.judge_quality(docs)).dropna(subset="doc_id")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in got.itertuples():
        words = WORD.findall(texts[r.doc_id])
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        held = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(held))
        assert r.base_failed == (len(words) < 10 or 100 * len(held) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_rules_that_agree_outvote_the_prior():
    votes = np.array([[0, 0, 0], [-1, -1, 0], [0, 0, -1]])
    good = quality_votes.label_model(votes, np.array([900.0, 60, 40]))
    assert good[0] > 0.5 and good[1] < 0.5


def test_hilbert_neighbours_touch():
    grid = np.stack([g.ravel() for g in np.meshgrid(*[np.arange(8)] * 3)])
    place = hilbert_shards.hilbert_index(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[:, np.argsort(place)], axis=1)).sum(0) == 1).all()


def test_shards_are_even_and_gapless(docs):
    got = hilbert_shards.hilbert_shards(docs.drop("curve"), ["lang", "source", "size"], 4, ties=("doc_id",)).toPandas()
    sizes = got.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == 4
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))


def test_packed_sequences_give_back_every_token(docs):
    vocabulary = packing.read_vocabulary()
    whole = Tokenizer.from_str(vocabulary)
    packed = packing.pack_documents(docs, vocabulary, length=64, keep_ids=True).checkpoint()
    rows = packed.toPandas().sort_values(["doc_id", "piece"])
    for r in docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).collect():
        own = rows[rows.doc_id == r.doc_id].drop_duplicates("piece")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*whole.encode(r.text or "", add_special_tokens=False).ids, 1]
    made = packing.sequences(packed).toPandas()
    assert made.length.max() <= 64 and made.length.sum() == rows.length.sum()
    assert (made.ids.map(len) == 4 * made.length).all()


def test_url_rules(spark):
    urls = ["http://a.net/es/1", "https://WWW.example.com/en/2?q", "http://example.com/en/2", "http://free-bets.org/x", "http://bets.org/free", "no url", None, "x://casino.org"]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "allow", "block", "block", "allow", "allow", "allow", "block"]
    assert [r.rule for r in got][:4] == ["net/es/", "www.example.com/en/", "example.com/en/", None]
    assert (got[1].host, got[1].path, got[5].host, got[5].path) == ("www.example.com", "/en/2", "", "")


def test_toxicity_learns_words_and_reads_every_window():
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["sun", "tree", "road", "bird", "stone"], k=40)) for _ in range(80)]
    label = np.arange(80) % 2
    texts = [t + " vileword" * y for t, y in zip(texts, label)]  # made up for the test
    w = toxicity.train(texts, label, epochs=80)
    ends = ["tree road " * 500 + "vileword", "tree road " * 500, None, ""]
    data, at = toxicity.utf8(pa.array(texts + ends, pa.string()))
    scores = toxicity.text_scores(data, at, w)
    assert ((scores[:80] >= 0.5) == label).all() and scores[80] > 0.5 > scores[81]


def test_context_tree_probabilities(docs):
    counts = context_tree.context_counts(docs).toPandas()
    code, n = counts["code"].to_numpy(), counts["n"].to_numpy()
    near = context_tree.fit_near(context_tree.context_counts(docs).withColumn("part", F.lit(0)), 1)
    contexts = np.r_[np.unique(code >> 8), 0x7A7A7A7A7A, 0xFFFFFFFFFF]  # the last two never occur
    each = (contexts[:, None] << 8 | np.arange(256)).ravel()
    log_p = context_tree.log_probability(each, context_tree.grow(code, n, near))
    assert np.allclose((10.0**log_p).reshape(-1, 256).sum(1), 1, atol=1e-3)
    got = table(context_tree.score_texts(docs, docs)).dropna(subset="doc_id")
    counts = Counter(w for r in docs.collect() for w in [*WORD.findall((r.text or "").replace("O", "o")), ""])
    assert got.train_tokens.iloc[0] == sum(counts.values()) and (got.n_tokens == got.n_known).all()
    assert (got.bits_per_byte[got.n_tokens > 50] < 4).all()


def test_empty_tables_give_no_rows(docs):
    none = docs.filter("doc_id < 0")
    empty = language_id.fit_centroids(none)
    levels = {"source": F.col("source")}
    for result in (
        exact_index.find_duplicates(none),
        ngram_join.jaccard_components(none),
        mixing.mix_sources(none, levels),
        language_id.predict_language(none, empty),
        quality_votes.judge_quality(none),
        hilbert_shards.hilbert_shards(none.drop("curve"), ["source"]),
        packing.pack_documents(none, packing.read_vocabulary()),
        context_tree.score_texts(none, none),
    ):
        assert result.count() == 0




def test_compared_groups_report_links_that_connect_what_is_linked():
    rng = np.random.default_rng(1)

    def components(n, links):
        label = list(range(n))
        for i, j in links:
            label = [label[i] if x == label[j] else x for x in label]
        return {frozenset(k for k in range(n) if label[k] == x) for x in label}

    for _ in range(100):
        sets = []
        for base in (rng.integers(0, 60, rng.integers(1, 40)) for _ in range(3)):
            for _ in range(rng.integers(1, 6)):
                sets.append(np.unique(np.where(rng.random(len(base)) < 0.1, rng.integers(0, 60, len(base)), base)).astype(np.uint64))
        cut = int(rng.integers(1, len(sets)))
        for a, b in ((sets, None), (sets[:cut], sets[cut:])):
            wanted = {
                (i, j)
                for i in range(len(sets))
                for j in range(i + 1, len(sets))
                if (b is None or i < cut <= j) and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))
            }
            found = ngram_join.linking_pairs(a, b, 80)
            assert set(found) <= wanted and components(len(sets), found) == components(len(sets), wanted)


def test_long_sets_exactly_at_the_threshold_link():
    whole = np.arange(20 * 39477, dtype=np.uint64)
    assert ngram_join.linking_pairs([whole, whole[: 17 * 39477]], None, 85) == [(0, 1)]


def test_many_short_sets_are_compared_in_bounded_memory():
    sets = [np.array([0, i], np.uint64) for i in range(1, 8001)]  # short texts with a common beginning
    sets += [np.arange(10**6, 10**6 + n, dtype=np.uint64) for n in (9, 10)]
    tracemalloc.start()
    assert ngram_join.linking_pairs(sets, None, 85) == [(8000, 8001)]
    assert ngram_join.linking_pairs(sets[:-1], sets[-1:] + sets[:-2], 85)[-1] == (8000, 8001)
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_more_training_text_opens_more_contexts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20000)]
    texts = spark.createDataFrame([(i, " ".join(words[i::100] * 8)) for i in range(100)], "doc_id long, text string")
    got = context_tree.score_texts(texts, texts).agg(F.avg("bits_per_byte")).first()[0]
    assert got < 3  # each word is told by its first letters, though none of them holds a ten-thousandth of the text
