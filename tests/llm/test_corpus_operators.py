"""Operators on text corpora against brute-force versions, on small built rows."""

from __future__ import annotations

import glob
import hashlib
import math
import os
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlens.llm import (
    exact_dedup,
    language_model,
    mixture,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    token_counts,
    training_order,
    vector_search,
)
from batchlens.llm.tokens import encoder, vocabulary
from batchlens.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone quiet morning light follows narrow path under old bridge while birds cross".split()


def table(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], schema)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, odd ones and one very long text."""
    rng = random.Random(3)

    def words(n):
        return [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)]

    base = words(120)
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (5, 60, 119, 119)]
    far = [" ".join(base[:60] + words(60)) for _ in range(3)]
    odd = [None, "", " \t\n", "One", "one ", "two words", "naïve café — 12½ Straße\x1c!", "<|endoftext|> it's", "ÀÉ  x"]
    return [" ".join(base), " ".join(base).upper(), *near, *far, *odd, " ".join(words(30_000)), *(" ".join(words(n)) for n in range(1, 40, 3))]


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_exact_duplicates_keep_longest_text_then_smallest_id(spark):
    texts = ["a b", "ab", " a b ", None, "", "\t", "x", "x", "é"]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, texts), runs=5, fan_in=2).collect()}
    assert [got[i].keep_id for i in range(9)] == [2, 2, 2, 5, 5, 5, 6, 6, 8]
    assert [got[i].group_size for i in range(9)] == [3, 3, 3, 3, 3, 3, 2, 2, 1]
    assert [i for i in range(9) if got[i].kept] == [2, 5, 6, 8]
    assert got[0].text_sha256 == hashlib.sha256(b"ab").hexdigest()


def test_repeated_rows_leave_one(spark):
    docs = table(spark, ["same text"]).unionAll(table(spark, ["same text"])).unionAll(
        spark.createDataFrame([(None, "same text", None, None, None), (None, "other", None, None, None)], SCHEMA))
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["other", "same text"]


@pytest.mark.parametrize("name, query, sql", [
    ("documents", exact_dedup.exact_duplicate_documents, exact_dedup.EXACT_DUPLICATE_DOCUMENTS_SQL),
    ("embeddings", vector_search.nearest_embeddings, vector_search.NEAREST_EMBEDDINGS_SQL),
])
def test_queries_match_sql(spark, data_root, name, query, sql):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    assert rows(query(spark, folder), "*") == sorted(con.execute(sql).fetchall())


def edited_family(size, edits):
    """Made-up near copies of one text that differ from it in ``edits`` words each."""
    rng = random.Random(edits)
    base = [rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(150)]
    family = []
    for i in range(size):
        words = list(base)
        for at in rng.sample(range(150), edits):
            words[at] = f"own{edits}x{i}x{at}"
        family.append(" ".join(words))
    return family


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, texts, words, percent):
    texts = texts + [text for edits in (1, 2, 3, 4) for text in edited_family(30, edits)]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts), words=words, percent=percent).collect()}
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({b: b + 32 for b in range(65, 91)}))
        runs = {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}
        sets.append(runs or ({tuple(found)} if found else set()))
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert [got[i].component_id for i in range(len(texts))] == component
    assert component[1:6] == [0] * 5


def test_families_that_differ_too_much_are_hardly_paired(spark, monkeypatch):
    pairs, tried = near_duplicates._group_pairs, []

    def counted(*args, **options):
        found = pairs(*args, **options)
        tried.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates, "_group_pairs", counted)
    found = near_duplicates.near_duplicates(table(spark, edited_family(300, 5)), words=4, percent=85).collect()
    assert len({r.component_id for r in found}) == 300
    assert sum(tried) < 600  # of 44,850 pairs, all of which share shingles


def test_large_families_of_near_copies_become_one_class(spark):
    rng = random.Random(8)
    base = [rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(200)]
    texts = []
    for i in range(120):
        words = list(base)
        words[rng.randrange(200)] = f"own{i}"
        texts.append(" ".join(words))
    got = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {r.component_id for r in got} == {0}


@pytest.mark.parametrize("limits", [{}, {"max_tokens": 64, "min_tier": 8, "step_tokens": 256}])
def test_packing_holds_every_token_once(spark, texts, limits):
    path = vocabulary("word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_sequences(table(spark, texts), path, **limits).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    assert pieces["doc_id"].nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        total = own["length"].sum()
        assert total == own["sequence_tokens"].iloc[0] <= limits.get("max_tokens", 2048)
        assert total & (total - 1) == 0


def test_secrets_match_regular_expressions(spark):
    rules = [
        (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
        (re.compile("AKIA[A-Z0-9]+"), 0, 16), (re.compile("[0-9a-f]+"), 0, 32),
    ]
    # Made-up fragments of credentials.
    parts = ["token", "secret", "Password", "api_key", "=", ":", " ", "'", '"', "AKIA", "ABCD1234", "0123456789abcdef", "é", "\n", "x"]
    rng = random.Random(1)
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randrange(16))) for _ in range(3000))]
    got = secret_scan.find_secrets(table(spark, texts)).collect()
    assert len(got) == len(texts)
    for row in got:
        want = sorted(
            (m.start(), i, m.end()) for i, (rule, group, shortest) in enumerate(rules)
            for m in rule.finditer(texts[row.doc_id] or "") if len(m[group]) >= shortest
        )
        kinds = ["assign", "access", "hex"]
        assert [(s.start, kinds.index(s.kind), s.end) for s in row.spans if s.kind in kinds] == want


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(np.round(rng.normal(size=(300, 4)), 1))]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4), (903, []), (904, [1.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(table, table.filter("vec_id % 7 = 0"), k=5, shard_rows=50, block_rows=20)
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors}
    want = []
    for q in range(0, 300, 7):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert rows(got, "*") == want


def test_edits_give_the_counts_of_a_new_encoding():
    encode = encoder(vocabulary("byte_bpe_50k.tiktoken"))
    rng = random.Random(2)
    bits = [" ", "  ", "\n", "word", "it's", "é", " ", "\x1c", "12", "!?", " longer words here", ""]
    for _ in range(60):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(900)))
        tree = token_counts.TokenTree.of(text, encode)
        for _ in range(12):
            at, gone, new = rng.randrange(-2, len(text) + 5), rng.randrange(9), "".join(rng.choices(bits, k=3))
            tree.edit(at, gone, new)
            at = min(max(at, 0), len(text))
            text = text[:at] + new + text[at + gone :]
            assert tree.text == text
            assert tree.tokens[1] == len(encode.encoding.encode_ordinary(text))


def test_edited_documents(spark, texts):
    path = vocabulary("byte_bpe_50k.tiktoken")
    edit = F.array(F.struct(F.lit(3).alias("position"), F.lit(1).alias("removed"), F.lit(" new").alias("inserted")), F.lit(None))
    docs = table(spark, texts).withColumn("edits", F.when(F.col("doc_id") % 2 == 0, edit))
    for row in token_counts.count_through_edits(docs, path).collect():
        before = texts[row.doc_id] or ""
        after = before[:3] + " new" + before[4:] if row.doc_id % 2 == 0 else before
        assert row.text == after
        assert (row.n_tokens_before, row.n_tokens) == tuple(len(encoder(path)(t)) // 4 for t in (before, after))


def test_training_order_round_trip(spark, texts, scratch):
    path = vocabulary("byte_bpe_50k.tiktoken")
    index = training_order.write_training_order(
        table(spark, texts).coalesce(1), path, f"{scratch}/order", sequence_tokens=32, shard_sequences=50
    ).toPandas().sort_values("slot")
    sequences = list(training_order.read_training_order(f"{scratch}/order"))
    assert index["slot"].tolist() == list(range(len(sequences)))
    assert all(len(s) == 32 for s in sequences)
    later = list(training_order.read_training_order(f"{scratch}/order", 71))
    assert np.array_equal(later, sequences[71:])
    numbers = training_order.training_slots(np.arange(len(sequences)), len(sequences), 1)
    back = np.concatenate([sequences[slot] for slot in numbers])
    want = [i for t in texts for i in [*np.frombuffer(encoder(path)(t or ""), "<u4"), 50256]]
    assert back[: len(want)].tolist() == want and set(back[len(want) :].tolist()) <= {50256}


def test_byte_encoder_keeps_every_kind_of_white_space():
    encode, rng = encoder(vocabulary("byte_bpe_50k.tiktoken")), random.Random(1)
    pieces = ["a", "foo", "1", "'s", "é", "!", " ", " ", " ", "\n", "\n", "\t", "\r", "\x1c", "\x85"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randrange(9)))
        assert np.frombuffer(encode(text), "<u4").tolist() == encode.encoding.encode_ordinary(text)


def test_training_order_shuffles_less_than_it_writes(spark, data_root, scratch):
    def shuffled() -> dict[str, int]:
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {f: os.path.getsize(f) for root in folders for f in glob.glob(f"{root}/*/shuffle_*.data")}

    docs, before = read_table(spark, os.path.join(data_root, "sf0.01"), "documents"), shuffled()
    training_order.write_training_order(docs, vocabulary("byte_bpe_50k.tiktoken"), f"{scratch}/order")
    new = sum(size for f, size in shuffled().items() if f not in before)
    written = sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/order/shards/*.bin"))
    assert 0 < new < 0.72 * written


@pytest.mark.parametrize("total", [1, 2, 3, 1000, 4097])
def test_training_slots_are_a_permutation(total):
    assert sorted(training_order.training_slots(np.arange(total), total, 9).tolist()) == list(range(total))


def test_quality_agrees_with_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, folder, "documents")
    found = quality.quality_scores(docs).join(read_table(spark, folder, "labels"), "doc_id").toPandas()
    assert found.groupby("quality")["quality_kept"].mean()[1] >= 0.98
    assert found.groupby("quality")["quality_kept"].mean()[0] <= 0.05
    assert quality.drop_junk(docs).columns == docs.columns


def test_quality_rejects_repeated_phrases(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.01"), "documents").select("doc_id", "text")
    labels = read_table(spark, os.path.join(data_root, "sf0.01"), "labels").filter("quality = 1")
    clean = [r.text.split() for r in docs.join(labels, "doc_id", "left_semi").orderBy("doc_id").collect()]
    clean = [words for words in clean if len(words) >= 60][:49]
    # Made up for the test: a phrase of 2 to 50 words pasted 8 to 1000 times, and clean texts written twice.
    spam = [(-1 - i, " ".join(words[5 : 7 + i] * (8, 40, 1000)[i % 3])) for i, words in enumerate(clean)]
    twice = [(-101 - i, " ".join(words * 2)) for i, words in enumerate(clean)]
    made = spark.createDataFrame(spam + twice, "doc_id long, text string")
    # The scorer sees about a quarter of the texts, so most are new to it.
    found = quality.quality_scores(docs.union(made), training_rows=275).filter("doc_id < 0 AND quality_kept").collect()
    kept = [r.doc_id for r in found]
    assert len(spam) == 49 and sum(i > -100 for i in kept) <= 1
    assert sum(i < -100 for i in kept) >= 47


def test_quality_keeps_long_varied_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter("quality = 1")
    clean = [r.text for r in docs.join(labels, "doc_id", "left_semi").orderBy("doc_id").collect()]
    # Made up for the test: clean texts joined in random order, and a page pasted many times.
    rng = random.Random(6)
    long = [(-1 - i, " ".join(rng.choices(clean, k=k))) for i, k in enumerate((30, 100, 300))]
    page = (-10, " ".join(clean[:10] * 60))
    for _, text in long:
        assert quality.sameness(text.encode().split()) < quality.CHECKS["few_words"][0]
    found = quality.quality_scores(docs.union(spark.createDataFrame([*long, page], docs.schema))).filter("doc_id < 0")
    assert {r.doc_id: r.quality_kept for r in found.collect()} == {-1: True, -2: True, -3: True, -10: False}


def test_language_model_prefers_texts_like_the_target(spark):
    rng = random.Random(4)
    kinds = [WORDS[:6], WORDS[6:]]
    texts = [" ".join(rng.choices(kinds[i % 2], k=40)) for i in range(80)] + [None, ""]
    target = spark.range(0, 40, 2).withColumnRenamed("id", "doc_id")
    got = {r.doc_id: r for r in language_model.cross_entropy_difference(table(spark, texts), target, chunk_chars=3000).collect()}
    held_out = range(40, 80)
    assert max(got[i].score for i in held_out if i % 2 == 0) < min(got[i].score for i in held_out if i % 2)
    assert got[80].score is None and got[81].n_words == 0


def test_language_model_losses_match_plain_counts(spark):
    texts = ["a b a c", "a b", "c c b a", "b a b", "A", None]
    target = spark.createDataFrame([(0,), (3,), (77,), (None,)], "doc_id long")
    got = language_model.cross_entropy_difference(table(spark, texts), target, chunk_chars=5).collect()
    assert sorted(r.doc_id for r in got) == list(range(6))
    for row in got:
        words = (texts[row.doc_id] or "").lower().split()
        for column, ids in (("target_loss", {0, 3}), ("background_loss", {1, 2, 4})):
            others = [texts[i].lower().split() for i in ids - {row.doc_id}]
            sizes = [sum(len(texts[i].split()) for i in part - {row.doc_id}) for part in ({0, 3}, ids)]
            scale = min(1, sizes[0] / sizes[1])

            def single(w):
                return (scale * sum(o.count(w) for o in others) + 1) / (scale * sizes[1] + 3)

            bits = -math.log2(single(words[0])) if words else None
            for a, b in zip(words, words[1:]):
                pairs = scale * sum((x, y) == (a, b) for o in others for x, y in zip(o, o[1:]))
                smooth = language_model.SMOOTHING
                bits -= math.log2((pairs + smooth * single(b)) / (scale * sum(o.count(a) for o in others) + smooth))
            assert row[column] == (pytest.approx(bits / len(words), rel=1e-6) if words else None)


def test_mixture_reaches_its_targets(spark):
    rng = random.Random(6)
    kinds = {"a": WORDS[:6], "b": WORDS[6:]}
    data = [(i, " ".join(rng.choices(kinds["b" if i % 5 == 0 else "a"], k=50)), "b" if i % 5 == 0 else "a") for i in range(200)]
    docs = spark.createDataFrame(data + [(None, None, None), (201, "", "a")], "doc_id long, text string, domain string")
    rated = mixture.document_rates(docs, docs, {"a": 1, "b": 3})
    sums = rated.select(F.explode("domain_tokens")).groupBy("key").agg(F.sum("value")).collect()
    assert {k: round(v / 10_000, 2) for k, v in sums} == {"a": 0.25, "b": 0.75}
    assert rated.filter("rate < 0").count() == 0
    repeated = mixture.repeat_to_targets(docs, docs, {"a": 1, "b": 1})
    assert repeated.columns == docs.columns
    assert repeated.distinct().count() == docs.count()
    assert repeated.filter("domain = 'b'").count() == pytest.approx(160, abs=12)


def test_mixture_rates_solve_the_least_squares_problem(spark):
    rng = np.random.default_rng(9)
    chances = rng.dirichlet([0.4, 0.3, 0.3], size=300)
    tokens = rng.integers(1, 500, size=300)
    profiles = spark.createDataFrame([(int(n), c.tolist()) for n, c in zip(tokens, chances)], "n_tokens long, chances array<double>")
    classifier = mixture.DomainClassifier(["a", "b", "c"], [0.4, 0.3, 0.3], [])
    found = mixture.fit_mixture(profiles, classifier, {"a": 0.2, "b": 0.3, "c": 0.5})
    rates = np.array([r.rate for r in profiles.select(found.rate(F.col("chances")).alias("rate")).collect()])
    amounts = (chances * tokens[:, None]).T
    assert rates.min() >= 0
    assert amounts @ rates == pytest.approx(np.array([0.2, 0.3, 0.5]) * tokens.sum(), rel=0.01)
    # The same steps in plain NumPy, from a rate of 1.
    want, present = np.ones(300), amounts.sum(axis=1)
    for _ in range(len(found.steps)):
        want = np.maximum(0, want - chances @ ((amounts @ want - np.array([0.2, 0.3, 0.5]) * tokens.sum()) / present))
    assert rates == pytest.approx(want, abs=1e-3)


def test_small_targets_of_large_domains_dont_blow_up_the_rows(spark):
    kinds = {"a": WORDS[:6], "b": WORDS[6:]}
    rng = random.Random(3)
    data = [(i, " ".join(rng.choices(kinds["b" if i % 5 == 0 else "a"], k=50)), "b" if i % 5 == 0 else "a") for i in range(200)]
    docs = spark.createDataFrame(data, "doc_id long, text string, domain string")
    with pytest.warns(UserWarning, match="miss their targets"):
        repeated = mixture.repeat_to_targets(docs, docs, {"a": 0.01, "b": 0.99})
    assert 700 <= repeated.count() <= 850
    assert repeated.distinct().count() == 200


def test_mixture_knows_small_domains_of_many_labels(spark):
    # Made up for the test: one large domain and twelve with two texts each.
    large = spark.range(60_000).select("id", F.lit("large").alias("domain"))
    small = spark.range(60_000, 60_024).select("id", F.concat(F.lit("small"), F.col("id") % 12).alias("domain"))
    labelled = large.union(small).withColumn("text", F.concat_ws(" ", "domain", "id"))
    classifier = mixture.fit_domain_classifier(labelled, id_col="id")
    assert classifier.domains == sorted(["large", *(f"small{i}" for i in range(12))])
    assert classifier.priors == [60_000 / 60_024] + [2 / 60_024] * 12
    few = mixture.fit_domain_classifier(labelled, id_col="id", texts_per_domain=1)
    assert (few.domains, few.priors) == (classifier.domains, classifier.priors)
    docs = labelled.filter("id >= 59990").withColumnRenamed("id", "doc_id")
    with pytest.warns(UserWarning, match="unheard"):
        mixture.document_rates(docs, docs, {"large": 1, "unheard": 1})


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    words, ranks = vocabulary("word_bpe_49k.json"), vocabulary("byte_bpe_50k.tiktoken")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labelled = empty.withColumn("domain", F.lit("x"))
    for result in (
        exact_dedup.exact_duplicates(empty), near_duplicates.near_duplicates(empty), packing.pack_sequences(empty, words),
        secret_scan.find_secrets(empty), quality.quality_scores(empty), vector_search.top_inner_products(vectors, vectors),
        language_model.cross_entropy_difference(empty, empty), mixture.document_rates(empty, labelled),
        mixture.repeat_to_targets(empty, labelled), training_order.write_training_order(empty, ranks, f"{scratch}/none"),
        token_counts.build_token_trees(empty, ranks),
    ):
        assert result.count() == 0
