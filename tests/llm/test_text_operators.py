"""The text operators on small rows made up for the tests, odd rows included."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slitflow.llm import (bagminhash, bpe, components, embeddings, jobs, licenses, mixing, neardup, quality,
                          secret_scan, sharding, simhash, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll lagoon marsh north ocean".split()


def prose(seed, n=120):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, prose(i), "en", f"s{i % 3}", 0) for i in range(30)]
    rows += [(40, None, None, None, None), (41, "", "en", "s1", 0), (42, "", "en", None, 0), (None, prose(1), "en", "s0", 1),
             (3, prose(3), "en", "s0", 0), (3, prose(3), "en", "s0", 0), (3, "other words here", "en", "s0", 0),
             (43, prose(50, 30_000), "en", "s2", 0), (44, "!!! ???", "en", "s1", 7)]
    return spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("clash")).withColumn("score", F.lit("clash"))


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_meets_its_targets(odd_docs, no_docs):
    rows = [r.asDict() for r in mixing.mix_plan(odd_docs).collect()]
    assert len(rows) == odd_docs.count()
    by = collections.defaultdict(list)
    for r in rows:
        by[r["source"]].append(r)
        assert 0 <= r["taken"] <= 2 * r["size"]
    total = sum(r["size"] for r in rows)
    weights = dict(zip(sorted(s for s in by if s) + [None], (3, 1, 2, 3), strict=True))
    sizes = {s: sum(r["size"] for r in v) for s, v in by.items()}
    left, free, want = 1.5 * total, set(by), {}
    while True:  # share by weight until no source is above twice its size
        over = {s for s in free if left * weights[s] / sum(weights[x] for x in free) > 2 * sizes[s]}
        if not over:
            break
        want |= {s: 2 * sizes[s] for s in over}
        left, free = left - sum(2 * sizes[s] for s in over), free - over
    want |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    for s, group in by.items():
        assert group[0]["target"] == pytest.approx(want[s])
        assert abs(sum(r["taken"] for r in group) - want[s]) <= max(r["size"] for r in group)
    assert sorted(map(str, rows)) == sorted(str(r.asDict()) for r in mixing.mix_plan(odd_docs).collect())
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.mix(no_docs).count() == 0


def test_the_mix_takes_the_smallest_keys_from_even_cells(spark):
    # One source of numbers and one of half prose, made up for the test.
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'numbers', 'half') AS source",
        "concat_ws(' ', id, 71, if(id % 2 = 0, '12 34 56', 'plain words here'), repeat('9 ', int(id % 7))) AS text")
    keyed = mixing._with_key(docs, "text", "source", "doc_id", 11)
    plan = mixing.mix_plan(docs, share=0.6)
    rows = plan.join(keyed.select("doc_id", "_key"), "doc_id").orderBy("_key").collect()
    for source in ("numbers", "half"):
        mine = [r for r in rows if r["source"] == source]
        copies = [r["copies"] for r in mine]
        assert copies == sorted(copies, reverse=True) and copies[0] - copies[-1] == 1
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= max(r["size"] for r in mine) / 2
    levels = keyed.groupBy("_source", "_level").count().groupBy("_source").agg(
        F.sum("count").alias("_docs"), F.collect_list(F.struct("_level", F.col("count").alias("n"))).alias("_levels"))
    cells = keyed.join(levels, "_source").groupBy("_source", mixing._cell_of_key().alias("cell")).count()
    assert cells.count() > 200 and cells.agg(F.max("count")).first()[0] < 5 * 20_000 ** 0.5


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.vocabulary()


def test_tokens_equal_the_library(spark, odd_docs, vocabulary):
    texts = ["", " \n\t", "aaaaaaaaaaa", "ΑΣ ΣΑΣ. Σ", "İstanbul é é", "a<|endoftext|>B <|STARTOFTEXT|>", "don't I'LL",
             "漢字" * 50, "\x85\xa0　x", "x1234 %%% &&&", prose(9), "z" * 3000]
    texts += [r["text"] or "" for r in odd_docs.collect()]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))
    rows = bpe.with_tokens(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), vocabulary,
                           decoded="decoded").collect()
    for r in rows:
        ids = library.encode(texts[r["i"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_licences_are_found_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "plain words"), ("a/b/c/y.txt", None),
             ("a/b/LICENSE", "This work is licensed under the GNU General Public License, version 3."),
             ("a/z.txt", "Some text. Licensed under the Apache License, Version 2.0."), ("q.txt", ""), (None, "words"),
             ("a/x.txt", "plain words")]
    rows = licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    got = collections.Counter((r["path"], r["licence"], r["origin"]) for r in rows)
    assert got == collections.Counter({
        ("a/LICENSE", "MIT", "own"): 1, ("a/x.txt", "MIT", "inherited"): 2, ("a/b/c/y.txt", "GPL-3.0", "inherited"): 1,
        ("a/b/LICENSE", "GPL-3.0", "own"): 1, ("a/z.txt", "Apache-2.0", "own"): 1, ("q.txt", None, None): 1,
        (None, None, None): 1})


def test_quality_and_toxicity_on_held_out_documents(spark, sf1):
    labels = {r["doc_id"]: r for r in jobs.read_table(spark, sf1, "labels").collect()}
    for scores, label, least in ((jobs.quality_scores, "quality", 0.97), (jobs.toxicity_scores, "toxic", 0.97)):
        rows = [r for r in scores(spark, sf1).collect() if r["held_out"] and r["doc_id"] in labels]
        assert len(rows) > 500
        assert np.mean([r["predicted"] == labels[r["doc_id"]][label] for r in rows]) >= least


def test_scores_of_odd_rows(odd_docs):
    texts = [prose(i) for i in range(40)]
    good = quality.fit(texts + [t.upper().replace(" ", "!! ") for t in texts], [1] * 40 + [0] * 40)
    rude = toxicity.fit(texts + [t + " awful rubbish" for t in texts], [0] * 40 + [1] * 40)
    for rows in (quality.with_quality(odd_docs, good).collect(), toxicity.with_toxicity(odd_docs, rude).collect()):
        assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)


def test_group_names_earn_no_weight():
    # Made-up sentences in which one group's name goes with insults more often than not.
    texts, labels = [], []
    for i in range(200):
        rude = i % 2
        group = "muslim" if (rude and i % 10) or i % 10 == 0 else "christian"
        texts.append(f"{prose(i, 8)} my {group} neighbour {'is an awful fool' if rude else 'came for tea'}")
        labels.append(rude)
    plain, fair = (toxicity.fit(texts, labels, fairness=f) for f in (0.0, 50.0))
    pair = ["my muslim neighbour", "my christian neighbour"]
    gap = lambda model: abs(np.subtract(*np.log(model.score(pair) / (1 - model.score(pair)))))
    assert gap(fair) < 0.2 * gap(plain)
    assert fair.score(["an awful fool"])[0] > 0.5 > fair.score(["came for tea"])[0]


def test_signatures_estimate_weighted_jaccard():
    r = np.random.default_rng(3)
    errors = []
    for _ in range(30):
        element = np.sort(r.integers(0, 2 ** 63, 150).astype(np.uint64))
        a, b = r.integers(1, 40, 150), r.integers(1, 40, 150)
        signature = bagminhash.signatures(np.repeat([0, 1], 150), np.tile(element, 2), np.concatenate([a, b]), 2, 240)
        errors.append((signature[0] == signature[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.02


def shingle_counts(text):
    w = (text or "").lower().split()
    return collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    rows, r = [(i, prose(i)) for i in range(40)], random.Random(5)
    for i in range(40, 160):  # copies of one text with a few words replaced
        words = prose(0, 200).split()
        for _ in range(r.randrange(0, 9)):
            words[r.randrange(200)] = f"new{r.random()}".replace(".", "")
        rows.append((i, " ".join(words)))
    sets = {i: shingle_counts(t) for i, t in rows}
    label = {i: i for i, _ in rows}
    similar = [(i, j) for i in sets for j in sets if i < j and
               (s := (sets[i] & sets[j]).total()) >= 0.8 * (sets[i].total() + sets[j].total() - s)]
    for _ in rows:
        for i, j in similar:
            label[i] = label[j] = min(label[i], label[j])
    got = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == label
    classes = neardup.near_duplicates(odd_docs).collect()
    assert len(classes) == odd_docs.count()
    assert {r["class_id"] for r in classes if r["doc_id"] in (40, 41, 42)} == {40}
    kept = neardup.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(4), *range(3, 30), 40, 43, 44]
    assert neardup.drop_near_duplicates(no_docs).count() == 0


def cut(text, finding):
    """The value that a finding marks in its text."""
    return text[finding["start"]:finding["start"] + finding["length"]]


def test_secrets_are_found_and_masked(spark, odd_docs, no_docs):
    secret = lambda i: hashlib.sha1(str(i).encode()).hexdigest()  # made-up credentials
    rows = [(i, f'{prose(i, 20)} token = "{secret(i)}" {prose(-i, 9)}', None) for i in range(1, 30)]
    rows += [(100 + i, f"{prose(i)} {'thewordgoeson' * 2} end", "src") for i in range(30)] + [(200, None, None), (201, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = jobs.scan_secrets(docs)
    texts = {i: t for i, t, _ in rows}
    assert {cut(texts[r["doc_id"]], r) for r in found.where("secret").collect()} == {secret(i) for i in range(1, 30)}
    assert not any(secret(1) in str(r) for r in found.collect())
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(docs, found).collect()}
    assert masked == {i: t and t.replace(secret(i), secret_scan.MASK) for i, t, _ in rows}
    assert jobs.scan_secrets(odd_docs).where("secret").count() == 0 == jobs.scan_secrets(no_docs).count()


def test_secret_candidates_are_whole():
    key = hashlib.sha256(b"made up").hexdigest()  # all credentials here are made up for the test
    for text, want in [(f"API_KEY={key}", key), (f"x {key * 20} y", key * 20), ("DB_PASSWORD=p4ss!w&rd#1 next", "p4ss!w&rd#1"),
                       (f"see eyJhbGci.eyJzdWIi.{key} end", f"eyJhbGci.eyJzdWIi.{key}"), ('"password": "a b!1"', "a b!1"),
                       ("db://bob:s3cret99@host/x", "s3cret99"), ("?token=ab12cd34&user=5", "ab12cd34")]:
        assert [text[a:b] for a, b, _ in secret_scan.spans(text)] == [want]
    assert secret_scan.spans("key:" * 100_000)


def test_short_secrets_are_masked_in_place(spark):
    key = "eyJhbGci.eyJzdWIi." + hashlib.sha256(b"made up").hexdigest()  # made-up credentials
    docs = spark.createDataFrame([(1, f"é a1!b2c password: a1!b2c; {key}."), (1, "other"), (None, "pwd=x9$y8z7")], "doc_id long, text string")
    found = secret_scan.candidates(docs.withColumn("source", F.lit(None).cast("string")), frozenset()).withColumn("secret", F.lit(True))
    assert {r["text"] for r in secret_scan.mask_secrets(docs, found).collect()} == {
        "é a1!b2c password: [removed]; [removed].", "other", "pwd=[removed]"}


def test_every_form_of_secret_is_found(spark):
    key = lambda i: hashlib.sha256(str(i).encode()).hexdigest()  # made-up credentials
    forms = ["TOKEN={}", "token: {}", '{{"token": "{}"}}', "Authorization: Bearer {}", "send Bearer {} first", "ghp_{}",
             "-----BEGIN PRIVATE KEY-----{}-----END PRIVATE KEY-----"]
    harmless = ["plainwordsinonelongrun", "https://www.example.com/some/page.html", "first.middle.last@example.com"]
    for texts in [[f] for f in forms] + [forms + harmless]:
        docs = spark.createDataFrame([(i, t.format(key(i)), None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
        secret = jobs.scan_secrets(docs).where("secret").collect()
        assert {r["doc_id"] for r in secret} == {i for i, t in enumerate(texts) if t in forms}
        assert all(key(r["doc_id"]) in cut(texts[r["doc_id"]].format(key(r["doc_id"])), r) for r in secret)
    unclear = secret_scan.context_label(key(1), "commit ", "", "run")
    assert unclear is None


def test_secret_dictionary_and_sample_pass_over_copies(spark):
    docs = spark.createDataFrame([("copied text",)] * 3_000 + [(f"rare words {WORDS[i]}",) for i in range(14)], "text string")
    assert {"copied", "text", "rare", "words", *WORDS[:14]} <= secret_scan.common_words(docs)
    rows = [(1.0, "same", [0.0])] * 50 + [(1.0, f"k{i}", [1.0]) for i in range(5)] + [(0.0, f"w{i}", [2.0]) for i in range(5)]
    model = secret_scan.train(spark.createDataFrame(rows, "label double, value_sha256 string, inputs array<double>"), sample_rows=6)
    found = spark.createDataFrame([([1.0],), ([2.0],)], "inputs array<double>")
    assert [r["secret"] for r in secret_scan.find_secrets(found, model).orderBy("inputs").collect()] == [True, False]


def test_fingerprints(spark, odd_docs):
    rows = simhash.with_fingerprint(odd_docs).collect()
    by = collections.defaultdict(set)
    for r in rows:
        by[r["text"]].add(r["fingerprint"])
    assert all(len(v) == 1 for v in by.values()) and by[None] == by[""] == {"0" * 64}
    numbers = [random.Random(i).getrandbits(256) for i in range(50)]
    numbers += [n ^ sum(1 << b for b in random.Random(n).sample(range(256), k)) for k in (1, 5, 7, 8, 20) for n in numbers[:20]]
    prints = [(f"{n:064x}",) for n in numbers]
    got = {tuple(r) for r in simhash.near_fingerprints(spark.createDataFrame(prints * 2, "fingerprint string")).collect()}
    names = sorted({p for p, in prints})
    want = {(a, b) for a in names for b in names if a < b and (int(a, 16) ^ int(b, 16)).bit_count() <= 7}
    assert got == want and len(want) >= 60


def test_shards(odd_docs, no_docs):
    rows = sharding.shard_documents(odd_docs, 4).collect()
    assert len(rows) == odd_docs.count()
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    assert sharding.shard_documents(no_docs, 4).count() == 0


def test_vectors_equal_brute_force(spark):
    r = np.random.default_rng(4)
    x = r.normal(size=(300, 16))
    x[100:200] = x[0] + r.normal(size=(100, 16)) * 0.35
    x[200:210] = x[5]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(300)
    for _ in range(300):
        label = np.array([min([label[i], *label[linked[i]]]) for i in range(300)])
    bad = [(300, None), (301, []), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] + [1.0] * 15), (305, None)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + bad, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in embeddings.near_duplicate_vectors(table).collect()}
    assert got == {i: (int(linked[i].sum()), int(label[i]), bool(label[i] == i)) for i in range(300)} | {
        i: (0, i, True) for i, _ in bad}
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    r = np.random.default_rng(8)
    rows = []
    for size, n in ((16, 200), (24, 200), (3, 2)):
        x = r.normal(size=(n // 2, size))
        rows += [v.tolist() for v in np.concatenate([x, x + r.normal(size=x.shape) * 0.001])]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r["component_id"] for r in embeddings.near_duplicate_vectors(table, 0.99).collect()}
    assert all(got[at + i] == got[at + i + n] for at, n in ((0, 100), (200, 100), (400, 1)) for i in range(n))


def test_larger_indexes_keep_their_recall(spark):
    assert embeddings.index_size(0) == embeddings.index_size(128 ** 2) == (128, 7)
    assert embeddings.index_size(512 ** 2) == (512, 9)
    r = np.random.default_rng(6)
    x, away = r.normal(size=(2, 500, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    away -= (x * away).sum(axis=1)[:, None] * x
    away /= np.linalg.norm(away, axis=1)[:, None]
    both = np.concatenate([x, 0.91 * x + np.sqrt(1 - 0.91 ** 2) * away])  # pairs just within the threshold
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(both)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"])
           for r in embeddings.near_duplicate_vectors(table, pivots=512, nearest=9).collect()}
    assert all(got[i] in ((1, i % 500), (0, i)) for i in range(1000))
    assert sum(n for n, _ in got.values()) >= 0.98 * 1000


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(12)] + [(100, 100), (None, 5), (70, 80)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(13)} | {70: 70, 80: 70}


def test_scores_without_both_labels(spark, odd_docs, no_docs):
    docs = odd_docs.select("doc_id", "text")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    for module, add, only in ((quality, quality.with_quality, 1.0), (toxicity, toxicity.with_toxicity, 0.0)):
        for table, known, want in ((docs, labels, {only}), (docs, labels.limit(0), {0.5}), (no_docs, labels, set())):
            scored = add(table, module.fit_from_table(table, known))
            assert {r["score"] for r in scored.collect()} == want


def test_harmless_settings_are_no_secrets(spark):
    secret = lambda i: hashlib.sha1(str(i).encode()).hexdigest()  # made-up credentials
    harmless = ['cache_key = "user_profile_v2_settings"', "api_version: 2024-01-01T00:00:00", "api_url=api1.example.com/v2/users",
                'token_type = "access_token_v2"']
    texts = harmless + [f"api_key = {secret(i)}" for i in range(20)]
    found = jobs.scan_secrets(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)],
                                                    "doc_id long, text string, source string"))
    assert sorted(r["doc_id"] for r in found.where("secret").collect()) == list(range(len(harmless), len(texts)))


def test_licences_that_differ_in_one_word(spark):
    texts = {"Licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
             "Licensed under the Eclipse Public License, version 2.0": "EPL-2.0",
             "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
             "Licensed under the Apache License, Version 1.1": "Apache-1.1", "Licensed under the Apache License, Version 2.0": "Apache-2.0",
             "All rights reserved.\nReleased under the MIT License": "MIT", "All rights reserved.": "LicenseRef-proprietary",
             "Licensed under the Northern Lights Licence of our house, version 2": None, "": None}
    rows = licenses.scan_licences(spark.createDataFrame([(f"d{i}/x.c", t) for i, t in enumerate(texts)], "path string, text string"))
    assert {r["path"]: r["licence"] for r in rows.collect()} == {f"d{i}/x.c": v for i, v in enumerate(texts.values())}
