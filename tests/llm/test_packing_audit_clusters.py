"""Filter audits, vector clusters and packed sequences against brute-force versions, on rows made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slitflow.llm import filter_audit, jobs, packing, vector_clusters

WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll lagoon marsh north ocean".split()


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, nulls, empty and very long texts, repeated rows and a column that clashes with the outputs."""
    r = random.Random(5)
    rows = []
    for i in range(300):
        text = prose(r.randrange(120), r.choice([3, 50, 99, 100, 130, 400]))
        text += r.choice(["", "", " # rest", " ABC" * 60, "\x0bé ñ\xa0word"])
        rows.append((i * 977 - 40_000, text, r.choice(["en", "de", None]), 0))
    rows += [(7, None, "en", 0), (8, "", None, 0), (9, "", "fr", 0), (10, prose(1, 30_000), "de", 0), (11, "$", "xx", 0)]
    rows += [(500, "twice " * 9, "en", 0), (500, "twice " * 9, "en", 0), (None, "twice " * 9, "en", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length int")


def failures(text, copy):
    words = text.encode().split()
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": copy}


def test_filter_audit_equals_filtering_in_every_order(spark, docs):
    rows = [r.asDict() for r in docs.collect()]
    known = [r["doc_id"] for r in rows if r["doc_id"] is not None]
    labels = {i: (k % 2, k % 3 == 0) for k, i in enumerate(sorted(set(known))) if k % 5}
    table = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    order = lambda i: math.inf if i is None else i
    smallest = {}
    for r in rows:
        text = r["text"] or ""
        smallest[text] = min(smallest.get(text, math.inf), order(r["doc_id"]))
    parts = {}
    for r in rows:
        text = r["text"] or ""
        quality, toxic = labels.get(r["doc_id"], (0, 0))
        parts.setdefault(r["lang"] or "", []).append(
            (failures(text, order(r["doc_id"]) > smallest[text]), quality, toxic))
    want = {}
    for part, members in parts.items():
        for filters in itertools.permutations("ABCDE"):
            left = members
            for step, f in enumerate(filters, 1):
                gone = [m for m in left if m[0][f]]
                left = [m for m in left if not m[0][f]]
                want[part, "".join(filters), step] = (
                    len(left), len(gone), sum(m[0][f] for m in members) - len(gone),
                    sum(m[0][f] and sum(m[0].values()) == 1 for m in members),
                    sum(m[1] for m in gone), sum(m[2] for m in gone))
    shapley = {}
    for (part, filters, step), w in want.items():
        shapley[part, filters[step - 1]] = shapley.get((part, filters[step - 1]), 0) + w[1]
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_documents(docs, table).collect()}
    assert got == {k: (*w, shapley[k[0], k[1][k[2] - 1]]) for k, w in want.items()}
    assert filter_audit.audit_documents(docs.limit(0), table).count() == 0
    unlabelled = filter_audit.audit_documents(docs, table.limit(0)).agg(F.sum("good_lost"), F.sum("removed")).first()
    assert unlabelled[0] == 0 < unlabelled[1]


def test_copies_of_one_text_are_marked_whatever_their_share(spark, monkeypatch):
    rows = spark.range(3_000).selectExpr("id doc_id", "cast(cast(if(id % 3 = 0, 0, id div 2) as string) as binary) digest")
    want = rows.groupBy("digest").agg((F.count("*") - 1).alias("n")).agg(F.sum("n")).first()[0]
    for share in (1_000, 1, 1 << 40):
        monkeypatch.setattr(filter_audit, "HOT_SHARE", share)
        marked = filter_audit.with_copies(rows)
        assert marked.count() == 3_000 and marked.where("E").count() == want


@pytest.fixture(scope="module")
def vectors(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(20, 64)) * 0.2
    rows = [(i, (centres[i % 20] + r.normal(size=64) * 0.08).tolist()) for i in range(6_000)]
    rows += [(6_000 + i, rows[i][1]) for i in range(50)]  # equal vectors
    rows += [(7_000, None), (7_001, [0.1] * 63), (7_002, [0.1] * 63 + [None]), (7_003, [0.1] * 63 + [float("nan")]),
             (7_004, [0.1] * 63 + [float("inf")]), (7_005, [0.0] * 64), (7_006, [90.0] * 64), (7_007, [])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_clusters_equal_plain_lloyd_rounds(vectors):
    kept = {r["vec_id"]: np.floor(64 * np.array(r["embedding"], float)).astype(np.int64) for r in vectors.collect()
            if r["embedding"] and len(r["embedding"]) == 64 and None not in r["embedding"]
            and np.isfinite(np.array(r["embedding"], float)).all()}
    ids = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    points = np.array([kept[i] for i in ids])
    centroids = points[:16].copy()
    nearest = lambda: ((points[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(3):
        cluster = nearest().argmin(axis=1)
        for c in set(cluster.tolist()):
            centroids[c] = points[cluster == c].sum(axis=0) // (cluster == c).sum()
    distance = nearest()
    cluster = distance.argmin(axis=1)
    near = distance.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    want = {i: (int(c), int(d), int(near[cluster == c].sum()), int(near.sum()), digests[c])
            for i, c, d in zip(ids, cluster, near, strict=True)}
    found = vector_clusters.cluster_vectors(vector_clusters.integer_vectors(vectors))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want


def test_cells_bound_every_distance_and_settle_most():
    r = np.random.default_rng(1)
    centroids = r.integers(-40, 40, (16, 64))
    points = centroids[r.integers(0, 16, 2_000)] + r.integers(-12, 13, (2_000, 64))
    cells = vector_clusters.Cells(points[:500])
    codes, inside = cells.encode(points)
    least, most = cells.bounds(codes, centroids)
    exact = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (least <= exact)[inside].all() and (exact <= most)[inside].all()
    open_pairs = least <= most.min(axis=1, keepdims=True)
    assert open_pairs.sum() < 1.5 * len(points)
    assert (vector_clusters.nearest_centroids(points, codes, inside, cells, centroids) == exact.argmin(axis=1)).all()


def test_few_and_no_vectors(vectors):
    whole = vector_clusters.integer_vectors(vectors)
    few = vector_clusters.cluster_vectors(whole.where("vec_id < 3")).collect()
    assert sorted(r["cluster"] for r in few) == [0, 1, 2] and all(r["distance"] == 0 for r in few)
    assert vector_clusters.cluster_vectors(whole.limit(0)).count() == 0


def test_packed_documents_are_whole_and_tight(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))
    pieces = packing.token_pieces(docs, jobs.vocabulary())
    assert pieces.columns == ["doc_id", "lang", "piece", "start", "length", "ids"]
    rows = packing.pack(pieces).collect()
    got = {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] <= 4 * 2048
        assert r["length"] == 2048 or r["start"] + r["length"] == r["start"] + len(r["ids"]) // 4
        got.setdefault((r["doc_id"], r["lang"]), []).append((r["start"], r["piece"], r["ids"]))
    for r in docs.where("doc_id is null or doc_id != 500").collect():
        parts = sorted(got[r["doc_id"], r["lang"]])
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(p[2] for p in parts), "<u4").tolist() == ids
        assert [p[:2] for p in parts] == [(2048 * k, k) for k in range(-(-len(ids) // 2048))]
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
    room = []  # first fit, longest pieces first
    for n in sorted((r["length"] for r in rows), reverse=True):
        at = next((k for k, left in enumerate(room) if left >= n), None)
        if at is None:
            room.append(2048 - n)
        else:
            room[at] -= n
    assert len(ends) <= len(room)
    whole = packing.sequences(packing.pack(pieces)).collect()
    assert sorted(len(r["ids"]) // 4 for r in whole) == sorted(ends.values())
    assert sum(r["n_pieces"] for r in whole) == len(rows)
    assert packing.pack(packing.token_pieces(docs.limit(0), jobs.vocabulary())).count() == 0


def test_every_capacity_holds(spark):
    r = random.Random(2)
    lengths = [r.choice([0, 1, 5, 30, 90, 100, 260, None]) for _ in range(3_000)] + [100] * 2_000
    rows = spark.createDataFrame([(i, n, "x") for i, n in enumerate(lengths)], "i int, length int, offset string")
    packed = packing.pack(rows.repartition(7), tokens=256, documents=6, cost=20_000)
    filled = packed.groupBy("sequence_id").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("length", F.lit(0))).alias("tokens"),
        F.sum(F.coalesce("length", F.lit(0)) ** 2).alias("cost")).collect()
    assert sum(s["n"] for s in filled) == 5_000
    for s in filled:
        assert s["n"] == 1 or (s["n"] <= 6 and s["tokens"] <= 256 and s["cost"] <= 20_000)
    assert len(filled) <= 1.1 * max(5_000 / 6, sum((n or 0) ** 2 for n in lengths if n != 260) / 20_000) + lengths.count(260)


def test_piece_checksums(spark):
    ids = np.arange(5, dtype="<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
