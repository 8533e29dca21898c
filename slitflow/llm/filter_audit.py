"""How text filters interact: what each removes after the others, in every order.

For each part of the corpus and each filter, the ids of the failing documents are
kept as sorted posting lists, cut into ranges of ids so that none grows with the
corpus. Within a range, the lists of every combination of filters are united: each
id of the shorter list finds its place in the longer one by binary search, which
leaps over the stretches between. The sizes of these unions, summed over the
ranges, answer every question about every order; the texts are read once.

Defined results: null and empty texts have no words and fail only a minimum
length; a null part is the empty string; documents of equal text fail as copies
unless they have the smallest id, and rows with equal ids are separate documents;
a null id counts as larger than all others; unlabelled documents carry no mark;
an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slitflow.llm.batches import map_texts
from slitflow.session import materialize

RANGE_BITS = 14
CAPITALS = string.ascii_uppercase.encode()
SIGNS = b"#$%&*|"
# A text held by more than this share of all documents is looked up in a broadcast table.
HOT_SHARE = 1_000


def text_failures(docs: DataFrame, text: str = "text", min_words: int = 100, min_distinct: int = 80,
                  max_capitals: int = 10) -> DataFrame:
    """Judge whole texts by themselves; returns the other columns with A to D and the text's digest.

    A: fewer than ``min_words`` words. B: under ``min_distinct`` percent of the words are different. C: more than
    ``max_capitals`` percent of the characters are capitals from A to Z. D: holds one of the signs #$%&*|.
    """
    def judge(texts: list[str]) -> list[pa.Array]:
        rows = []
        for value in texts:
            data = value.encode("utf-8", "surrogatepass")
            words = data.split()  # at blanks and the control characters 9 to 13
            capitals = len(data) - len(data.translate(None, CAPITALS))
            rows.append((len(words) < min_words, 100 * len(set(words)) < min_distinct * len(words),
                         100 * capitals > max_capitals * len(value), len(data.translate(None, SIGNS)) < len(data),
                         hashlib.sha256(data).digest()))
        return [pa.array(column) for column in zip(*rows, strict=True)]

    return map_texts(docs, text, judge, dict.fromkeys("ABCD", "boolean") | {"digest": "binary"}, keep_text=False)


def with_copies(rows: DataFrame, doc_id: str = "doc_id", digest: str = "digest", failed: str = "E") -> DataFrame:
    """Mark every row whose digest also occurs with a smaller id, table-wide.

    Texts that hold a notable share of all rows, at most ``HOT_SHARE`` of them,
    are broadcast; no task gets all copies of one text.
    """
    total = rows.count()
    groups = materialize(rows.groupBy(F.col(digest).alias("_digest"))
                         .agg(F.min(doc_id).alias("_first"), F.count("*").alias("_n")).where("_n > 1"), "copies")
    often = F.col("_n") * HOT_SHARE > total
    hot, rest = F.broadcast(groups.where(often)), groups.where(~often)
    same = F.col(digest) == F.col("_digest")
    marked = rows.join(hot, same).unionByName(rows.join(hot, same, "left_anti").join(rest, same, "left"))
    later = F.col("_first").isNotNull() & (F.col(doc_id).isNull() | (F.col(doc_id) > F.col("_first")))
    return marked.withColumn(failed, later).drop("_digest", "_first", "_n")


def posting_lists(rows: DataFrame, columns: list[str], part: str = "part", row: str = "row") -> DataFrame:
    """Sorted ids of the rows where each of ``columns`` is true, by part and range of ids."""
    ids = [F.sort_array(F.collect_list(F.when(F.col(c), F.col(row)))).alias(c) for c in columns]
    return (rows.groupBy(F.col(part).alias("part"), F.shiftright(row, RANGE_BITS).alias("id_range"))
            .agg(F.count("*").alias("documents"), *ids))


def united(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Union of two sorted lists of ids."""
    short, long = sorted((one, other), key=len)
    new, place = _missing(short, long)
    return np.insert(long, place[new], short[new])


def _missing(ids: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ids are not ``among`` the others, and where each belongs there."""
    place = np.searchsorted(among, ids)
    return np.append(among, -1)[place] != ids, place


def union_sizes(lists: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """Size of the union of each combination of filters, in all and for each mark, by part.

    A combination is a number whose bit k stands for filter k.
    """
    names = ["documents", "size", *marks]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((1 << len(filters), len(names)), np.int64))
        for batch in batches:
            for row in range(batch.num_rows):
                ids = {c: batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in [*filters, *marks]}
                unions = [np.zeros(0, np.int64)]
                for combination in range(1, 1 << len(filters)):
                    last = combination.bit_length() - 1
                    unions.append(united(unions[combination ^ (1 << last)], ids[filters[last]]))
                sizes = [[len(u), *(np.count_nonzero(~_missing(*sorted((u, ids[m]), key=len))[0]) for m in marks)]
                         for u in unions]
                total = sums[batch.column("part")[row].as_py()]
                total[:, 0] += batch.column("documents")[row].as_py()
                total[:, 1:] += sizes
        for part, sizes in sums.items():
            yield pa.RecordBatch.from_pydict({"part": [part] * len(sizes), "combination": np.arange(len(sizes), dtype=np.int32),
                                              **dict(zip(names, sizes.T.copy(), strict=True))})

    schema = "part string, combination int, " + ", ".join(f"`{n}` long" for n in names)
    return (lists.select("part", "documents", *filters, *marks).mapInArrow(measure, schema)
            .groupBy("part", "combination").agg(*(F.sum(n).alias(n) for n in names)))


def order_steps(spark, filters: str) -> DataFrame:
    """Every order of the filters, step by step, with the combinations before and after the step."""
    rows = []
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << filters.index(name)
            rows.append((len(rows), "".join(order), step, name, before, before | bit, bit))
            before |= bit
    return spark.createDataFrame(rows, "_nth int, filter_order string, step int, filter string, _before int, _after int, _bit int")


def audit(rows: DataFrame, filters: str, marks: dict[str, str], part: str = "part", row: str = "row") -> DataFrame:
    """What each filter removes at each step of every order, by part.

    ``rows`` has a boolean column for each letter of ``filters`` (true: fails) and
    for each mark, and a unique id ``row``; ``marks`` names the output that counts a
    mark among the removed. The number of orders grows with the factorial of the filters.
    """
    sizes = union_sizes(posting_lists(rows, [*filters, *marks], part, row), filters, list(marks))
    entry = F.struct("combination", F.struct("size", *marks).alias("of"))
    parts = sizes.groupBy("part").agg(F.max("documents").alias("documents"),
                                      F.map_from_entries(F.collect_list(entry)).alias("unions"))
    orders = order_steps(rows.sparkSession, filters)
    steps = F.explode(F.sequence(F.lit(0), F.lit(orders.count() - 1)))
    united_by = lambda combination, what="size": F.col("unions")[combination][what]
    grown = lambda what: united_by(F.col("_after"), what) - united_by(F.col("_before"), what)
    every = (1 << len(filters)) - 1
    found = (parts.withColumn("_nth", steps).join(F.broadcast(orders), "_nth").withColumns({
        "kept": F.col("documents") - united_by(F.col("_after")), "removed": grown("size"),
        "redundant": united_by(F.col("_bit")) - grown("size"),
        "unique_fails": united_by(F.lit(every)) - united_by(F.lit(every) - F.col("_bit")),
        **{name: grown(mark) for mark, name in marks.items()}}))
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marks.values(), "shapley")


def with_marks(rows: DataFrame, labels: DataFrame, marks: dict[str, Column], doc_id: str = "doc_id") -> DataFrame:
    """Add a boolean column for each mark, true if a label of the document says so."""
    found = labels.groupBy(F.col(doc_id).alias("_labelled")).agg(*(F.max(on).alias(name) for name, on in marks.items()))
    joined = rows.join(found, F.col(doc_id) == F.col("_labelled"), "left").drop("_labelled")
    return joined.withColumns({name: F.coalesce(name, F.lit(False)) for name in marks})


def audit_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    part: str = "lang") -> DataFrame:
    """Audit five text filters (too short, repetitive, shouting, odd signs, copies) over whole documents."""
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(part, F.lit("")).alias("part"))
    judged = materialize(text_failures(slim).withColumn("row", F.monotonically_increasing_id()), "filter-failures")
    marked = with_marks(with_copies(judged), labels.select(F.col(doc_id).alias("doc_id"), "quality", "toxic"),
                        {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})
    return audit(marked, "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})
