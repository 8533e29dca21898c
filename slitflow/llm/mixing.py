"""Mix text sources to target weights, by weighted sampling without replacement.

Every source gets a share of a word budget according to its weight. A source
whose target exceeds its own size is read in complete epochs first; what is
left of the target is filled with a sample of its documents. The sample follows
Efraimidis and Spirakis: each document draws an exponential key divided by its
quality weight, and the documents with the smallest keys are taken until their
words reach the target.

The smallest keys are found without sorting a source. Its documents are counted
into cells by key, and only the cell in which the target is reached is looked at
document by document. Cells follow the distribution that the source's own quality
weights give its keys, so they are even for good and poor sources alike. Both the
number of cells and the size of a cell grow with the square root of the source,
so one source may hold most of the corpus.

Defined results: a null source is a source of its own and comes last; null and
empty texts have size 0; equal rows have equal keys and are taken or left
together; an empty table gives an empty mix. Keys depend on the row alone, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slitflow.session import materialize

# Steps of the quality weight in the expected distribution of keys.
LEVELS = 20
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Quality weight from 0.05 to 1: the share of letters and blanks in the text, squared."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    share = 1 - other / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share * share, F.lit(0.0)), F.lit(0.05))


def _with_key(docs: DataFrame, text: str, source: str, doc_id: str, seed: int) -> DataFrame:
    """Add the sampling columns _source, _size, _key and _level (the quality weight, rounded)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text, source), 11)
    uniform = (bits + 1) / F.lit(2.0 ** 53)
    weighted = docs.withColumns({"_source": F.col(source), "_size": word_count(F.col(text)),
                                 "_weight": prose_weight(F.col(text))})
    return weighted.withColumns({"_key": -F.log(uniform) / F.col("_weight"),
                                 "_level": F.round(F.col("_weight") * LEVELS) / LEVELS}).drop("_weight")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   max_epochs: float) -> DataFrame:
    """Word target of each source, from ``sizes`` with the columns _source and source_size.

    The sources in code point order, null last, take ``weights`` in turn and
    share ``share`` times all words. A target stops at ``max_epochs`` times the
    source's size, and the excess goes to the others by weight. Sources reach
    that limit in the order of size over weight, so one ordered pass finds them.
    """
    cycle = F.array(*map(F.lit, map(float, weights)))
    rank = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    ranked = (sizes.withColumn("_weight", F.element_at(cycle, (rank % len(weights) + 1).cast("int")))
              .withColumn("_most", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("_ratio", F.col("_most") / F.col("_weight")))
    order = Window.orderBy("_ratio", F.col("_source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    return (ranked.withColumn("_rate", left / F.sum("_weight").over(after))
            .withColumn("_rate", F.max(F.when(F.col("_rate") < F.col("_ratio"), F.col("_rate"))).over(everything))
            .withColumn("target", F.least(F.col("_rate") * F.col("_weight"), "_most"))
            .select(*sizes.columns, "target"))


def _cell_of_key() -> Column:
    """The cell of a document in its source; it never falls as the key grows.

    It follows from how many of the source's documents are expected to have a smaller key.
    """
    smaller = F.aggregate("_levels", F.lit(0.0), lambda total, level: total + level["n"] * (
        1 - F.exp(-F.col("_key") * level["_level"])))
    return F.floor(smaller / F.ceil(F.sqrt("_docs")))


def _cutoffs(keyed: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Per source: its size, target, complete epochs, and the largest key the sample takes."""
    sizes = (keyed.groupBy("_source", "_level").agg(F.sum("_size").alias("size"), F.count("*").alias("n"))
             .groupBy("_source").agg(F.sum("size").alias("source_size"), F.sum("n").alias("_docs"),
                                     F.sort_array(F.collect_list(F.struct("_level", "n"))).alias("_levels")))
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    targets = materialize(
        source_targets(sizes, weights, share, max_epochs).withColumn("_epochs", epochs)
        .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
        .withColumnRenamed("_source", "_mixed"), "mix-targets")

    cells = (_of_source(keyed.select("_source", "_size", "_key"), targets)
             .withColumn("_cell", _cell_of_key()).drop("_levels"))
    until = F.sum("_words").over(Window.partitionBy("_source").orderBy("_cell"))
    edges = materialize(  # the cell in which the running number of words passes the rest
        cells.groupBy("_source", "_cell", "_rest").agg(F.sum("_size").alias("_words"))
        .withColumn("_until", until).where("_until > _rest").groupBy("_source")
        .agg(F.min_by(F.struct("_cell", (F.col("_until") - F.col("_words")).alias("_before")), "_cell").alias("_edge"))
        .withColumnRenamed("_source", "_mixed"), "mix-edges")

    # A document is taken if that brings the words nearer to the rest than leaving it.
    running = F.sum("_words").over(Window.partitionBy("_source").orderBy("_key"))
    taken = F.col("_edge._before") + running - F.col("_words") / 2 <= F.col("_rest")
    limits = (_of_source(cells.drop("_mixed"), edges).where("_cell = _edge._cell")
              .groupBy("_source", "_key", "_rest", "_edge").agg(F.sum("_size").alias("_words"))
              .withColumn("_taken", taken).groupBy("_source")
              .agg(F.coalesce(F.max(F.when(F.col("_taken"), F.col("_key"))),
                              F.min("_key") * (1 - 2.0 ** -52)).alias("_limit")))  # just below the cell
    return materialize(
        targets.join(limits, F.col("_mixed").eqNullSafe(F.col("_source")), "left")
        .select("_mixed", "source_size", "target", "_epochs", "_limit"), "mix-limits")


def _of_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    return rows.join(per_source, F.col("_source").eqNullSafe(F.col("_mixed")))


def _with_copies(keyed: DataFrame, limits: DataFrame) -> DataFrame:
    sampled = F.coalesce(F.col("_key") <= F.col("_limit"), F.lit(False)).cast("long")
    return (_of_source(keyed.drop("source_size", "target", "copies", "size", "taken"), limits)
            .withColumn("copies", F.col("_epochs") + sampled)
            .withColumns({"size": F.col("_size"), "taken": F.col("_size") * F.col("copies")})
            .drop("_source", "_size", "_key", "_mixed", "_epochs", "_limit", "_level"))


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
             max_epochs: float = 2.0, text: str = "text", source: str = "source",
             doc_id: str = "doc_id", seed: int = 11) -> DataFrame:
    """How often the mix takes each document.

    Returns all columns but the text, with size (words), source_size, target (of
    the source, in words), copies, and taken (words, repeats counted).
    """
    keyed = materialize(_with_key(docs, text, source, doc_id, seed).drop(text), "mix-keys")
    return _with_copies(keyed, _cutoffs(keyed, weights, share, max_epochs))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
        max_epochs: float = 2.0, text: str = "text", source: str = "source",
        doc_id: str = "doc_id", seed: int = 11) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``.

    Texts are not shuffled; each row is compared with its source's limit.
    """
    keyed = _with_key(docs, text, source, doc_id, seed)
    limits = _cutoffs(materialize(keyed.select("_source", "_size", "_key", "_level"), "mix-keys"),
                      weights, share, max_epochs)
    copies = _with_copies(keyed.select(F.struct(*docs.columns).alias("_row"), "_source", "_size", "_key"), limits)
    return copies.select(F.explode(F.array_repeat("_row", F.col("copies").cast("int"))).alias("_row")).select("_row.*")
