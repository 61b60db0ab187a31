"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's target
divided by its source's size.  The documents of a source are laid end to end in order of
size, each as long as its expected copies; with one random offset per source, a document
is taken once for every whole number that its stretch crosses.  So each document gets its
expectation rounded down or up, and because neighbours have nearly the same size, the
words taken stay within about one document of the target.

The running sum needs no task to hold a whole source: rows are range-partitioned, each
(source, partition) block sums on its own, and the few block totals are summed on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialize, scratch_path

WORD = r"[^\x20\x09-\x0D]+"
UNIT = "decimal(14,12)"


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target``: a split of ``share`` times all sizes by weight, no source above its limit.

    ``sources`` has one row per source with ``source_size`` and ``weight``.  A source stops
    at ``max_repeats`` times its size and its excess is shared again by weight.  That is a
    common level: targets are ``min(limit, level * weight)``.  In order of limit per weight,
    the level is the largest among the rows that would not reach their limit at it.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / weight_left
    leveled = sources.select("*", limit.alias("_limit"), level.alias("_level"))
    open_level = F.max(F.when(F.col("_limit") >= F.col("_level") * F.col("weight"), F.col("_level"))).over(everything)
    return leveled.select(
        *sources.columns, F.least("_limit", F.coalesce(open_level * F.col("weight"), F.col("_limit"))).alias("target")
    )


def mix_sources(
    sized: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: int = 2, seed: int = 7
) -> DataFrame:
    """How often to take each document so that sources reach their target sizes.

    ``sized`` has ``doc_id``, ``source`` and ``size``; ``weights`` has one row per source with
    a positive ``weight``.  Returns doc_id, source, size, source_size, target, ``copies`` and
    ``taken`` (copies times size), one row per input row.  NULL is a source like any other;
    documents without words may be taken but add nothing; repeated rows are drawn one by
    one; the same seed and rows give the same mix.  An empty table gives an empty result.
    """
    spark = sized.sparkSession
    order = ["source", "size", "doc_id"]
    parts = sized.select("doc_id", "source", "size").repartitionByRange(*order).sortWithinPartitions(*order)
    # The partition bounds are sampled anew in every run of the plan, so the blocks are stored.
    blocks = materialize(parts.withColumn("block", F.spark_partition_id()), scratch_path(spark, "mix"))

    totals = blocks.groupBy("source", "block").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    sources = totals.groupBy("source").agg(F.sum("words").alias("source_size"))
    given = weights.select(F.col("source").alias("_source"), "weight")
    sources = sources.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    planned = source_targets(sources, share, max_repeats).withColumn(
        "expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).cast(UNIT)
    )
    planned = planned.withColumnRenamed("source", "_source")

    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        totals.withColumn("rows_before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .join(planned, F.col("source").eqNullSafe(F.col("_source")))
        .select(F.col("_source"), F.col("block").alias("_block"), "rows_before", "source_size", "target", "expected")
    )
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**9)) / F.lit(1e9)).cast(UNIT)
    within = Window.partitionBy("source", "block").orderBy("size", "doc_id")
    position = (F.col("rows_before") + F.row_number().over(within)).cast("decimal(20,0)")
    end = position * F.col("expected") + offset
    return (
        blocks.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
        .withColumn("copies", (F.floor(end) - F.floor(end - F.col("expected"))).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    )


def cycled_weights(sized: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources the weights of ``cycle`` in turn, in code-point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return sized.select("source").distinct().select("source", weight.cast("double").alias("weight"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """Every document with the number of times the mix takes it (see :func:`mix_sources`)."""
    sized = materialize(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size")),
        scratch_path(documents.sparkSession, "sizes"),
    )
    return mix_sources(sized, cycled_weights(sized))


def mixed_corpus(documents: DataFrame) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, with the columns of ``documents``.

    Rows that share a doc_id are copies of one document and share its draw.
    """
    draws = mix_documents(documents).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    # Packed, so that columns of the documents can have any name.
    drawn = documents.select(F.struct("*").alias("row")).join(draws, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return drawn.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: 1.5 times the corpus in words, sources weighted 5, 2, 1 in turn, none above twice its size."""
    return mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )
