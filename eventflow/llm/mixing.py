"""Mixing sources to target weights with hash thresholds.

Every document has a fixed hash.  A source's share that isn't a whole number of
copies is met by repeating the documents whose hash lies below a threshold.  The
threshold comes from sums of words per source and range of hashes: the range in
which the sum crosses the budget is divided again, until ranges hold single
documents.  Nothing is sorted, and reruns take the same documents.

A source's longer documents get their threshold first.  What they miss of their
part of the budget is left to the shorter ones, which can meet it closely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.expressions import word_array
from eventflow.llm.tables import stored

#: Ranges into which each step divides the hashes.
RANGES = 1 << 12
#: Parts over which the documents of one source are spread when they are joined with their source's row.
PARTS = 64
MOST_COPIES = 3


def _source_targets(sizes: DataFrame, weights: list[int], most_copies: int) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources in order of their names, null last, have the given weights in turn
    and share the total size.  A target stops at ``most_copies`` times the
    source's size, and the excess goes to the others by weight.  Ordered by size
    for each unit of weight, the stopped sources come first: a source is stopped
    if what is left after those before it would give it too much.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source: small, however many documents there are.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1).cast("double"))
    ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = ratio.rowsBetween(Window.unboundedPreceding, -1), ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    sources = (sources.withColumn("limit", F.lit(most_copies) * F.col("source_size").cast("double"))
               .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
               .withColumn("unit", F.col("left") / F.sum("weight").over(rest)))
    free = F.col("unit") * F.col("weight") < F.col("limit")
    # All sources after the first free one share the same unit.
    unit = F.min(F.when(free, F.struct(F.col("limit") / F.col("weight"), "source", "unit"))).over(everything)["unit"]
    return sources.select("source", "source_size", F.when(free, unit * F.col("weight")).otherwise(F.col("limit")).alias("target"))


def _crossed(sums: DataFrame, step: str) -> DataFrame:
    """For each source the range in which the running sum of words passes its budget.

    ``sums`` has source, budget, ``step`` (number of a range) and words.  Returns
    source, ``step``, the budget left for that range, and its words.
    """
    running = Window.partitionBy("source").orderBy(step)
    return (sums.withColumn("up_to", F.sum("words").over(running))
            .where((F.col("up_to") - F.col("words") <= F.col("budget")) & (F.col("budget") < F.col("up_to")))
            .select("source", step, (F.col("budget") - F.col("up_to") + F.col("words")).alias("budget"), "words"))


def _same_source(docs: DataFrame, other: DataFrame, *more: Column, how: str = "inner") -> DataFrame:
    other = other.withColumnRenamed("source", "of")
    condition = F.col("source").eqNullSafe(F.col("of"))
    for c in more:
        condition = condition & c
    return docs.join(other, condition, how).drop("of")


def _with_source(docs: DataFrame, sources: DataFrame, *more: Column) -> DataFrame:
    """Documents with the columns of their source; one that holds most documents doesn't end in one task."""
    sources = sources.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return _same_source(docs, sources, F.pmod("place", F.lit(PARTS)) == F.col("copy"), *more).drop("copy")


def _limits(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, limit, taken): documents whose place lies below ``limit`` have ``taken`` words, about the budget."""
    coarse, fine = F.shiftright("place", 12), F.col("place").bitwiseAND(RANGES - 1)
    sums = sized.groupBy("source", coarse.alias("coarse")).agg(F.sum("size").alias("words"))
    sums = _same_source(sums, budgets.select("source", "budget"))
    total = sums.groupBy("source").agg(F.sum("words").alias("total"))
    first = _crossed(sums, "coarse").select("source", F.col("coarse").alias("crossed"), "budget")
    sums = (_with_source(sized, first, coarse == F.col("crossed")).groupBy("source", "crossed", "budget", fine.alias("fine"))
            .agg(F.sum("size").alias("words")))
    second = _same_source(_crossed(sums, "fine").withColumnRenamed("budget", "left"), first.select("source", "crossed"))
    # The last range is taken if that comes nearer to the budget than leaving it.
    nearer = (2 * F.col("left") > F.col("words")).cast("long")
    second = second.select("source", (F.col("crossed") * RANGES + F.col("fine") + nearer).alias("limit"), (nearer * F.col("words") - F.col("left")).alias("over"))
    # A budget that no range passes takes all documents, or none if it is negative.
    all_or_none = F.when(F.col("budget") > 0, RANGES * RANGES).otherwise(0)
    found = _same_source(_same_source(budgets.select("source", "budget"), total), second, how="left")
    return found.select("source", F.coalesce("limit", all_or_none).alias("limit"),
                        F.when(F.col("limit").isNotNull(), F.col("budget") + F.col("over"))
                        .when(F.col("budget") > 0, F.col("total")).otherwise(0).alias("taken"))


def _sizes(docs: DataFrame, *more: Column) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long")), 40)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.size(word_array(text)).cast("long").alias("size"), place.alias("place"), *more)


def _plan(sized: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """For each source its size, target, whole copies, and the limits of its longer and shorter documents."""
    targets = _source_targets(sized, list(weights), most_copies)
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0))
    targets = targets.withColumn("whole", F.least(whole, F.lit(most_copies)))
    rest = F.when(F.col("whole") < most_copies, F.col("target") - F.col("whole") * F.col("source_size")).otherwise(0.0)
    mean = sized.groupBy("source").agg(F.avg("size").alias("mean"))
    targets = stored(_same_source(targets.withColumn("rest", rest), mean), "targets")

    sized = _with_source(sized, targets.select("source", "mean")).withColumn("long", F.col("size") > F.col("mean")).drop("mean")
    longer, shorter = sized.where("long"), sized.where("not long")
    part = longer.groupBy("source").agg(F.sum("size").alias("words"))
    budgets = _same_source(targets, part).withColumn("budget", F.col("rest") * F.col("words") / F.col("source_size"))
    long_limits = stored(_limits(longer, budgets), "limits")
    taken = _same_source(targets, long_limits.select("source", "taken"), how="left")
    short_limits = _limits(shorter, taken.withColumn("budget", F.col("rest") - F.coalesce("taken", F.lit(0.0))))

    plan = _same_source(targets, long_limits.select("source", F.col("limit").alias("long_limit")), how="left")
    plan = _same_source(plan, short_limits.select("source", F.col("limit").alias("short_limit")), how="left")
    return plan.select("source", "source_size", "target", "whole", "mean", "long_limit", "short_limit")


def _with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    limit = F.coalesce(F.when(F.col("size") > F.col("mean"), F.col("long_limit")).otherwise(F.col("short_limit")), F.lit(0))
    return _with_source(sized, plan).withColumn("copies", F.col("whole") + (F.col("place") < limit).cast("long"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = MOST_COPIES) -> DataFrame:
    """How often each document is taken so that the sources' words come near their targets.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Returns for each row doc_id, source, size (its words), source_size,
    target (of its source, in words) and copies (0 to ``most_copies``).  A source's
    total misses its target by about half a short document at most.  Null texts have
    size 0, and rows without a source are a source of their own.  Rows that repeat
    an id, or have none, are taken alike.
    """
    sized = stored(_sizes(docs), "sizes")
    return _with_copies(sized, _plan(sized, weights, most_copies)).select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_rows(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = MOST_COPIES) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed_documents`` takes it, whether or not its id is missing or repeated."""
    plan = _plan(stored(_sizes(docs), "sizes"), weights, most_copies)
    rows = _with_copies(_sizes(docs, F.struct("*").alias("row")), plan).where("copies > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
