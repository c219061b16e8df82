"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Each source has a target number of words, which its documents share by length:
longer ones are somewhat likelier, as they hold more connected text. A document
is first taken as often as its share holds it whole. For the rest, the documents
of a source are ranked by random odds divided by the odds of their inclusion, and
the lowest ranks are taken while the words last: a sample of fixed size with
unequal chances. Further documents down the ranking then fill what is left. The draw depends only on the seed and ``doc_id``, so reruns agree.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import WORD, free_name, stored, whole_text

MAX_COPIES = 3
WEIGHT_CYCLE = 3
# Chances grow with this power of a document's length, in steps of doubled length:
# 16 times the words make a document twice as likely.
LENGTH_POWER = 0.25
ROUNDING = 1e-9
# Ranks are first counted in so many bins; only the bin in which a source's
# words run out is sorted.
RANK_BINS = 4096


def _shared_out(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """Share out ``total`` by ``weight`` as ``target``, with no row above its ``limit``.

    ``by`` are the columns that share a total, ``name`` tells their rows apart.
    What is above a limit goes to the others by weight, again and again until
    none is above. That end state is found in one step: in order of
    ``limit / weight``, a row is at its limit if what the rows before it leave
    would lift it there.
    """
    order = Window.partitionBy(*by).orderBy(F.col("limit") / F.col("weight"), F.col(name).asc_nulls_last())
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.col("total")
            - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    shared = rows.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    full = F.col("limit") <= F.col("level") * F.col("weight")
    level = F.first(F.when(~full, F.col("level")), ignorenulls=True).over(every)
    return shared.withColumn("target", F.when(full, F.col("limit").cast("double")).otherwise(level * F.col("weight"))
                             ).drop("total", "weight", "limit", "level")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source, from ``source, source_size``.

    Sources in code-point order (null last) weigh 1, 2, 3, 1, 2, 3 and so on
    and share the words of all sources. A target stops at three times its
    source's size.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = (sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % WEIGHT_CYCLE + 1)
                .withColumn("limit", F.col("source_size") * MAX_COPIES)
                .withColumn("total", F.sum("source_size").over(Window.partitionBy())))
    return _shared_out(weighted, [], "source")


def _length(size: Column) -> Column:
    """How often the length of a document doubles, from one word."""
    return F.floor(F.log2(F.greatest(size, F.lit(1)) + 0.5)).cast("int")


def _same(*names: str) -> Column:
    """Whether the key columns equal those with ``of_`` before their names, null with null."""
    return reduce(and_, (F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in names))


def _keyed(rows: DataFrame, *names: str) -> DataFrame:
    return rows.withColumnsRenamed({name: f"of_{name}" for name in names})


def _rank(doc_id: Column, chance: Column, seed: int) -> Column:
    """Random odds of a document over the odds of its inclusion."""
    draw = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return draw / (1 - draw) * (1 - chance) / chance


def _bin(rank: Column) -> Column:
    return F.floor(rank / (1 + rank) * RANK_BINS)


def _shares(sized: DataFrame) -> DataFrame:
    """``source, length, source_size, target, copies, chance, rest``: the share of each length in its source's target.

    ``copies`` are certain, one more has the ``chance``, and ``rest`` counts the
    words that a source draws in this way.
    """
    lengths = sized.groupBy("source", "length").agg(F.sum("size").alias("words"))
    targets = source_targets(lengths.groupBy("source").agg(F.sum("words").alias("source_size")))
    weighted = (lengths.join(_keyed(targets, "source"), _same("source")).drop("of_source")
                .withColumnRenamed("target", "total").withColumn("source_target", F.col("total"))
                .withColumn("weight", F.greatest("words", F.lit(1)) * F.pow(F.lit(2.0), F.col("length") * LENGTH_POWER))
                .withColumn("limit", F.col("words") * MAX_COPIES))
    times = F.when(F.col("words") > 0, F.col("target") / F.col("words")).otherwise(0.0)
    chance = F.col("times") - F.col("copies")
    return (_shared_out(weighted, ["source"], "length").withColumn("times", times)
            .withColumn("copies", F.floor(F.col("times") + ROUNDING).cast("int"))
            .withColumn("chance", F.when(chance > ROUNDING, chance))
            .withColumn("rest", F.sum(F.col("chance") * F.col("words")).over(Window.partitionBy("source")))
            .select("source", "length", "source_size", F.col("source_target").alias("target"), "copies", "chance", "rest"))


def _cut(ranked: DataFrame) -> DataFrame:
    """``source, last_rank, gap``: how far down the ranking a source's words last, and how many are left.

    ``ranked`` has ``source, size, rank, rest``. Only the bin of ranks in which
    the words run out is sorted.
    """
    binned = ranked.withColumn("bin", _bin(F.col("rank")))
    up_to = Window.partitionBy("source").orderBy("bin")
    last_bin = (binned.groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
                .withColumn("before", F.sum("words").over(up_to) - F.col("words"))
                .where("before < rest")
                .groupBy("source").agg(F.max_by(F.struct("bin", "before"), "bin").alias("last")))
    # Rows of one rank repeat an id; they are summed and taken together.
    running = Window.partitionBy("source").orderBy("rank")
    fits = F.col("so_far") <= F.col("rest") * (1 + ROUNDING)
    edge = F.col("last.bin") / RANK_BINS
    return stored(
        binned.join(_keyed(last_bin, "source"), _same("source") & (F.col("bin") == F.col("last.bin")))
        .withColumn("so_far", F.col("last.before") + F.sum("size").over(running))
        .groupBy("source", "last").agg(F.max(F.when(fits, F.col("rank"))).alias("within"),
                                       F.max(F.when(fits, F.col("so_far"))).alias("words"), F.first("rest").alias("rest"))
        .select("source", (F.col("rest") - F.coalesce("words", "last.before")).alias("gap"),
                F.coalesce("within", F.when(edge < 1, edge / (1 - edge) * (1 - 1e-12))).alias("last_rank")), "source-cuts")


def draw_limits(sized: DataFrame, seed: int) -> DataFrame:
    """What each source takes, from ``doc_id, source, size, length`` of all documents.

    Returns, by source and length, ``source_size, target, copies, chance,
    last_rank, gap, next_rank, fill_rank``. Every document has its whole copies.
    One more go to those ranked up to ``last_rank``, then to those ranked up to
    ``next_rank`` that fit into the ``gap`` left by the first, and to the one
    ranked ``fill_rank``, which brings the source nearest to its target (null: none).
    """
    plan = stored(_shares(sized), "source-shares")
    drawn = _keyed(plan.where("chance IS NOT NULL").select("source", "length", "chance", "rest"), "source", "length")
    ranked = (sized.where("size > 0").join(drawn, _same("source", "length"))
              .select("source", "size", "rest", _rank(F.col("doc_id"), F.col("chance"), seed).alias("rank")))
    first = _cut(ranked)
    below = ranked.drop("rest").join(_keyed(first, "source"), _same("source")).where("rank > last_rank").drop("of_source")
    second = _cut(below.where("size <= gap").withColumn("rest", F.col("gap"))).select(
        F.col("source").alias("of_source"), F.col("gap").alias("left"), F.col("last_rank").alias("next_rank"))
    cuts = first.join(second, _same("source"), "left").drop("of_source").withColumn("left", F.coalesce("left", "gap"))
    miss = F.abs(F.col("left") - F.col("size"))
    undrawn = (ranked.drop("rest").join(_keyed(cuts, "source"), _same("source"))
               .where((F.col("rank") > F.col("last_rank")) & (miss < F.col("left")))
               .where("next_rank IS NULL OR rank > next_rank OR size > gap"))
    fill = (undrawn.groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "rank")).alias("best"))
            .select(F.col("source").alias("of_source"), F.col("best.rank").alias("fill_rank")))
    limits = cuts.drop("left").join(fill, _same("source"), "left").drop("of_source")
    return stored(plan.drop("rest").join(_keyed(limits, "source"), _same("source"), "left").drop("of_source"), "source-draws")


def _copies(size: Column, limits: str, seed: int) -> Column:
    chance, last, gap, following, fill = (
        F.col(f"{limits}.{name}") for name in ("chance", "last_rank", "gap", "next_rank", "fill_rank"))
    rank, never = _rank(F.col("doc_id"), chance, seed), F.lit(-1.0)
    extra = ((rank <= last) | ((size <= gap) & (rank <= F.coalesce(following, never))) | (rank == F.coalesce(fill, never)))
    return F.col(f"{limits}.copies") + F.coalesce(extra, F.lit(False)).cast("int")


def _size() -> Column:
    return F.regexp_count(whole_text(), F.lit(WORD)).cast("long")


def _sized(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", _size().alias("size")).withColumn("length", _length(F.col("size"))),
                  "document-sizes")


def _with_limits(rows: DataFrame, limits: DataFrame, name: str, length: str) -> DataFrame:
    # The limits are a stored table of a few rows per source, so the planner
    # broadcasts them while their size allows and joins by shuffle beyond.
    packed = limits.select(F.struct(*limits.columns).alias(name))
    return rows.join(packed, F.col("source").eqNullSafe(F.col(f"{name}.source")) & (F.col(length) == F.col(f"{name}.length")))


def mix_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Words that the mix takes of each document.

    Returns ``doc_id, size, source_size, target, taken``. Documents without
    words take none; rows that repeat an id within a source are drawn
    together; no documents give no rows.
    """
    sized = _sized(docs)
    return _with_limits(sized, draw_limits(sized, seed), "limits", "length").select(
        "doc_id", "size", "limits.source_size", "limits.target",
        (F.col("size") * _copies(F.col("size"), "limits", seed)).cast("long").alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as it is drawn.

    Columns stay as they are. Documents without words are drawn as those of one word.
    """
    limits, size, length = (free_name(docs, name) for name in ("limits", "words", "length"))
    measured = docs.withColumn(size, _size()).withColumn(length, _length(F.col(size)))
    drawn = _with_limits(measured, draw_limits(_sized(docs), seed), limits, length)
    return drawn.withColumn(limits, F.explode(F.array_repeat(F.lit(1), _copies(F.col(size), limits, seed)))
                            ).drop(limits, size, length)
