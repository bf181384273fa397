"""Time-varying mix of sources: how much training takes from each, and when.

Sources are ranked by name and get a weight schedule each, a straight line from
a weight at the start of training to one at its end.  The integral of the
schedule is the source's weight in the mix.  Targets share ``volume`` times all
words by weight; what would take a source more than ``repeats`` times is shared
out again among the others.

A source's documents lie in a random but repeatable order, as a tape that
starts anew after its last word.  Word q of the tape is trained at the time when
the source's cumulative demand reaches q, which the inverse of the integrated
schedule gives.  Prefix sums over ranges of the tape place every document, so
one source may hold any share of the rows.

Null texts have size zero.  A null source is one more source, ranked last.  A
source without words has target zero.  Repeated rows are placed one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.frames import fresh, read, saved, small_side
from starmart.operators.surrogate import with_dense_key

#: Weight at the start and at the end of training; sources take these in turn by rank.
SCHEDULES = ((7.0, 3.0), (2.0, 2.0), (0.0, 2.0))


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                   volume: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """Columns ``source``, ``source_size``, ``opens``, ``closes`` (its schedule) and ``target``.

    ``sizes`` has ``source`` and ``size``.
    """
    sources = with_dense_key(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "rank",
                             [F.col("source").asc_nulls_last()], distinct_rows=True)
    turn = (F.pmod(F.col("rank") - 1, F.lit(len(schedules))) + 1).cast("int")
    opens, closes = (F.array(*[F.lit(float(s[k])) for s in schedules]) for k in (0, 1))
    sources = saved(sources.select("source", "source_size", F.element_at(opens, turn).alias("opens"),
                                   F.element_at(closes, turn).alias("closes")))
    weight, most = (F.col("opens") + F.col("closes")) / 2, repeats * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # the words that a weight of one gets; sources at their limit leave the sharing
        at_limit = F.lit(level) * weight >= most if full >= 0 else F.lit(False)
        now, taken, open_weight = sources.agg(
            F.count_if(at_limit), F.coalesce(F.sum(F.when(at_limit, most)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_limit, weight)), F.lit(0.0))).first()
        if now == full or not open_weight:
            break
        full, level = now, max(0.0, volume * total - taken) / open_weight
    return sources.withColumn("target", F.least(F.lit(level) * weight, most))


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             **options) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``size``, its source's sizes, and its part in the mix.

    ``taken`` counts the words that training takes, repeats included; the
    demand of a source may end inside a document.  ``positions`` has an entry for
    each pass that takes at least half of the document: how many words of all
    sources training takes before it.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), words.alias("size"))
    tape = ["source", F.xxhash64("doc_id"), "doc_id", "size"]
    rows = saved(rows.repartitionByRange(*tape).withColumn("part", F.spark_partition_id()))
    targets = source_targets(rows, **options)
    inside = Window.partitionBy("source", "part").orderBy(*tape[1:]).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"),
                         F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))
    targets = targets.withColumnRenamed("source", "t")
    placed = (rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
              .join(targets, F.col("source").eqNullSafe(F.col("t"))))
    start = F.col("before") + F.col("base")
    goal = F.round("target").cast("long")
    passes = [F.greatest(F.lit(0), F.least("size", goal - start - k * F.col("source_size")))
              for k in range(int(-(-options.get("repeats", 2) // 1)))]
    whole = float(targets.agg(F.sum("target")).first()[0] or 0)

    def position(word):
        # Demand up to time t is opens * t + (closes - opens) * t**2 / 2, as a part of the whole.
        asked = word / F.col("target") * (F.col("opens") + F.col("closes")) / 2
        root = F.sqrt(F.col("opens") * F.col("opens") + 2 * (F.col("closes") - F.col("opens")) * asked)
        return F.when(word == 0, 0.0).otherwise(2 * asked / (F.col("opens") + root) * whole)

    places = []
    for k, words in enumerate(passes):
        first = start + k * F.col("source_size")
        places.append(F.when((2 * words >= F.col("size")) & (first < goal), position(first)))
    return placed.select("doc_id", "size", "source_size", "target", sum(passes).alias("taken"),
                         F.array_compact(F.array(*places)).alias("positions"))


def mix(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` as training meets them: range-sorted by position, one row for each pass that takes a document.

    A pass takes whole documents here: one of which the demand covers less
    than half is left out.  Rows that share an id are taken together.
    """
    place, key = fresh("position", docs), fresh("mixed_id", docs)
    plan = plan_mix(docs, doc_id, **options).where(F.size("positions") > 0)
    plan = plan.groupBy(F.col("doc_id").alias(key)).agg(F.min("positions").alias(place))
    taken = docs.join(small_side(plan), F.col(doc_id).eqNullSafe(F.col(key)))
    return taken.withColumn(place, F.explode(place)).orderBy(place, key).select(*[docs[c] for c in docs.columns])


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents: per document its size, its source's size and target, and the words taken."""
    plan = plan_mix(read(spark, sf_dir, "documents"))
    return plan.withColumn("position", F.element_at(F.when(F.size("positions") > 0, F.col("positions")), 1)
                           ).orderBy(F.col("position").asc_nulls_last(), "doc_id")
