"""Mix documents of several sources by target weights, with systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.numbering import number_rows, number_within

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
OFFSETS = 1 << 20
SHIFTS = 32
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Add each source's ``target``: the words that the mix should take from it.

    ``sources`` has one row per ``source`` with its ``source_size``. In code-point
    order, null last, sources weigh ``weights`` in turn and share ``share`` times all
    words. None gets more than ``most_copies`` times its own size; what it can't
    take goes to the others by weight, until no target is above.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.col("source_number") % len(weights) + 1).cast("int"))
    sources = (number_rows(sources, F.asc_nulls_last("source"), name="source_number")
               .withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_copies))
               .checkpoint())
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, 0
    while True:
        capped = F.col("most") <= F.lit(level) * F.col("weight")
        state = sources.agg(F.count_if(capped), F.sum(F.when(capped, F.col("most"))),
                            F.sum(F.when(~capped, F.col("weight")))).first()
        if state[2] is None or (level and state[0] == full):
            return sources.withColumn("target", F.when(capped, F.col("most")).otherwise(level * F.col("weight")))
        full, level = state[0], max(0.0, min(share, most_copies) * total - (state[1] or 0.0)) / state[2]


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
             most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How many copies of each document a mix by weights takes.

    Reads ``doc_id``, ``text`` and ``source``. Returns, per row, ``doc_id``, ``source``,
    ``size`` (words), ``source_size``, ``target`` (see ``source_targets``), ``copies``
    and ``taken`` (``copies`` times ``size``).

    The documents of a source stand in order of size. Each adds the expected copies,
    target by source size, to a running sum that starts at the source's random
    offset, and is taken once for each whole number that the sum passes. So copies
    differ by at most one within a source, spread evenly over short and long texts,
    and a rerun with the same ``seed`` takes the same ones. In a small source one long
    text more or less matters: of ``SHIFTS`` evenly spaced shifts of its offset, each
    source uses the one that comes nearest to the target.

    A null or empty text has size 0; a null source is a source of its own. Rows that
    repeat an id are documents of their own. Other columns are ignored.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size")).checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most_copies).withColumnRenamed("source", "named")
    placed = (sized.join(sources, F.col("source").eqNullSafe(F.col("named")))
              .select("doc_id", "source", "size", "source_number", "source_size", "target").checkpoint())
    shorter = Window.partitionBy("source_number").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("source_number", "size").agg(F.count("*").alias("rows"))
              .select("source_number", "size", F.coalesce(F.sum("rows").over(shorter), F.lit(0)).alias("before")))
    numbered = (number_within(placed, ["source_number", "size"], ["doc_id"], name="place")
                .join(before, ["source_number", "size"]))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_number"), F.lit(OFFSETS)) / F.lit(OFFSETS)
    earlier = F.col("before") + F.col("place")
    summed = (numbered.withColumns({"from": offset + earlier * expected, "to": offset + (earlier + 1) * expected})
              .drop("before", "place").checkpoint())

    def copies(shift: Column | float) -> Column:
        return (F.floor(F.col("to") + shift) - F.floor(F.col("from") + shift)).cast("long")

    misses = [F.struct(F.abs(F.sum(copies(k / SHIFTS) * F.col("size")) - F.max("target")).alias("miss"),
                       F.lit(k / SHIFTS).alias("shift")) for k in range(SHIFTS)]
    best = summed.groupBy("source_number").agg(F.array_min(F.array(*misses))["shift"].alias("shift"))
    return (summed.join(best, "source_number").withColumn("copies", copies(F.col("shift")))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as ``mix_plan`` takes it.

    Rows that share an id, such as copies from an earlier mix, are all taken as often
    as the id's most taken row.
    """
    copies = (mix_plan(docs, **options).groupBy(F.col("doc_id").alias("_taken_id"))
              .agg(F.max("copies").alias("_copies")).where("_copies > 0"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_taken_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The words a mix with weights 5, 2 and 1 takes from each document."""
    plan = mix_plan(spark.read.parquet(f"{tables}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
