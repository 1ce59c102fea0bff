"""Mixing sources to target weights by hash thresholds.

Every document gets a slot, a 24-bit hash of its id and text. A source's words are summed into a
histogram over the slots' upper half; the target is found in the running sum, and only the bucket
where it falls is split again by the slots' lower half. The result is one threshold per source: a
document belongs to the mix if its slot lies below it. Nothing is sorted, thresholds of growing
targets are nested (a larger mix contains the smaller one), and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.tables import read
from shopframe.operators.ids import sequential_ids
from shopframe.sources.sinks import stage

WORD = r"[^\x20\x09-\x0D]+"
#: Weights given to the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source is repeated this many times at most.
MAX_EPOCHS = 3
_HALF = 12  # bits of a slot for each of the two histograms


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def document_slot(doc_id: Column, text: Column) -> Column:
    """The document's place in 0 .. 2^24 - 1; rows equal in id and text share it."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - 2 * _HALF)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """(source, source_size) with each source's ``target``.

    The targets share the total size by weight. A target stops at ``max_epochs`` times its source's
    size, and what it leaves is shared by weight among the others until none is above. Sources take
    their weights in code point order, null last. Each round of sharing is one aggregate to a single row.
    """
    ranked = sequential_ids(sizes.withColumn("_absent", F.col("source").isNull()), ["_absent", "source"], "_rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    shared = stage(ranked.select("source", "source_size", weight.alias("weight")), "mixing_sources")
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = shared.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) > cap
        row = shared.agg(
            F.count_if(full).alias("n"), F.sum(F.when(full, cap).otherwise(0.0)).alias("used"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if row["n"] == capped or not row["weight"]:
            break
        level, capped = max(0.0, total - row["used"]) / row["weight"], row["n"]
    return shared.select("source", "source_size", F.least(F.col("weight") * F.lit(level), cap).alias("target"))


def _boundary(histogram: DataFrame, bucket: str) -> DataFrame:
    """Each source's bucket where the running sum passes ``rest``, with the sum before it."""
    running = Window.partitionBy("source").orderBy(bucket)
    upto = histogram.withColumn("_upto", F.sum("size").over(running)).withColumn("_before", F.col("_upto") - F.col("size"))
    return upto.filter((F.col("_before") <= F.col("rest")) & (F.col("rest") < F.col("_upto")))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: source_size, target, whole passes (``epochs``) and the slot threshold ``cut`` of one more pass.

    ``sized`` has source, size and slot for every document.
    """
    upper, lower = F.shiftright("slot", _HALF), F.col("slot").bitwiseAND((1 << _HALF) - 1)
    histogram = stage(sized.groupBy("source", upper.alias("upper")).agg(F.sum("size").alias("size")), "mixing_histogram")
    targets = source_targets(histogram.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = stage(
        targets.withColumn("epochs", epochs.cast("int"))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mixing_budget")
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    first = stage(
        _boundary(histogram.alias("h").join(budget.alias("b"), same("h", "b")).select("h.*", "b.rest"), "upper")
        .select("source", "upper", (F.col("rest") - F.col("_before")).alias("rest")), "mixing_boundary")
    inside = (
        sized.select("source", "size", upper.alias("upper"), lower.alias("lower")).alias("s")
        .join(first.alias("f"), same("s", "f") & (F.col("s.upper") == F.col("f.upper")))
        .groupBy("s.source", "s.upper", "lower", "rest").agg(F.sum("size").alias("size"))
    )
    # The slot at the boundary is taken whole if that comes nearer to the target.
    near = (F.col("rest") - F.col("_before")) * 2 > F.col("size")
    cuts = _boundary(inside, "lower").select(
        "source", (F.shiftleft("upper", _HALF) + F.col("lower") + near.cast("int")).alias("cut"))
    return stage(
        budget.alias("b").join(cuts.alias("c"), same("b", "c"), "left")
        .select("b.source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(0)).alias("cut")), "mixing_plan")


def copies_taken(slot: Column) -> Column:
    """How often the mix takes a document, given its source's plan."""
    return F.col("epochs") + (slot < F.col("cut")).cast("int")


def mixture(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and ``taken``, the words that the mix takes of it.

    Documents are taken whole, ``taken / size`` times. Null and empty texts have size 0 and are never
    taken. Rows that repeat an id and text are taken alike. An empty table gives an empty result.
    """
    sized = stage(documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), document_slot(F.col("doc_id"), F.col("text")).alias("slot")),
        "mixing_sizes")
    plan = mixing_plan(sized, weights, max_epochs)
    return sized.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source"))).select(
        "doc_id", "s.source", "size", "source_size", "target", (F.col("size") * copies_taken(F.col("slot"))).alias("taken"))


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus itself: the rows of ``documents``, each as often as the mix takes it; never those without words."""
    text = F.col("text")
    sized = documents.select("source", word_count(text).alias("size"), document_slot(F.col("doc_id"), text).alias("slot"))
    plan = mixing_plan(stage(sized, "mixing_sizes"), weights, max_epochs)
    rows = documents.filter(text.rlike(WORD)).select(F.struct("*").alias("row"), document_slot(F.col("doc_id"), text).alias("slot"))
    joined = rows.join(plan, F.col("row.source").eqNullSafe(plan["source"])).withColumn("n", copies_taken(F.col("slot")))
    return joined.filter("n > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))).select("row.*")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mixture(read(spark, data_dir, "documents")).select(
        "doc_id", "source_size", "target", "taken", "size", "source")
