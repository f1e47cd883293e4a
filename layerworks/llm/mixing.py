"""Mix sources to target weights: temperature, budgets and repeated shuffles.

Each source's share of all words is raised to an exponent between 0 (equal weights) and 1 (as the
data is) and normalised.  The largest exponent that still reaches the wanted entropy is taken, and raised where
it would repeat a small source more than ``max_repeats`` times.  A source's weight times the total
budget is its word budget.

The budget is filled by whole passes over the source, each in an order of its own, and a last
partial pass.  A pass is a permutation of blocks (documents by hash) and of the documents within
each, so no source, however large, is ordered or summed in one task.

All work is done by built-in functions.  NULL and empty sources form one source.  Texts without
words, NULL ones included, use no budget; a source that has no words at all comes once, whole.
Repeated rows share their place in every pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerworks.llm.lineage import checkpointed

#: Exponents tried at once; each round narrows the range as eight halvings would.
_GRID = 256
_ROUNDS = 4
BROADCAST_SOURCES = 50_000


@dataclass(frozen=True)
class Mix:
    """Wanted share of the highest possible entropy, most passes over a source, budget in corpora."""

    entropy: float = 0.95
    max_repeats: float = 4.0
    budget: float = 1.0
    blocks: int = 1024
    seed: int = 17


def word_count(text: Column) -> Column:
    """Words between white space; NULL counts none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _bisect(sizes: DataFrame, wanted: Column, rising: bool) -> float:
    """The end of the exponents in [0, 1] at which ``wanted`` stops (or starts, if ``rising``) to hold.

    ``sizes`` has one row per source.  Every round tests a grid of exponents in one aggregation.
    """
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        step = (high - low) / _GRID
        tested = (
            sizes.select("share", F.explode(F.sequence(F.lit(0), F.lit(_GRID))).alias("k"))
            .withColumn("power", F.pow("share", F.lit(low) + F.col("k") * step))
            .groupBy("k")
            .agg(
                F.sum("power").alias("total"),
                F.sum(F.col("power") * F.log("power")).alias("logs"),
                F.max(F.col("power") / F.col("share")).alias("boost"),
                F.count(F.lit(1)).alias("sources"),
            )
            .where(wanted)
        )
        edge = tested.agg((F.min if rising else F.max)("k")).first()[0]
        if edge is None:
            return 1.0 if rising else 0.0
        if rising:
            low, high = low + max(edge - 1, 0) * step, low + edge * step
        else:
            low, high = low + edge * step, min(low + (edge + 1) * step, 1.0)
    return high if rising else low


def source_budgets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Per source: weight, whole passes and the words of the last, partial pass.

    ``sizes`` has source and words.  Entropy is wanted first; the limit on repeats prevails.
    """
    total = sizes.agg(F.sum("words")).first()[0] or 0
    shares = sizes.where("words > 0").withColumn("share", F.col("words") / F.lit(float(max(total, 1))))
    entropy = F.log("total") - F.col("logs") / F.col("total")
    exponent = _bisect(shares, entropy >= mix.entropy * F.log(F.col("sources").cast("double")) - 1e-12, rising=False)
    # A source is read budget * weight / share times.
    repeats = mix.budget * F.col("boost") / F.col("total")
    exponent = max(exponent, _bisect(shares, repeats <= max(mix.max_repeats, mix.budget) + 1e-9, rising=True))
    power = F.pow("share", F.lit(exponent))
    norm = shares.agg(F.sum(power)).first()[0] or 1.0
    budget = F.round(power / norm * mix.budget * total).cast("bigint")
    return shares.select(
        F.col("source"),
        (power / norm).alias("weight"),
        F.floor(budget / F.col("words")).cast("int").alias("passes"),
        F.pmod(budget, F.col("words")).alias("rest"),
    )


def _place(row: Column, epoch: Column, mix: Mix) -> tuple[Column, Column]:
    """Block and position of a row in a pass."""
    return F.pmod(F.xxhash64(row, epoch, F.lit(mix.seed)), F.lit(mix.blocks)), F.xxhash64(epoch, row, F.lit(mix.seed))


def _last_places(words: DataFrame, budgets: DataFrame, mix: Mix) -> DataFrame:
    """Per source, the block and position at which its last pass ends."""
    block, position = _place(F.col("row"), F.col("passes"), mix)
    placed = words.join(budgets, "source").select("source", "words", "rest", block.alias("block"), position.alias("position"))
    in_order = Window.partitionBy("source").orderBy("block")
    blocks = (
        placed.groupBy("source", "block")
        .agg(F.sum("words").alias("words"), F.first("rest").alias("rest"))
        .withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
        .select("source", "block", (F.col("rest") - F.col("before")).alias("left"))
    )
    within = Window.partitionBy("source", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.join(blocks, ["source", "block"])
        .withColumn("before", F.coalesce(F.sum("words").over(within), F.lit(0)))
        .where(F.col("before") < F.col("left"))
        .groupBy("source")
        .agg(F.max("block").alias("last_block"), F.max("position").alias("last_position"))
    )


def mix_sources(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mixed corpus: one row per use of a document, with all its columns.

    Adds ``epoch`` (pass over its source, from 0), ``block`` and ``position`` (places in the pass;
    read a pass by block, then position).  The last pass takes documents until the source's budget
    is reached, the one that crosses it included.
    """
    source, row = F.coalesce(docs["source"], F.lit("")), F.xxhash64(docs["doc_id"], docs["text"])
    words = checkpointed(docs.select(source.alias("source"), row.alias("row"), word_count(docs["text"]).alias("words")))
    budgets = checkpointed(source_budgets(words.groupBy("source").agg(F.sum("words").alias("words")), mix))
    # One short row per source: sent to every task while they are few, joined by source beyond that.
    send = F.broadcast if budgets.count() <= BROADCAST_SOURCES else (lambda few: few)
    plan = budgets.join(_last_places(words, send(budgets), mix), "source", "left").select(
        F.struct("source", "passes", "last_block", "last_position").alias("_plan")
    )
    epochs = F.sequence(F.lit(0), F.coalesce("_plan.passes", F.lit(1)))
    block, position = _place(F.xxhash64("doc_id", "text"), F.col("epoch"), mix)
    ends = F.struct(F.col("_plan.last_block"), F.col("_plan.last_position"))
    return (
        docs.join(send(plan), source == F.col("_plan.source"), "left")
        .drop("epoch", "block", "position")
        .withColumn("epoch", F.explode(epochs))
        .withColumns({"block": block, "position": position})
        .where(
            (F.col("epoch") < F.coalesce("_plan.passes", F.lit(1)))
            | (F.col("_plan.last_block").isNotNull() & (F.struct("block", "position") <= ends))
        )
        .drop("_plan")
    )
