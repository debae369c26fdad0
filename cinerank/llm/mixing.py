"""Mix sources to target weights under a token budget.

The budget flows down a tree of groups, by default domain, language and source. At each node the
children share it by weight, and none gets more than its documents can supply in the allowed
number of epochs. What one child can't supply goes to its siblings; only what all of them can't
supply is left to the siblings of their parent.

Each leaf then takes whole epochs of its documents and a prefix of one more. Every epoch orders
the documents by its own seeded hash, so a choice can be repeated and needs no sort: the prefix
is one cut value per leaf.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinerank.llm.work import stored
from cinerank.operators.joins import small_side


# The domain of ``text`` as SQL: the form that more than half of its line breaks lead to. Code has
# lines that end in a bracket or semicolon, dialogue has quotes, dashes or speakers' names before
# the words, and lists have bullets or numbers. All else, a single line included, is prose.
DOMAIN = r"""CASE
    WHEN 2 * regexp_count(text, r'[;{}]\s*\n') > regexp_count(text, r'\n') THEN 'code'
    WHEN 2 * regexp_count(text, r'\n\s*(["“„«»—]|\p{L}{1,20}: )') > regexp_count(text, r'\n') THEN 'dialogue'
    WHEN 2 * regexp_count(text, r'\n\s*([-*•]|[0-9]{1,3}[.)]) ') > regexp_count(text, r'\n') THEN 'list'
    ELSE 'prose' END"""


@dataclass(frozen=True)
class Mixture:
    """``weights``: for each level's column, weights of its values. ``others``: for each level's
    column, the weight of all other values, null included; 1 by default. ``size_powers``: for each
    level's column, the power of a node's tokens that its weight is multiplied by; 0 by default.
    ``share``: the budget as a share of all tokens. ``max_epochs``: how often a document may be
    used."""

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    share: float = 1.0
    max_epochs: int = 4
    seed: int = 1
    others: Mapping[str, float] = field(default_factory=dict)
    size_powers: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self):
        if any(w < 0 for level in self.weights.values() for w in level.values()) or any(
            w < 0 for w in self.others.values()
        ):
            raise ValueError("weights can't be negative")

    def weight(self, column: str, value: Column) -> Column:
        known = F.lit(float(self.others.get(column, 1.0)))
        for name, weight in self.weights.get(column, {}).items():
            known = F.when(value == name, F.lit(float(weight))).otherwise(known)
        return known


def token_count(text: Column) -> Column:
    """Words of a text, the default measure of its tokens; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def allotments(leaves: DataFrame, levels: list[str], mixture: Mixture) -> DataFrame:
    """The tokens that each leaf gets, given ``tokens`` of each."""
    supply = leaves.withColumn("supply", F.col("tokens") * F.lit(float(mixture.max_epochs)))
    budget = leaves.agg((F.sum("tokens") * F.lit(float(mixture.share))).alias("above")).withColumn("root", F.lit(0))
    above, keys = budget, ["root"]
    # A leaf that any level excludes supplies nothing, so its share goes to siblings at once.
    used = [mixture.weight(column, F.col(column)) > 0 for column in levels]
    supply = supply.where(reduce(and_, used, F.lit(True))).withColumn("root", F.lit(0))
    for column in levels:
        family = Window.partitionBy(*keys).orderBy(F.col("supply") / F.col("weight"), column)
        nodes = (
            supply.groupBy(*keys, column)
            .agg(F.sum("supply").alias("supply"))
            .withColumn(
                "weight",
                mixture.weight(column, F.col(column))
                * F.pow("supply", F.lit(float(mixture.size_powers.get(column, 0.0)))),
            )
            .where("weight > 0 AND supply > 0")
            .join(above, keys)
        )
        # If the siblings before this one are exhausted, the rest share what remains at this
        # rate. The true rate is the largest of these.
        earlier = F.coalesce(F.sum("supply").over(family.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        remaining = F.sum("weight").over(family.rowsBetween(0, Window.unboundedFollowing))
        rate = nodes.withColumn("rate", (F.col("above") - earlier) / remaining)
        best = F.max("rate").over(Window.partitionBy(*keys))
        keys = [*keys, column]
        above = rate.select(*keys, F.least(F.col("supply"), F.col("weight") * best).alias("above"))
    return above.select(*levels, F.col("above").alias("quota"))


def _order(mixture: Mixture, epoch: Column, doc_id: str = "doc_id") -> Column:
    return F.xxhash64(F.lit(mixture.seed), epoch.cast("long"), F.col(doc_id))


def leaf_plans(counted: DataFrame, levels: list[str], mixture: Mixture) -> DataFrame:
    """For each leaf: its whole epochs, and the cut in the order of the one after them.

    ``counted`` has the levels, ``doc_id`` and ``tokens`` of every document. The cut is found in
    two steps, among ranges of the hash and then inside one range, so no task sorts a leaf.
    """
    leaves = stored(counted.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "mixing-leaves")
    quota = stored(allotments(leaves, levels, mixture), "mixing-quotas")
    plans = leaves.join(quota, levels).where("tokens > 0").select(
        *levels,
        F.floor(F.col("quota") / F.col("tokens") + 1e-9).alias("epochs"),
        (F.col("quota") - F.floor(F.col("quota") / F.col("tokens") + 1e-9) * F.col("tokens")).alias("rest"),
    )
    plans = stored(plans, "mixing-epochs")
    ordered = counted.join(small_side(plans), levels).withColumn("place", _order(mixture, F.col("epochs")))
    ranged = ordered.withColumn("range", F.shiftright("place", 52))
    sums = ranged.groupBy(*levels, "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
    upto = Window.partitionBy(*levels).orderBy("range")
    reached = sums.withColumn("before", F.sum("tokens").over(upto) - F.col("tokens"))
    edge = stored(
        reached.where("before <= rest AND before + tokens > rest").select(*levels, "range", "before"), "mixing-edges"
    )
    # Joined before any shuffle, so that only the documents of one range of each leaf move.
    inside = ranged.join(small_side(edge), [*levels, "range"])
    within = inside.withColumn("total", F.col("before") + F.sum("tokens").over(Window.partitionBy(*levels).orderBy("place")))
    last = within.where("total <= rest").groupBy(*levels).agg(F.max("place").alias("last"))
    # Without a whole document inside the range, the cut lies just before it. Nothing lies before
    # the first range, so there is no cut then.
    before = F.when(F.col("range") > -2048, F.shiftleft(F.col("range"), 52) - 1)
    cut = edge.join(last, levels, "left").select(*levels, F.coalesce("last", before).alias("cut"))
    return plans.join(cut, levels, "left").select(*levels, "epochs", "cut")


def mix_documents(
    documents: DataFrame, levels: Mapping[str, str], mixture: Mixture = Mixture()
) -> DataFrame:
    """The rows of ``documents`` that the mixture uses, once per epoch, with ``mix_epoch`` (from
    0) and ``mix_place``, their order in it.

    ``levels`` names the tree's levels from the top, each with its SQL expression. Null values
    of a level form one group, as an empty string. Documents without tokens, null texts included,
    take no budget and are left out. Repeated rows are chosen together. An empty table gives no
    rows.
    """
    names = [f"mix_level_{i}" for i in range(len(levels))]
    named = dict(zip(levels, names, strict=True))
    by_level = ("weights", "others", "size_powers")
    inner = replace(mixture, **{f: {named[k]: v for k, v in getattr(mixture, f).items()} for f in by_level})
    rows = F.struct(*(c for c in documents.columns if c not in ("mix_epoch", "mix_place")))
    groups = [F.coalesce(F.expr(v).cast("string"), F.lit("")).alias(named[k]) for k, v in levels.items()]
    grouped = documents.select(rows.alias("row"), *groups)
    counted = stored(
        grouped.select("row.doc_id", *names, token_count(F.col("row.text")).alias("tokens")), "mixing-counts"
    )
    plans = stored(leaf_plans(counted, names, inner), "mixing-plans")
    chosen = grouped.where(F.col("row.text").rlike(r"[^\x20\x09-\x0D]")).join(small_side(plans), names)
    partial = F.coalesce(_order(inner, F.col("epochs"), "row.doc_id") <= F.col("cut"), F.lit(False))
    copies = F.col("epochs").cast("int") + partial.cast("int")
    return (
        chosen.where(copies > 0)
        .select("row", F.explode(F.sequence(F.lit(0), copies - 1)).alias("mix_epoch"))
        .select("row.*", "mix_epoch", _order(inner, F.col("mix_epoch"), "row.doc_id").alias("mix_place"))
    )
