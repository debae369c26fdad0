"""URL filtering by rules, and by a character language model where no rule fits.

URLs that a rule accepts or rejects train two variable-order character models, smoothed from
two characters of context down to none. Other URLs are judged by the difference of the two
models' log-likelihoods per character, against a cut calibrated on labelled URLs that the
models haven't seen.

All characters map to a small alphabet, so a model is an array of fixed size, whatever the
number of URLs, and scoring needs no join or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinerank.llm.work import stored

_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789./-_"
_SIZE = len(_ALPHABET) + 1  # and one for any other character
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Of labelled URLs, one in so many calibrates the cut instead of training the models.
_CALIBRATION = 5


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"verdict must be allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def _part(url: Column, group: int) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group)
    return F.coalesce(found, F.lit(""))


def _trigrams(address: Column) -> Column:
    """Each character's index in the model array, with the two characters before it."""
    codes = F.transform(
        F.filter(F.split(F.translate(address, _CAPITALS, _SMALL), ""), lambda c: c != ""),
        lambda c: F.instr(F.lit(_ALPHABET), c),
    )

    def index(known: Column) -> Column:
        before = lambda i, back: F.coalesce(F.get(known, i - back), F.lit(0))
        return F.transform(
            known, lambda code, i: (before(i, 2) * _SIZE + before(i, 1)) * _SIZE + code
        )

    return F.transform(F.array(codes), index)[0]


def _log_ratios(labelled: DataFrame) -> DataFrame:
    """One row: the array of log P(accepted) - log P(rejected) for every character in context."""
    spark = labelled.sparkSession
    seen = labelled.select("verdict", F.explode("trigrams").alias("gram")).groupBy("gram").agg(
        *(F.count_if(F.col("verdict") == v).cast("double").alias(v) for v in ("allow", "block"))
    )
    grid = spark.range(_SIZE**3).select(
        F.col("id").cast("int").alias("gram"),
        F.floor(F.col("id") / _SIZE).cast("int").alias("context"),
        (F.col("id") % _SIZE**2).cast("int").alias("pair"),
    ).join(seen, "gram", "left").na.fill(0.0, ["allow", "block"])

    def level(key: str, of: DataFrame, name: str) -> DataFrame:
        """Counts and distinct followers of each context."""
        return of.groupBy(key).agg(
            *(F.sum(v).alias(f"{v}_{name}") for v in ("allow", "block")),
            *(F.count_if(F.col(v) > 0).alias(f"{v}_{name}_kinds") for v in ("allow", "block")),
        )

    pairs = grid.groupBy("pair").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    pairs = pairs.withColumn("last", F.col("pair") % _SIZE).withColumn("first", F.floor(F.col("pair") / _SIZE))
    singles = pairs.groupBy("last").agg(F.sum("allow").alias("allow_one"), F.sum("block").alias("block_one"))
    whole = Window.partitionBy(F.lit(1))
    singles = singles.select(
        "last",
        *(
            ((F.col(f"{v}_one") + 1) / (F.sum(f"{v}_one").over(whole) + _SIZE)).alias(f"{v}_p1")
            for v in ("allow", "block")
        ),
    )
    lower = (
        pairs.join(level("first", pairs, "n"), "first")
        .join(singles, "last")
        .select(
            "pair",
            *(
                _smoothed(F.col(v), F.col(f"{v}_n"), F.col(f"{v}_n_kinds"), F.col(f"{v}_p1")).alias(f"{v}_p2")
                for v in ("allow", "block")
            ),
        )
    )
    full = grid.join(level("context", grid, "n"), "context").join(lower, "pair")
    probability = {
        v: _smoothed(F.col(v), F.col(f"{v}_n"), F.col(f"{v}_n_kinds"), F.col(f"{v}_p2"))
        for v in ("allow", "block")
    }
    ratio = F.log(probability["allow"]) - F.log(probability["block"])
    entries = F.array_sort(F.collect_list(F.struct("gram", ratio.alias("ratio"))))
    return full.agg(F.transform(entries, lambda e: e["ratio"]).alias("ratios"))


def _smoothed(count: Column, total: Column, kinds: Column, lower: Column) -> Column:
    """The estimate in this context, given the weight that its number of distinct followers
    leaves to the shorter context."""
    return (count + (kinds + 1) * lower) / (total + kinds + 1)


def _cut(scored: DataFrame) -> DataFrame:
    """One row: the score that best separates labelled URLs, or 0 without both labels.

    Scores are counted in bins of a hundredth, so the search runs over a bounded table.
    """
    bins = scored.groupBy(F.round("score", 2).alias("bin")).agg(
        *(F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block"))
    )
    upwards = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(1))
    gain = F.coalesce(F.sum("block").over(upwards), F.lit(0)) / F.sum("block").over(whole) - F.coalesce(
        F.sum("allow").over(upwards), F.lit(0)
    ) / F.sum("allow").over(whole)
    # The cut lies halfway between the bin and the one below it.
    middle = (F.col("bin") + F.lag("bin", 1).over(Window.orderBy("bin"))) / 2
    best = bins.select(F.coalesce(middle, F.col("bin") - 0.005).alias("cut"), gain.alias("gain"))
    return best.agg(F.coalesce(F.max_by("cut", "gain"), F.lit(0.0)).alias("cut"))


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every row.

    The longest fitting rule decides; otherwise the models do, and ``score`` is their
    log-likelihood difference per character. A null URL, or one without ``://``, has an empty
    host and path and a score of 0. Without labelled URLs of both kinds every score is compared
    with 0. An empty table gives no rows.
    """
    address = pages.select(
        "page_id", F.translate(_part(F.col("url"), 1), _CAPITALS, _SMALL).alias("host"), _part(F.col("url"), 2).alias("path")
    )
    host, path = F.col("host"), F.col("path")
    rule, decided = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        rule = F.when(r.fits(host, path), F.lit(r.name)).otherwise(rule)
        decided = F.when(r.fits(host, path), F.lit(r.verdict)).otherwise(decided)
    parsed = address.select("*", rule.alias("rule"), decided.alias("verdict"), _trigrams(F.concat(host, path)).alias("trigrams"))
    labelled = parsed.where("verdict IS NOT NULL")
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(_CALIBRATION)) == 0
    ratios = stored(_log_ratios(labelled.where(~held_out)), "url-model")

    def scored(urls: DataFrame) -> DataFrame:
        total = F.aggregate("trigrams", F.lit(0.0), lambda s, gram: s + F.get("model", gram))
        length = F.greatest(F.size("trigrams"), F.lit(1))
        return urls.withColumn("model", ratios.scalar()).withColumn("score", total / length)

    cut = stored(_cut(scored(labelled.where(held_out))), "url-cut")
    judged = F.when(F.col("score") >= cut.scalar(), F.lit("allow")).otherwise(F.lit("block"))
    return scored(parsed).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score"
    )
