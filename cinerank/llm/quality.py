"""Document quality rules with thresholds that follow each language and source.

Every document is measured once. Mergeable quantile sketches of the measures, kept per language
and source, give an outer fence for each measure: its upper quartile plus a margin of the group's
own spread. Documents clearly beyond a fence of their own group are rejected: one repeated line, or
a few symbols, are no evidence of a habit. A group with few documents takes the fences of its
language's merged sketch, or those of the whole corpus.

All steps are DataFrame expressions. Only the small table of fences is joined to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.work import stored, work_tables_dropped
from cinerank.operators.joins import small_side

_SPACE_RUN = r"[\x20\x09-\x0D]+"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """``least_words``: shorter documents fail. ``repeat_percent``: documents with a larger share
    of words in repeated three-word windows fail. ``margin``: spreads between the upper
    quartile and the fence. ``certainty``: standard errors by which a document must lie beyond the
    fence. ``group_size``: documents that a group needs for fences of its own.
    ``sketch_size``: the sketches' accuracy parameter (400: ranks within about 1%)."""

    least_words: int = 50
    repeat_percent: int = 50
    margin: float = 3.0
    certainty: float = 2.0
    group_size: int = 100
    sketch_size: int = 400


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def _covered(starts: Column) -> Column:
    """Words inside three-word windows at these sorted positions."""
    steps = F.transform(
        starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))
    )
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _places(windows: Column, repeated: Column) -> Column:
    """Sorted positions of the windows with a repeated hash.

    A few hashes are looked up one by one. With more of them, as in long repetitive texts, equal
    windows are brought together by sorting.
    """
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    few = F.filter(placed, lambda w: F.array_contains(repeated, w["h"]))

    def beside(ordered: Column) -> Column:
        def same(w: Column, i: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["h"] == w["h"], F.lit(False))

        return F.filter(ordered, lambda w, i: same(w, i - 1) | same(w, i + 1))

    many = F.array_sort(F.transform(_let(F.array_sort(placed), beside), lambda w: w["i"]))
    return F.when(F.size(repeated) <= 16, F.transform(few, lambda w: w["i"])).otherwise(many)


def measures(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Every row (as ``row``) with its group, counts and base verdict. A null text is empty.

    Each select uses arrays that the one before it made, so that none is made twice.
    """
    text = F.coalesce("row.text", F.lit(""))
    split = documents.select(F.struct(*documents.columns).alias("row")).select(
        "row",
        F.filter(F.split(text, _SPACE_RUN), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)).alias("lines"),
    )
    counted = split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    inner = F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0)))
    windows = F.transform(
        inner, lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2))
    )
    following = F.filter(
        "ordered", lambda h, i: F.coalesce(F.get("ordered", i + 1) == h, F.lit(False))
    )
    repeats = (
        counted.select("*", windows.alias("windows"))
        .drop("hashes")
        .select("*", F.sort_array("windows").alias("ordered"))
        .select("*", F.array_distinct(following).alias("repeated"))
    )
    repeated = F.when(F.size("repeated") == 0, F.lit(0)).otherwise(
        _let(_places(F.col("windows"), F.col("repeated")), _covered)
    )
    failed = (F.col("n_words") < rules.least_words) | (
        100 * F.col("n_repeat_words") > rules.repeat_percent * F.col("n_words")
    )
    return (
        repeats.withColumns(
            {
                "n_repeat_words": repeated.cast("long"),
                "group_lang": F.coalesce(F.col("row.lang").cast("string"), F.lit("")),
                "group_source": F.coalesce(F.col("row.source").cast("string"), F.lit("")),
            }
        )
        .drop("windows", "ordered", "repeated")
        .withColumn("base_failed", failed)
    )


def _ratios() -> dict[str, tuple[Column, Column]]:
    """Each measure of a document, and the number of separate events that it rests on.

    Words repeat in whole lines, so a line's worth of words found twice is one event.
    """
    words, lines = (F.greatest(F.col(n), F.lit(1)) for n in ("n_words", "n_lines"))
    characters = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "symbols_per_word": (F.col("n_symbols") / words, F.col("n_symbols")),
        "chars_per_word": (F.col("word_chars") / words, F.col("n_words")),
        "capitals_per_char": (F.col("n_capitals") / characters, F.col("n_capitals")),
        "duplicate_line_share": (F.col("n_dup_lines") / lines, F.col("n_dup_lines")),
        "repeat_word_share": (
            F.col("n_repeat_words") / words,
            F.col("n_repeat_words") * lines / (2 * words),
        ),
    }


def _fence(sketch: Column, margin: float) -> Column:
    """The upper quartile plus ``margin`` spreads.

    The spread is the quartile range. Where most documents measure zero, it is the lower quartile
    of the others times their share, so the fence follows how common and how strong they are.
    """
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    zeros = F.kll_sketch_get_rank_double(sketch, F.lit(0.0))
    # The function takes constant ranks only, so those above the upper quartile are read at once.
    tail = F.kll_sketch_get_quantile_double(sketch, F.array(*(F.lit(0.75 + i / 400) for i in range(101))))
    place = F.ceil((zeros + (1 - zeros) / 4 - 0.75) * 400).cast("int")
    others = (1 - zeros) * F.get(tail, F.least(place, F.lit(100)))
    return high + margin * F.when(high > 0, high - low).otherwise(others)


def fences(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """One row per language and source with the fence of every measure."""
    passed = F.when(~F.col("base_failed"), F.lit(1))
    leaf = stored(
        measured.groupBy("group_lang", "group_source").agg(
            F.count(passed).alias("size"),
            *(
                F.kll_sketch_agg_double(passed * ratio.cast("double"), rules.sketch_size).alias(name)
                for name, (ratio, _) in _ratios().items()
            ),
        ),
        "quality-sketches",
    )

    def merged(keys: list[str], level: str) -> DataFrame:
        return leaf.groupBy(*keys).agg(
            F.sum("size").alias(f"{level}_size"),
            *(F.kll_merge_agg_double(name).alias(f"{level}_{name}") for name in _ratios()),
        )

    joined = leaf.join(merged(["group_lang"], "lang"), "group_lang")
    joined = joined.withColumn("corpus", F.lit(1)).join(
        merged([], "corpus").withColumn("corpus", F.lit(1)), "corpus"
    )

    def fence(name: str) -> Column:
        sketch = (
            F.when(F.col("size") >= rules.group_size, F.col(name))
            .when(F.col("lang_size") >= rules.group_size, F.col(f"lang_{name}"))
            .when(F.col("corpus_size") > 0, F.col(f"corpus_{name}"))
        )
        return _fence(sketch, rules.margin).alias(f"fence_{name}")

    return joined.select("group_lang", "group_source", *map(fence, _ratios()))


def _judged(measured: DataFrame, limits: DataFrame, rules: QualityRules) -> DataFrame:
    over = F.lit(False)
    for name, (ratio, events) in _ratios().items():
        surely = ratio * (1 - rules.certainty / F.sqrt(F.greatest(events, F.lit(1))))
        over = over | F.coalesce(surely > F.col(f"fence_{name}"), F.lit(False))
    return measured.join(limits, ["group_lang", "group_source"]).withColumn(
        "kept", ~F.col("base_failed") & ~over
    )


def quality_verdicts(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Counts and verdicts for every row of ``documents``.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``. A null text counts as empty and fails;
    null languages and sources form groups of their own. Repeated rows are judged alike. An empty
    table gives no rows.
    """
    found = measures(documents, rules).withColumn("doc_id", F.col("row.doc_id")).drop("row")
    measured = stored(found, "quality-measures")
    return _judged(measured, stored(fences(measured, rules), "quality-fences"), rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def _mark(row: Column) -> Column:
    """A number for all that a verdict depends on, and the id."""
    own = [row["doc_id"], row["text"], row["lang"], row["source"]]
    return F.xxhash64(*own, *(value.isNull() for value in own))


def keep_good_documents(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns.

    Only the measures and the marks of rejected rows are stored, not the texts.
    """
    with work_tables_dropped(documents.sparkSession, "quality-rejected"):
        found = measures(documents, rules).withColumn("mark", _mark(F.col("row"))).drop("row")
        measured = stored(found, "quality-measures")
        judged = _judged(measured, stored(fences(measured, rules), "quality-fences"), rules)
        rejected = stored(judged.where("NOT coalesce(kept, false)").select("mark").distinct(), "quality-rejected")
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(small_side(rejected), _mark(F.col("row")) == rejected["mark"], "left_anti").select("row.*")
