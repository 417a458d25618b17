"""Quality rules whose limits follow each language and source, from mergeable quantile sketches.

A fixed cut-off that suits English prose from one site throws away good German text from another.
So each measure's quartiles are sketched per language and source, and a document is dropped when a
measure lies far outside the middle half of its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import scratch_path

SPACE = r"[ \x09-\x0D]"
# For each measure: how many times the width of the middle half a value may lie outside it, and the
# least width to count, for groups in which nearly all values are equal.
MEASURES = {"word_length": (4.0, 0.25), "symbols_per_word": (4.0, 0.02), "repeated_lines": (4.0, 0.1),
            "repeated_words": (4.0, 0.1)}
LEAN = 200  # how many documents of its own a group needs to count as much as what it leans on


def let(value: Column, use) -> Column:
    """``use`` of a value that is computed once per row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in runs of three words found twice or more."""
    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def places(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: (x["h"] == F.get(ordered, i + 1)["h"]) |
                        (i > 0) & (x["h"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(ordered, places), covered))

    return let(runs, count)


def base_measures(documents: DataFrame, keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """Counts of each text, a null one being empty: n_words, word_chars, n_symbols, n_lines (with a
    word), n_dup_lines and n_repeat_words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]"))
    counts = F.struct(
        let(words, lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
                                      repeated_words(w).alias("n_repeat_words"))).alias("w"),
        let(lines, lambda x: F.struct(F.size(x).alias("n_lines"),
                                      (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"))
    rows = documents.select(*keep, F.explode(F.array(counts)).alias("c"))
    return rows.select(*keep, *[F.col(f"c.{c}").cast("long").alias(c.split(".")[-1]) for c in (
        "w.n_words", "w.word_chars", "n_symbols", "l.n_lines", "l.n_dup_lines", "w.n_repeat_words")])


def with_ratios(measures: DataFrame) -> DataFrame:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measures.select("*", (F.col("word_chars") / words).alias("word_length"),
                           (F.col("n_symbols") / words).alias("symbols_per_word"),
                           (F.col("n_dup_lines") / lines).alias("repeated_lines"),
                           (F.col("n_repeat_words") / words).alias("repeated_words"), failed.alias("base_failed"))


def group_limits(ratios: DataFrame, lean: int = LEAN) -> DataFrame:
    """Lower and upper limit of each measure per language and source.

    Documents that fail the base rules don't count. A group leans on its language, and a language on all
    documents: their quartiles are averaged, the wider ones with the weight of ``lean`` documents. So
    limits follow a group more and more as it grows. The wider quartiles come from merged sketches; no
    document is read again.
    """
    names = list(MEASURES)
    sketched = ratios.groupBy("lang", "source").agg(
        F.count_if(~F.col("base_failed")).alias("n"),
        *[F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.col(m))).alias(m) for m in names])

    def pooled(*keys: str) -> DataFrame:
        return sketched.groupBy(*keys).agg(F.sum("n").alias("pool_n"), *[
            F.kll_merge_agg_double(m).alias(f"pool_{m}") for m in names])

    languages = pooled("lang").withColumnRenamed("lang", "pool_lang")
    everything = pooled().select(*[F.col(f"pool_{m}").alias(f"all_{m}") for m in names])
    rows = (sketched.join(languages, F.col("lang").eqNullSafe(F.col("pool_lang")))
            .join(F.broadcast(everything)))  # a single row

    def leaning(own: Column, n: str, wider: Column) -> Column:
        return F.coalesce((own * F.col(n) + wider * lean) / (F.col(n) + lean), wider)

    def quartile(measure: str, q: float) -> Column:
        own, language, every = (
            F.when(F.kll_sketch_get_n_double(c) > 0, F.kll_sketch_get_quantile_double(c, F.lit(q)))
            for c in (measure, f"pool_{measure}", f"all_{measure}"))
        return leaning(own, "n", leaning(language, "pool_n", every))

    def limits(measure: str) -> list[Column]:
        times, width = MEASURES[measure]
        low, high = quartile(measure, 0.25), quartile(measure, 0.75)
        reach = times * F.greatest(high - low, F.lit(width))
        return [(low - reach).alias(f"low_{measure}"), (high + reach).alias(f"high_{measure}")]

    return rows.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
                       *[c for m in names for c in limits(m)])


def judge(documents: DataFrame) -> DataFrame:
    """The measures of each document, base_failed, and kept: whether all measures lie within the
    limits of its language and source.

    A null language or source is a group of its own. Every row is judged by itself, repeated ones
    too. The measures go through a table in the scratch folder, so texts are read once.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "quality-measures")
    with_ratios(base_measures(documents)).write.parquet(path)
    ratios = spark.read.parquet(path)
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.coalesce(F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}")), F.lit(True))
    limits = group_limits(ratios)
    joined = ratios.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) &
                         F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & within).alias("kept"))
