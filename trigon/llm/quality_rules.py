"""Quality filtering with thresholds that adapt to each language and source.

Text statistics are computed once, with built-in functions only. Mergeable
quantile sketches of them per language and source give the thresholds: a
document goes if a statistic lies far outside what is usual for its own group.
No limit is a constant; groups too small to tell borrow that of their language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trigon.llm.frames import documents, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SPREADS = 3.0
"""How many interquartile ranges above the upper quartile a measure may lie."""

GROUP_DOCUMENTS = 100
"""A language and source with fewer documents than this is judged by its whole language, a rare language by the corpus."""

SKETCH_SIZE = 800
"""Values that a sketch keeps at its top level; ranks are then right within about half a percent."""

_SPACE = r"[\x20\x09-\x0D]"


def _statistics() -> dict[str, str]:
    """SQL of each statistic, in order; later ones use earlier ones.

    A word's 3-word windows are compared by hash. Each goes with its place, so
    that sorting brings equal ones together and still tells where they are.
    """
    word_hash = "transform(words, w -> xxhash64(w))"
    window = "xxhash64(hashes[i], hashes[i + 1], hashes[i + 2])"
    keyed = f"transform(sequence(0, n_words - 3), i -> struct({window} AS hash, i AS place))"
    twins = "i < size(keys) - 1 AND keys[i + 1].hash = k.hash"
    earlier = "i > 0 AND keys[i - 1].hash = k.hash"
    return {
        "words": f"filter(split(body, r'{_SPACE}+'), w -> w != '')",
        "n_words": "size(words)",
        "word_chars": f"CAST(char_length(regexp_replace(body, r'{_SPACE}+', '')) AS LONG)",
        "n_symbols": "CAST(char_length(body) - char_length(translate(body, '#*$%&|<>', '')) AS LONG)",
        "lines": f"filter(split(body, '\\n'), l -> l RLIKE r'[^\\x20\\x09-\\x0D]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "CAST(n_lines - size(array_distinct(lines)) AS LONG)",
        "hashes": word_hash,
        "keys": f"IF(n_words < 4, array(), sort_array({keyed}))",
        "places": f"sort_array(filter(transform(keys, (k, i) -> IF(({twins}) OR ({earlier}), k.place, -1)), p -> p >= 0))",
        "n_repeat_words": "CAST(aggregate(transform(places, (p, i) -> IF(i = 0, 3, least(3, p - places[i - 1]))), 0, (a, b) -> a + b) AS LONG)",
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the statistics of each text. A null text has no words.

    ``word_chars``: characters in words. ``n_symbols``: characters of
    ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an earlier
    one. ``n_repeat_words``: words in 3-word windows found twice or more.
    The result is stored, as Spark would repeat the work in each later filter.
    """
    out = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("body"))
    for name, sql in _statistics().items():
        out = out.withColumn(name, F.expr(sql))
    counts = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return stored(out.select("doc_id", "lang", "source", F.col("n_words").cast("long").alias("n_words"), "n_lines", *counts), "statistics")


def _log_odds(part: str, rest: Column) -> Column:
    """How much of a text ``part`` is, on a scale where even texts without any differ by their length."""
    return F.log((F.col(part) + 0.5) / (rest + 0.5))


def measures() -> dict[str, Column]:
    """What is compared within a group."""
    return {
        "symbols": _log_odds("n_symbols", F.col("word_chars")),
        "duplicate_lines": _log_odds("n_dup_lines", F.col("n_lines") - F.col("n_dup_lines")),
        "repeated_words": _log_odds("n_repeat_words", F.col("n_words") - F.col("n_repeat_words")),
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    }


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def adaptive_thresholds(statistics: DataFrame, spreads: float = SPREADS, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """The largest usual value of each measure, per language and source: ``of_lang``, ``of_source``, ``max_<measure>``.

    All limits come from quantile sketches of the documents that are long
    enough and not mostly repetition. The sketches merge before and after the
    shuffle, so a source with most of the rows costs no more than another. Those
    of the groups are merged again into one per language and one for the corpus,
    which judge the groups with fewer than ``group_documents`` documents.
    """
    names = list(measures())
    sketches = [F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(n) for n, m in measures().items()]
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(n, SKETCH_SIZE).alias(n) for n in names]]
    groups = statistics.where(~_base_failed()).groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches)
    own = stored(groups.withColumn("everywhere", F.lit(True)), "sketches")
    language = own.groupBy("lang").agg(*merged)
    corpus = own.groupBy("everywhere").agg(*merged)

    def limits(level: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        low, high = ({n: F.kll_sketch_get_quantile_double(n, F.lit(rank)) for n in names} for rank in (0.25, 0.75))
        values = F.struct(*[(high[n] + spreads * (high[n] - low[n])).alias(n) for n in names])
        return level.select(*[F.col(k).alias(f"{prefix}_{k}") for k in keys], F.col("n").alias(f"{prefix}_n"), values.alias(prefix))

    levels = (
        limits(own, ["lang", "source", "everywhere"], "of")
        .join(limits(language, ["lang"], "language"), F.col("of_lang").eqNullSafe(F.col("language_lang")))
        .join(limits(corpus, ["everywhere"], "corpus"), F.col("of_everywhere") == F.col("corpus_everywhere"))
    )
    chosen = F.when(F.col("of_n") >= group_documents, F.col("of")).when(F.col("language_n") >= group_documents, F.col("language"))
    return levels.withColumn("limit", chosen.otherwise(F.col("corpus"))).select(
        "of_lang", "of_source", *[F.col(f"limit.{n}").alias(f"max_{n}") for n in names]
    )


def judged(statistics: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds ``base_failed`` (too short or mostly repetition) and ``kept`` (no measure beyond its group's limit)."""
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    usual = F.lit(True)
    for name, measure in measures().items():
        usual &= F.coalesce(measure <= F.col(f"max_{name}"), F.lit(True))
    joined = statistics.join(limits, same_group, "left")
    return joined.withColumn("base_failed", _base_failed()).withColumn("kept", ~_base_failed() & usual).drop(*limits.columns)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is kept."""
    statistics = text_statistics(documents(spark, folder))
    return judged(statistics, adaptive_thresholds(statistics)).drop("lang", "source", "n_lines")
