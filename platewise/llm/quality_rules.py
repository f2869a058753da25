"""Quality rules: text statistics, and how far a text's make-up is from that of its language.

Two histograms describe a text: how its characters fall into classes, and how its words fall
into the common words of each language and the rest. Each is compared with the same
histogram over all documents of a language by Jensen-Shannon distance (0 for equal shares,
1 for disjoint ones). A text is judged by the reference it is nearest to. Languages without a
list of common words get one from their own documents, and their texts are also compared with
that reference. Where a text's language is not known, its words do not count against it. Short texts have no reliable histogram: below a least number of words
or characters a histogram does not count against a text.

Everything is a DataFrame expression; the references are aggregates over all documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .stored import stored

#: The most common words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "das", "und", "ist", "nicht", "ein", "eine", "zu", "den", "von", "mit", "für", "auf", "dem", "sich", "des", "als", "auch", "es"],
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "are", "with", "as", "be", "this", "at", "by", "from", "or"],
    "es": ["el", "la", "de", "que", "y", "en", "los", "se", "del", "las", "por", "un", "con", "no", "una", "su", "para", "al", "lo", "como"],
    "fr": ["le", "la", "de", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "au", "sur", "pas", "plus"],
}
#: What each character class leaves when all else is removed.
CHARACTER_CLASSES = {
    "lower": r"[^\p{Ll}\p{Lo}\p{M}]+", "upper": r"[^\p{Lu}]+", "digit": r"[^\p{N}]+", "stop": r"""[^.,;:!?'"()-]+""", "symbol": r"[^#*$%&|<>]+",
}
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _after(values: Column, steps: int = 1) -> Column:
    """The array without its first ``steps`` places: beside the array, each place's later neighbour."""
    return F.slice(values, steps + 1, F.greatest(F.size(values) - steps, F.lit(0)))


def _covered(windows: Column, size: int) -> Column:
    """How many words lie in windows whose hash occurs more than once."""
    # In hash order equal windows stand together; then the places of repeated ones are merged.
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = lambda o: F.sort_array(F.array_distinct(F.flatten(F.zip_with(
        o, _after(o), lambda w, v: F.when(w["h"] == v["h"], F.array(w["i"], v["i"])).otherwise(F.array().cast("array<int>"))
    ))))
    steps = lambda p: F.zip_with(p, _after(p), lambda at, following: F.least(F.lit(size), F.coalesce(following - at, F.lit(size))))
    return F.aggregate(_let(_let(ordered, repeated), steps), F.lit(0).cast("long"), lambda a, x: a + x)


def _how_many(words: str, listed: list[str]) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(listed))).cast("long")


def learned_words(docs: DataFrame, n: int = 20) -> DataFrame:
    """(lang, listed): the ``n`` most common words of each language that ``COMMON_WORDS`` lacks."""
    words = docs.where(~F.col("lang").isin(list(COMMON_WORDS))).select("lang", F.explode(_words(F.col("text"))).alias("word"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    return words.groupBy("lang", "word").count().withColumn("rank", rank).where(F.col("rank") <= n).groupBy("lang").agg(F.collect_list("word").alias("listed"))


def with_statistics(docs: DataFrame, window: int = 3) -> DataFrame:
    """doc_id, lang and the counts that the rules use, for each row of ``docs`` (doc_id, text, lang, and
    ``listed``, the learned words of its language or null); a null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id", "lang", "listed", F.length(text).cast("long").alias("n_chars"), _words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias("lines"),
        F.regexp_replace(text, "[a-z]+", "").alias("others"),
    )
    hashed = split.withColumn("windows", F.transform("words", lambda w: F.xxhash64(w)))
    windows = reduce(lambda w, k: F.zip_with(w, _after(F.col("windows"), k), lambda a, b: F.xxhash64(a, b)), range(1, window), F.col("windows"))
    windows = F.slice(windows, 1, F.greatest(F.size("words") - (window - 1), F.lit(0)))
    listed = [w for words in COMMON_WORDS.values() for w in words]
    found = hashed.withColumn("windows", windows).select(
        "*", F.filter("words", lambda w: w.isin(listed)).alias("common"),
        F.regexp_replace("others", r"[ \t-\r]+", "").alias("rest"),  # a tenth of most texts: the classes read little
    )
    classes = {name: F.length(F.regexp_replace("rest", others, "")) for name, others in CHARACTER_CLASSES.items()}
    classes["lower"] += F.col("n_chars") - F.length("others")
    return found.select(
        "doc_id", "lang", "n_chars", F.size("words").cast("long").alias("n_words"), (F.col("n_chars") - F.length("others") + F.length("rest")).alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0).cast("long"))
        .otherwise(_covered(F.col("windows"), window)).alias("n_repeat_words"),
        *(n.cast("long").alias(f"chars_{name}") for name, n in classes.items()),
        *(_how_many("common", own).alias(f"words_{lang}") for lang, own in COMMON_WORDS.items()),
        F.when(F.col("listed").isNotNull(), F.size(F.filter("words", lambda w: F.array_contains("listed", w)))).otherwise(0).cast("long").alias("own_words"),
    )


CHARACTER_BINS = [f"chars_{name}" for name in CHARACTER_CLASSES]
WORD_BINS = [f"words_{lang}" for lang in COMMON_WORDS]


def _shares(bins: list[str], total: str) -> dict[str, Column]:
    """Each bin's share of the total, and that of what is in no bin; null without any."""
    whole = F.nullif(F.col(total), F.lit(0))
    rest = F.col(total) - reduce(lambda a, b: a + b, map(F.col, bins))
    return {b: F.col(b) / whole for b in bins} | {f"{total}_rest": F.greatest(rest, F.lit(0)) / whole}


def language_references(statistics: DataFrame) -> dict[str, dict[str, float]]:
    """For each language of ``COMMON_WORDS``, the histogram shares over all its documents.

    ``statistics`` also has the documents' ``lang``; other labels and nulls are left out, so
    a few rows reach the caller. A language without documents has no reference.
    """
    sums = statistics.where(F.col("lang").isin(list(COMMON_WORDS))).groupBy("lang").agg(
        *(F.sum(c).alias(c) for c in ["word_chars", "n_words", *CHARACTER_BINS, *WORD_BINS])
    )
    shares = _shares(CHARACTER_BINS, "word_chars") | _shares(WORD_BINS, "n_words")
    return {r["lang"]: r.asDict() for r in sums.select("lang", *(c.alias(n) for n, c in shares.items())).collect() if r["n_words_rest"] is not None}


def learned_references(statistics: DataFrame) -> DataFrame:
    """(lang, reference): the histogram shares of each language that ``COMMON_WORDS`` lacks."""
    sums = statistics.where(~F.col("lang").isin(list(COMMON_WORDS))).groupBy("lang").agg(
        *(F.sum(c).alias(c) for c in ["word_chars", "n_words", "own_words", *CHARACTER_BINS])
    )
    shares = _shares(CHARACTER_BINS, "word_chars") | _shares(["own_words"], "n_words")
    return sums.where("n_words > 0").select("lang", F.struct(*(c.alias(n) for n, c in shares.items())).alias("reference"))


def _distance(shares: dict[str, Column], reference: dict[str, float] | Column) -> Column:
    """The Jensen-Shannon distance, in bits."""
    terms = []
    for name, p in shares.items():
        q = F.lit(reference[name])
        middle = (p + q) / 2
        terms += [F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0) for x in (p, q)]
    return F.sqrt(F.greatest(F.lit(0.0), reduce(lambda a, b: a + b, terms) / 2))


def judge(docs: DataFrame, max_character_distance: float = 0.3, max_word_distance: float = 0.23,
          least_characters: int = 200, least_words: int = 50, max_repeated_share: float = 0.5) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, lang): the counts, both distances, base_failed and kept.

    ``base_failed``: fewer than ``least_words`` words, or more than ``max_repeated_share`` of
    them in repeated windows. ``kept``: not so, and no farther than the limits from the
    nearest language. Null and empty texts fail. A distance without a reference is null and does
    not count; so is the word distance of a document without a language.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", "lang")
    # Small rows, read for the references and again for the verdicts.
    statistics = with_statistics(docs.join(stored(learned_words(docs)), "lang", "left")).checkpoint()
    references = language_references(statistics).values()
    statistics = statistics.join(stored(learned_references(statistics)), "lang", "left")

    def nearest(bins: list[str], own_bins: list[str], total: str, least: int) -> Column:
        own = F.when(F.col("reference").isNotNull(), _distance(_shares(own_bins, total), F.col("reference")))
        found = [_distance(_shares(bins, total), r) for r in references]
        return F.when(F.col(total) >= least, reduce(lambda a, b: F.least(a, b), found, own))

    judged = statistics.select(
        *(c for c in statistics.columns if c not in ("own_words", "reference")),
        nearest(CHARACTER_BINS, CHARACTER_BINS, "word_chars", least_characters).alias("character_distance"),
        F.when(F.col("lang").isNotNull(), nearest(WORD_BINS, ["own_words"], "n_words", least_words)).alias("word_distance"),
        ((F.col("n_words") < least_words) | (F.col("n_repeat_words") > max_repeated_share * F.col("n_words"))).alias("base_failed"),
    )
    near = (F.coalesce("character_distance", F.lit(0.0)) <= max_character_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    return judged.withColumn("kept", ~F.col("base_failed") & near)


def without_rejected(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject; those without an id stay.
    Rows that share an id stay or go together."""
    rejected = judge(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")
