"""URL filtering: a rule list first, then gradient-boosted trees on lexical features.

The trees see how a URL is written, not which site it names: its length, depth, share of
digits, character entropy and parameter count, the make-up of its host, and how often and
how badly its top-level suffix occurs among the labelled URLs. They are trained on a bounded
sample of labelled URLs; everything runs as DataFrame expressions and Spark ML inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null url or one without ``://``."""
    known = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(known, PARTS, 1), UPPER, LOWER), F.regexp_extract(known, PARTS, 2)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    characters = F.split(text, "")
    shares = F.transform(F.array_distinct(characters), lambda c: F.size(F.filter(characters, lambda x: x == c)) / F.size(characters))
    return -F.aggregate(shares, F.lit(0.0), lambda a, p: a + p * F.log2(p))


def _features(pages: DataFrame) -> DataFrame:
    """``pages`` (url and any more) with host, path, suffix and the lexical features."""
    host, path = host_and_path(F.col("url"))
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    parts = pages.withColumns({"host": host, "path": path})
    return parts.withColumns({
        "suffix": F.substring_index("host", ".", -1), "f_length": F.length(url).cast("double"),
        "f_depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"), "f_digits": F.regexp_count(url, F.lit("[0-9]")) / size,
        "f_entropy": _entropy(F.col("host")), "f_parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "f_host_length": F.length("host").cast("double"), "f_host_marks": F.regexp_count("host", F.lit("[^a-z.]")).cast("double"),
        "f_host_parts": F.regexp_count("host", F.lit(r"[.]")).cast("double"),
    })


FEATURES = ["f_length", "f_depth", "f_digits", "f_entropy", "f_parameters", "f_host_length", "f_host_marks", "f_host_parts", "f_suffix_count", "f_suffix_bad"]


@dataclass
class UrlModel:
    suffixes: DataFrame
    trees: GBTClassificationModel | None


def _vectors(featured: DataFrame, suffixes: DataFrame) -> DataFrame:
    filled = featured.join(suffixes, "suffix", "left").fillna({"f_suffix_count": 0.0, "f_suffix_bad": 0.5})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(filled)


def train(labelled: DataFrame, sample_rows: int = 20000, trees: int = 10, depth: int = 3) -> UrlModel:
    """A model from ``labelled`` (url, bad): at most ``sample_rows`` rows, those with the least url
    hashes; suffixes are counted over all rows. Null labels are left out; without both labels there are no trees and nothing is bad."""
    checkpoint_dir(labelled.sparkSession)
    usable = labelled.select("url", F.col("bad").cast("double").alias("bad")).where("url is not null and bad is not null")
    known = _features(usable.orderBy(F.xxhash64("url")).limit(sample_rows)).checkpoint()
    host, _ = host_and_path(F.col("url"))
    suffixes = usable.withColumn("suffix", F.substring_index(host, ".", -1)).groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("f_suffix_count"), ((F.sum("bad") + 1) / (F.count("*") + 2)).alias("f_suffix_bad")
    ).checkpoint()
    if known.select("bad").distinct().count() < 2:
        return UrlModel(suffixes, None)
    return UrlModel(suffixes, GBTClassifier(labelCol="bad", maxIter=trees, maxDepth=depth, seed=0).fit(_vectors(known, suffixes)))


def judge(pages: DataFrame, rules: list[Rule], model: UrlModel) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages`` (page_id, url): the verdict of the
    longest rule that fits, else that of the trees."""
    featured = _features(pages.select("page_id", "url"))
    judged = model.trees.transform(_vectors(featured, model.suffixes)) if model.trees else featured.withColumn("prediction", F.lit(0.0))
    fits = lambda r: ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
    choose = lambda value, other: reduce(lambda below, r: F.when(fits(r), F.lit(value(r))).otherwise(below), sorted(rules, key=lambda r: len(r.name)), other)
    return judged.select(
        "page_id", "host", "path", choose(lambda r: r.name, F.lit(None).cast("string")).alias("rule"),
        choose(lambda r: r.verdict, F.when(F.col("prediction") > 0.5, "block").otherwise("allow")).alias("verdict"),
    )
