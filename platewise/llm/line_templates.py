"""Removing lines that recur across documents, found as log templates.

Boilerplate repeats with variable fields: dates, numbers, names. Any token with a digit counts
as a field, and a line with its fields masked is a template. A template that stands in enough
different documents is dropped wherever it stands, however short it is.

Fields without digits are found as in log parsing, by a tree of fixed depth. Its levels are the
number of tokens and the first few tokens; a leaf is one such path, and short lines have leaves
of their own. In a leaf that enough different documents have, a token that enough of them have at
its place is constant, and what stands elsewhere is a field. A frequent value of a field looks
constant too, so each place in turn is taken as a field as well. The resulting patterns are
counted like templates, so a pattern must recur as a whole, however busy its leaf is.

Copies of a document share all lines and are not boilerplate, so a group of copies counts as one
document (see ``_with_keys`` and ``_recurs``).

All steps are DataFrame expressions. Counts are summed before they are shuffled, so a line that
a large part of all documents has is no large group anywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .stored import stored

FIELD = "<*>"
#: Pieces by which a line is compared with those of other documents.
PIECES = 3
#: White space within a line, but for single blanks.
WIDE_SPACE = r"[\s\p{Z}&&[^\n ]][\s\p{Z}&&[^\n]]*| [\s\p{Z}&&[^\n]]+"
#: Scripts without blanks between words: there a field ends where the letters begin.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WITH_DIGIT = rf"(?<![^ {UNSPACED}])[^ 0-9{UNSPACED}]*+[0-9][^ {UNSPACED}]*+"


def _masked_line(line: Column) -> Column:
    # Lines of numbers alone have no words in common: they are compared as they are.
    masked = F.regexp_replace(line, WITH_DIGIT, FIELD)
    return F.when(line.rlike("[0-9]") & F.regexp_replace(line, WITH_DIGIT, "").rlike(r"\p{L}"), masked).otherwise(line)


def _masked(text: Column) -> Column:
    """The lines with single blanks between tokens, and a field for every token with a digit."""
    lines = F.transform(F.split(F.regexp_replace(text, WIDE_SPACE, " "), "\n"), lambda line: F.btrim(line))
    return F.transform(lines, _masked_line)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _leaf(masked: Column, depth: int, least_tokens: int) -> Column:
    """The path of a masked line in the tree, for a short line the whole of it; null for a blank line."""
    blanks = F.length(masked) - F.length(F.replace(masked, F.lit(" "), F.lit("")))
    path = _once(blanks + 1, lambda tokens: F.when(tokens >= least_tokens, F.xxhash64(tokens, F.substring_index(masked, " ", depth))).otherwise(F.xxhash64(masked)))
    return F.when(masked != "", path)


def _pieces(masked: Column) -> Column:
    """Hashes of up to ``PIECES`` sentences of a line, the least ones; of the two halves if it is one sentence.

    A copy with some words changed keeps most of them.
    """
    def halves(tokens: Column) -> Column:
        middle = F.ceil(F.size(tokens) / 2).cast("int")
        return F.array(F.array_join(F.slice(tokens, F.lit(1), middle), " "), F.array_join(F.slice(tokens, middle + 1, middle), " "))

    whole = lambda found: F.when(F.size(found) > 1, found).otherwise(_once(F.split(masked, " "), halves))
    found = _once(F.filter(F.split(masked, r"\."), lambda p: p != ""), whole)
    return F.slice(F.array_sort(F.array_distinct(F.transform(F.filter(found, lambda p: p != ""), lambda p: F.xxhash64(p)))), 1, PIECES)


def _parsed(docs: DataFrame, depth: int, least_tokens: int) -> DataFrame:
    """(row, id, digest, lines): for each text the leaf, template, length and pieces of its lines, as hashes."""
    return docs.where("text is not null").select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"),
        F.transform(_masked(F.col("text")), lambda m: F.struct(
            _leaf(m, depth, least_tokens).alias("leaf"), F.xxhash64(m).alias("template"), F.length(m).alias("size"), _pieces(m).alias("pieces")
        )).alias("lines"))


def _with_keys(parsed: DataFrame, least_documents: int, own_share: float) -> DataFrame:
    """(row, key, sure): equal keys for copies of a document, also for most changed ones.

    A line of which no piece recurs is a document's own, and one of its pieces is the key. A text
    without such a line is a copy, or boilerplate alone. Its key is the least of its recurring
    pieces, which few changed copies lack. Where own lines are less than ``own_share`` of a text,
    it may be a page with much boilerplate or a copy with a changed line: its key is not ``sure``.
    """
    each = parsed.select("row", F.posexplode("lines").alias("place", "line")).select("row", "place", "line.size", F.explode("line.pieces").alias("piece"))
    recurring = stored(each.groupBy("piece").agg(F.count("*").alias("times")).where(F.col("times") >= least_documents).select("piece", F.lit(1).alias("known")))
    lines = each.join(recurring, "piece", "left").groupBy("row", "place").agg(
        F.first("size").alias("size"), F.min("piece").alias("least"), F.max("known").alias("known"), F.min(F.when(F.col("known") == 1, F.col("piece"))).alias("shared")
    )
    own = F.col("known").isNull()
    texts = lines.groupBy("row").agg(
        F.sum("size").alias("size"), F.sum(F.when(own, F.col("size"))).alias("own"), F.min(F.when(own, F.col("least"))).alias("least"), F.min("shared").alias("shared")
    )
    sure = F.coalesce(F.col("own") >= own_share * F.col("size"), F.lit(False))
    return texts.select("row", F.coalesce("least", "shared").alias("key"), sure.alias("sure"))


def _recurs(seen: DataFrame, names: list[str], least_documents: int, own_share: float) -> DataFrame:
    """The ``names`` that enough different documents have, by the ``seen`` rows (..., key, sure, times).

    Sure keys count as they are. Of the documents without one, the different keys must also be a
    fair share: pages of a site have one each, changed copies of a document have few.
    """
    keys = seen.groupBy(*names, "key", "sure").agg(F.sum("times").alias("times"))
    unsure = F.when(~F.col("sure"), 1)
    counts = keys.groupBy(*names).agg(F.count_if("sure").alias("clear"), F.count(unsure).alias("others"), F.sum(unsure * F.col("times")).alias("unclear"))
    fair = F.when(F.col("others") >= own_share * F.col("unclear"), F.col("others")).otherwise(0)
    return counts.where(F.col("clear") + fair >= least_documents).select(*names)


def recurring_lines(docs: DataFrame, parsed: DataFrame, depth: int, least_tokens: int, least_documents: int = 10,
                    least_constant: float = 0.7, own_share: float = 0.2) -> DataFrame:
    """(template, leaf): hashes of the masked lines that recur or are instances of a recurring template."""
    lines = parsed.select("row", F.explode(F.array_distinct(F.transform("lines", lambda x: F.struct(x["leaf"].alias("leaf"), x["template"].alias("template"))))).alias("x"))
    lines = lines.select("row", "x.*").where("leaf is not null")
    # A template in enough documents lies in a leaf that has as many.
    leaves = stored(lines.groupBy("leaf").agg(F.count("*").alias("times")).where(F.col("times") >= least_documents).select("leaf"))
    keyed = lines.join(leaves, "leaf").join(_with_keys(parsed, least_documents, own_share), "row")
    seen = stored(keyed.groupBy("leaf", "template", "key", "sure").agg(F.count("*").alias("times")))
    often = stored(_recurs(seen, ["template", "leaf"], least_documents, own_share))

    # What recurs as it stands needs no pattern, and a leaf of short lines has no fields.
    rest = seen.join(often, ["template", "leaf"], "left_anti").where("leaf <> template")
    busy = stored(_recurs(rest, ["leaf"], least_documents, own_share))
    rest = stored(rest.join(busy, "leaf"))
    each = docs.where("text is not null").select(F.explode(_masked(F.col("text"))).alias("masked"))
    each = each.withColumn("leaf", _leaf(F.col("masked"), depth, least_tokens)).join(busy, "leaf").distinct()
    texts = stored(each.withColumn("template", F.xxhash64("masked")).join(rest.select("leaf", "template").distinct(), ["leaf", "template"]))
    tokens = texts.select("leaf", "template", F.posexplode(F.split("masked", " ")).alias("place", "token"))
    constant = _recurs(tokens.join(rest, ["leaf", "template"]), ["leaf", "place", "token"], least_documents, own_share)
    # A pattern is named by its marks, joined by exclusive or: so one more field is one step, not another list of tokens.
    mark, field = F.xxhash64("place", F.coalesce("constant", F.lit(FIELD))), F.xxhash64("place", F.lit(FIELD))
    swap = F.when(F.col("constant").isNotNull() & (F.col("place") >= depth), mark.bitwiseXOR(field))
    named = tokens.join(constant.withColumn("constant", F.col("token")), ["leaf", "place", "token"], "left").groupBy("leaf", "template").agg(
        F.bit_xor(mark).alias("name"), F.collect_list(swap).alias("swaps"), F.count_if(F.col("constant").isNull()).alias("fields"), F.count("*").alias("size")
    )
    room = F.floor((1 - least_constant) * F.col("size")) - F.col("fields")
    others = F.when(room > 0, F.transform("swaps", lambda swap: F.col("name").bitwiseXOR(swap))).otherwise(F.array())
    patterns = named.where(room >= 0).select("leaf", "template", F.explode(F.concat(F.array("name"), others)).alias("pattern"))
    patterns = stored(patterns)
    alike = _recurs(patterns.join(rest, ["leaf", "template"]), ["leaf", "pattern"], least_documents, own_share)
    return often.unionByName(patterns.join(alike, ["leaf", "pattern"]).select("template", "leaf")).distinct()


def without_recurring_lines(docs: DataFrame, depth: int = 4, least_tokens: int = 3, **limits: float) -> DataFrame:
    """``docs`` with ``text`` stripped of recurring lines, and ``dropped_lines``, their number.

    Every row stays, even if no line of it does. Other lines are left as they are. A null or
    empty text has no lines to drop. A column ``dropped_lines`` that exists is replaced.
    """
    checkpoint_dir(docs.sparkSession)
    parsed = stored(_parsed(docs, depth, least_tokens))
    dropped = stored(recurring_lines(docs, parsed, depth, least_tokens, **limits))
    found = parsed.select("id", "digest", F.posexplode("lines").alias("place", "line")).select("id", "digest", "place", "line.template", "line.leaf")
    places = found.where("leaf is not null").join(dropped, ["template", "leaf"]).groupBy("id", "digest").agg(F.sort_array(F.collect_set("place")).alias("places"))
    # The input's columns stay inside a struct, so that their names cannot clash with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("doc_id").alias("own"), F.xxhash64("text").alias("text_digest"))
    joined = rows.join(places, F.col("own").eqNullSafe(F.col("id")) & (F.col("text_digest") == F.col("digest")), "left")
    # The lines between two dropped ones are a slice; before the first and after the last as well.
    lines = F.split("doc.text", "\n")
    bounds, ends = F.concat(F.array(F.lit(-1)), "places"), F.concat("places", F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(bounds, ends, lambda start, end: F.slice(lines, start + 2, end - start - 1)))
    text = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    columns = [text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "dropped_lines"]
    return joined.select(*columns, F.coalesce(F.size("places"), F.lit(0)).alias("dropped_lines"))
