"""Decoding staged payload text with built-in expressions.

Payloads arrive in two forms: standard JSON, and Python literal text (single-quoted
strings, ``None``, ``True``, ``False``, bare ``nan``), as an earlier loader wrote them.
Both are read inside the JVM. A payload without bare words parses directly with
``from_json`` (single-quoted strings allowed). The few others are first rewritten into
standard JSON: the text is split into string literals, bare words and everything else;
single-quoted strings are re-quoted, bare words are mapped to their JSON spelling, and
the pieces are joined again. A payload that does not parse is marked undecodable
rather than failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A string literal in either quote style, a bare word, or a run of anything else.
TOKEN_PATTERN = (
    r"(?s)'(?:[^'\\]++|\\.)*+'"
    r'|"(?:[^"\\]++|\\.)*+"'
    r"|[A-Za-z_]+"
    r"|[^'\"A-Za-z_]+"
)

# Bare words of each form, and their standard JSON spelling.
LITERAL_WORDS = {"None": "null", "True": "true", "False": "false", "nan": "null"}
JSON_WORDS = {"null": "null", "true": "true", "false": "false", "NaN": "null"}

CORRUPT = "_corrupt_record"

FORM_JSON = "json"
FORM_LITERAL = "literal"
FORM_UNDECODABLE = "undecodable"


def _word_map(token: Column) -> Column:
    mapped = None
    for word, json_word in {**LITERAL_WORDS, **JSON_WORDS}.items():
        cond = token == F.lit(word)
        mapped = F.when(cond, F.lit(json_word)) if mapped is None else mapped.when(cond, F.lit(json_word))
    return mapped.otherwise(token)


def _hex_escapes(text: Column) -> Column:
    # A \xNN escape that is not itself preceded by an escaped backslash becomes \u00NN.
    return F.regexp_replace(text, r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")


def _requote(token: Column) -> Column:
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    inner = F.regexp_replace(inner, r"\\'", "'")
    inner = F.regexp_replace(inner, '"', r'\\"')
    return F.concat(F.lit('"'), _hex_escapes(inner), F.lit('"'))


def _convert_token(token: Column) -> Column:
    return (
        F.when(token.startswith("'"), _requote(token))
        .when(token.startswith('"'), _hex_escapes(token))
        .when(token.rlike("^[A-Za-z_]+$"), _word_map(token))
        .otherwise(token)
    )


def tokens(text: Column) -> Column:
    """The payload split into string literals, bare words and other runs."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def standard_json(toks: Column) -> Column:
    """Join converted tokens back into standard JSON text."""
    return F.array_join(F.transform(toks, _convert_token), "")


def _any_word(toks: Column, words) -> Column:
    return F.exists(toks, lambda t: t.isin(*words))


def payload_form(text: Column, toks: Column, parsed_ok: Column) -> Column:
    """'json', 'literal' or 'undecodable' for one payload.

    JSON uses only double-quoted strings and JSON words (NaN allowed); a Python literal
    uses Python words (bare nan allowed) and may quote strings either way. A payload
    mixing both vocabularies, or whose text is not covered by tokens, or that does not
    parse, is undecodable.
    """
    complete = F.length(F.array_join(toks, "")) == F.length(text)
    has_single = F.exists(toks, lambda t: t.startswith("'"))
    py_words = _any_word(toks, ["None", "True", "False", "nan"])
    js_words = _any_word(toks, ["null", "true", "false", "NaN"])
    ok = complete & parsed_ok
    return (
        F.when(ok & ~has_single & ~py_words, F.lit(FORM_JSON))
        .when(ok & ~js_words, F.lit(FORM_LITERAL))
        .otherwise(F.lit(FORM_UNDECODABLE))
    )


def with_schema_and_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])


def parse_json(json_text: Column, schema: T.StructType, single_quotes: bool = False) -> Column:
    """``from_json`` with a corrupt-record field.

    With ``single_quotes`` the parser also reads single-quoted strings and their
    backslash escapes, which is how Python literal text quotes strings.
    """
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
    if single_quotes:
        opts.update({"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"})
    return F.from_json(json_text, with_schema_and_corrupt(schema), opts)


#: An object's end before something that cannot follow it inside a document. Texts within strings can look so too.
MORE_TEXT = r"\}\s*+[^,\]}]"
SPACES = " \t\n\x0b\f\r"


def _may_go_on(json_text: Column) -> Column:
    """Whether the text may have more after its first whole object. The last character is looked at alone: no search is needed."""
    return ~F.rtrim(json_text, F.lit(SPACES)).endswith("}") | json_text.rlike(MORE_TEXT)


def parses(json_text: Column, parsed: Column, single_quotes: bool = False) -> Column:
    """Whether the text is valid, also where a field has another type than the schema's.

    Such a field is null in ``parsed``. The parser stops after the first whole object. So texts that
    do not fit the schema, or may have more after that object, are read again, without a schema.
    """
    flag = str(single_quotes).lower()
    options = {"allowSingleQuotes": flag, "allowBackslashEscapingAnyCharacter": flag}
    # Inside a list the parser also meets what follows the first value.
    free = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), "variant", options)
    return parsed.isNotNull() & ((parsed[CORRUPT].isNull() & ~_may_go_on(json_text)) | free.isNotNull())


# A bare word of either vocabulary, or a \x escape, anywhere in the text. Payloads
# without one parse as they are; the rest are rewritten token by token first.
NEEDS_REWRITE = r"(?<![A-Za-z_])(?:None|True|False|nan|NaN|null|true|false)(?![A-Za-z_])|\\x"

# A single-quoted string that is not inside a double-quoted one (group 1).
_SINGLE_QUOTED = r"""(?s)"(?:[^"\\]++|\\.)*+"|('(?:[^'\\]++|\\.)*+')"""


def needs_rewrite(text: Column) -> Column:
    """Cheap substring tests first; the anchored pattern only for the rows they flag."""
    words = ["None", "True", "False", "nan", "NaN", "null", "true", "false", "\\x"]
    maybe = None
    for w in words:
        hit = text.contains(w)
        maybe = hit if maybe is None else (maybe | hit)
    return maybe & text.rlike(NEEDS_REWRITE)


def _has_single_quoted(text: Column) -> Column:
    return F.size(F.array_remove(F.regexp_extract_all(text, F.lit(_SINGLE_QUOTED), 1), "")) > 0


def computed_once(df, value: Column, name: str):
    """``df`` with the costly ``value`` as a column that is never computed twice for a row.

    Spark moves a filter below the columns that it reads by repeating their expressions in it.
    It does not do so with the output of a generator, here of one element for each row.
    """
    return df.select(*df.columns, F.explode(F.array(value)).alias(name))


def decode_columns(df, text_col: str, schema: T.StructType, prefix: str = "p"):
    """Add ``{prefix}_form``, ``{prefix}_json`` and the decoded struct ``{prefix}``.

    ``{prefix}`` is the parsed payload (null when undecodable); ``{prefix}_form`` is
    'json', 'literal' or 'undecodable'; ``{prefix}_json`` is standard JSON text (null
    when undecodable). Most payloads hold no bare word and parse directly, single
    quotes included; only the others are split into tokens and rewritten, so the
    costly path runs on few rows. Form and JSON text are computed only when selected.
    """
    text = F.col(text_col)
    slow = f"_{prefix}_slow"
    tok = f"_{prefix}_tok"
    raw = f"_{prefix}_raw"
    conv = f"_{prefix}_conv"
    ok = f"_{prefix}_ok"
    out = (
        df.withColumn(slow, needs_rewrite(text))
        .withColumn(tok, F.when(F.col(slow), tokens(text)))
        .withColumn(conv, F.when(F.col(slow), standard_json(F.col(tok))))
        .withColumn(raw, parse_json(F.coalesce(F.col(conv), text), schema, single_quotes=True))
    )
    parsed_ok = parses(F.coalesce(F.col(conv), text), F.col(raw), single_quotes=True)
    one_form = F.when(F.col(slow), payload_form(text, F.col(tok), F.lit(True)) != F.lit(FORM_UNDECODABLE)).otherwise(F.lit(True))
    out = computed_once(out, one_form & parsed_ok, ok)
    good = F.col(ok)
    slow_form = payload_form(text, F.col(tok), good)
    fast_form = F.when(good, F.when(_has_single_quoted(text), F.lit(FORM_LITERAL)).otherwise(F.lit(FORM_JSON))).otherwise(
        F.lit(FORM_UNDECODABLE)
    )
    fields = [F.col(f"{raw}.{f.name}").alias(f.name) for f in schema.fields]
    direct_json = F.to_json(F.from_json(text, "variant", {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}))
    return (
        out.withColumn(prefix, F.when(good, F.struct(*fields)))
        .withColumn(f"{prefix}_form", F.when(F.col(slow), slow_form).otherwise(fast_form))
        .withColumn(f"{prefix}_json", F.when(good, F.when(F.col(slow), F.col(conv)).otherwise(direct_json)))
        .drop(tok, raw, conv, slow, ok)
    )


def decode_strict_json(df, text_col: str, schema: T.StructType, prefix: str = "p"):
    """Parse text that must already be standard JSON (NaN allowed), such as outbox events.

    Adds ``{prefix}_ok`` and the struct ``{prefix}`` (null when the text does not parse).
    """
    raw = f"_{prefix}_raw"
    out = df.withColumn(raw, parse_json(F.col(text_col), schema))
    ok = f"{prefix}_ok"
    fields = [F.col(f"{raw}.{f.name}").alias(f.name) for f in schema.fields]
    return computed_once(out, parses(F.col(text_col), F.col(raw)), ok).withColumn(prefix, F.when(F.col(ok), F.struct(*fields))).drop(raw)


def to_decimal(text: Column, dtype: T.DecimalType) -> Column:
    """Payload number (written or quoted) as a decimal; other text gives null."""
    return F.trim(text).try_cast(dtype)


def to_int(text: Column) -> Column:
    """Payload integer (written or quoted digits) as an int; other text gives null."""
    return F.trim(text).try_cast(T.IntegerType())
