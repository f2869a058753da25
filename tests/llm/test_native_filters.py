"""URL rules and trees, and recurring lines, on small rows made up for the test."""

from __future__ import annotations

from platewise.llm import url_filter
from platewise.llm.line_templates import without_recurring_lines
from platewise.llm.url_filter import Rule

RULES = [Rule("net", "/", "block"), Rule("a.net", "/en/", "allow")]


def test_url_verdicts(spark):
    good = [f"https://site{chr(97 + i % 26)}.org/page/{i}" for i in range(200)]
    bad = [f"https://win-{chr(97 + i % 26)}-now.org/x/{i}" for i in range(200)]
    labelled = spark.createDataFrame([(u, 0) for u in good] + [(u, 1) for u in bad] + [(None, 1), ("x", None)], "url string, bad int")
    model = url_filter.train(labelled)
    pages = [(1, "HTTP://B.A.NET/en/x?q#f"), (2, "http://a.net/de"), (3, "http://a.net"), (4, "https://get-rich-now.org/x/5"), (5, "https://sitex.org/page/7"),
             (6, None), (7, "no scheme"), (8, "x://É.NET/\n/a?"), (8, "x://É.NET/\n/a?"), (9, "http://xa.net/en/")]
    df = spark.createDataFrame(pages, "page_id long, url string").selectExpr("*", "'k' as rule", "1 as features")
    rows = url_filter.judge(df, RULES, model).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == len(pages)
    assert got[1] == ("b.a.net", "/en/x", "a.net/en/", "allow") and got[2] == ("a.net", "/de", "net/", "block")
    assert got[3][:3] == ("a.net", "", None) and got[4][2:] == (None, "block") and got[5][2:] == (None, "allow")
    assert got[6][:3] == got[7][:3] == ("", "", None) and got[8] == ("É.net", "/\n/a", "net/", "block") and got[9][2] == "net/"
    empty = url_filter.train(labelled.limit(0))
    assert {r.verdict for r in url_filter.judge(df.where("page_id = 4"), RULES, empty).collect()} == {"allow"}
    assert url_filter.judge(df.limit(0), RULES, model).count() == 0


def test_suffixes_outside_the_sample(spark):
    labelled = spark.createDataFrame([(f"https://a{i}.s{i}/", i % 2) for i in range(40)], "url string, bad int")
    model = url_filter.train(labelled, sample_rows=1)
    assert {r.suffix: round(r.f_suffix_bad, 3) for r in model.suffixes.collect()} == {f"s{i}": round((i % 2 + 1) / 3, 3) for i in range(40)}
    unknown = url_filter._vectors(url_filter._features(spark.createDataFrame([("https://a.new/",)], "url string")), model.suffixes).first()
    assert (unknown.f_suffix_count, unknown.f_suffix_bad) == (0.0, 0.5)


def test_recurring_lines(spark):
    own = lambda i: " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(6))
    footer = lambda i: f"Last changed on {i}/3/2020 by author {chr(97 + i)}x of the site"
    docs = [(i, f"{own(i)}\n{footer(i)}\n\n{own(i + 30)}", "k") for i in range(20)]
    copied = "\n".join(own(300 + k) for k in range(5))
    docs += [(100 + i, copied, "k") for i in range(40)] + [(1, docs[1][1], "k"), (None, footer(3), "k"), (201, None, "k"), (202, "", None), (203, "ok", "k")]
    df = spark.createDataFrame(docs, "doc_id long, text string, leaf string")
    rows = without_recurring_lines(df).collect()
    assert len(rows) == len(docs) and rows[0].__fields__ == ["doc_id", "text", "leaf", "dropped_lines"]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in rows}
    assert all(got[i] == (f"{own(i)}\n\n{own(i + 30)}", 1) for i in range(20))
    assert all(got[100 + i] == (copied, 0) for i in range(40))
    assert got[None] == ("", 1) and got[201] == (None, 0) and got[202] == ("", 0) and got[203] == ("ok", 0)
    assert without_recurring_lines(df.limit(0)).count() == 0


def _prose(i: int, words: int = 8) -> str:
    return " ".join("".join(chr(97 + (i * 7919 + k * 104729) // 26**p % 26) for p in range(5)) for k in range(words))


def _stripped(spark, texts: list[str]) -> list[str]:
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in without_recurring_lines(df).orderBy("doc_id").collect()]


def test_blocks_of_recurring_lines(spark):
    block = [_prose(9000 + k) for k in range(10)]
    own = ["\n".join(_prose(10 * i + k) for k in range(3)) for i in range(40)]
    copied = f"{_prose(5000)}\n{_prose(5001)}\n{block[0]}"
    got = _stripped(spark, ["\n".join([*block, o]) for o in own] + [copied] * 100)
    assert got[:40] == own and set(got[40:]) == {f"{_prose(5000)}\n{_prose(5001)}"}


def test_fields_and_blanks(spark):
    """Tickets made up for the test."""
    own = [_prose(i, 12) for i in range(30)]
    tickets = [f"Ticket {chr(97 + i % 26)}{i}f was{' ' * (1 + i % 3)}closed\tby the desk" for i in range(30)]
    numbers = [f"{i}.5 {i + 1}" for i in range(30)]
    assert _stripped(spark, [f"{o}\n{t}\n{n}" for o, t, n in zip(own, tickets, numbers)]) == [f"{o}\n{n}" for o, n in zip(own, numbers)]


def test_notices_that_share_a_leaf(spark):
    own = [_prose(i, 12) for i in range(90)]
    notices = [f"Please note that all {_prose(7000 + k, 5)}" for k in range(6)]
    assert _stripped(spark, [f"{o}\n{notices[i % 6]}" for i, o in enumerate(own)]) == own


def test_short_lines(spark):
    own = [_prose(i, 12) for i in range(30)]
    assert _stripped(spark, [f"Menu\n{o}\nRead more\nHome\tNews\tHelp\n\u7248\u6743\u6240\u6709" for o in own]) == own
    dated = [f"{o}\n{chr(0x4e00 + i)}{chr(0x5e00 + i)}2020\u5e74" for i, o in enumerate(own)]
    assert _stripped(spark, dated) == dated


def test_pages_with_little_text_of_their_own(spark):
    """Pages of one site and changed copies of one text, made up for the test."""
    notices = [_prose(8000 + k) for k in range(10)]
    own = [_prose(i, 6) for i in range(200)]
    words = " ".join(_prose(6000 + k, 9) + "." for k in range(12)).split(" ")
    text = lambda: "\n".join(" ".join(words[i : i + 27]) for i in range(0, len(words), 27))
    changed = []
    for i in range(150):
        words[i % 100], before = f"other{i}", words[i % 100]
        changed.append(text())
        words[i % 100] = before
    assert _stripped(spark, ["\n".join([*notices[:5], o, *notices[5:]]) for o in own] + changed) == own + changed


def test_fields_without_digits_in_a_busy_leaf(spark):
    """Two templates whose lines are few beside other ones with the same beginning."""
    own = [_prose(i, 12) for i in range(200)]
    name = lambda i: _prose(3000 + i, 1)
    lines = [f"Written for you by {name(i % 7)} in {name(20 + i)} on our pages" for i in range(20)]
    lines += [f"Written for you by {_prose(4000 + i, 6)}" for i in range(180)]
    assert _stripped(spark, [f"{o}\n{line}" for o, line in zip(own, lines)]) == own[:20] + [f"{o}\n{line}" for o, line in zip(own[20:], lines[20:])]


def test_clashing_names(spark):
    docs = spark.createDataFrame([(i, f"{_prose(i)}\nfooter of the site", i, "x", "y") for i in range(12)], "doc_id long, text string, id long, places string, `a.b` string")
    got = without_recurring_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, _prose(i), i, "x", "y", 1) for i in range(12)]
