"""Main text extraction, on pages made up for the test."""

from __future__ import annotations

import random

import pytest

from platewise.llm.main_text import ARTICLE, FURNITURE, OPEN, blocks, extract


@pytest.mark.parametrize("page, want", [
    (None, []),
    ("plain &lt;b&gt;&nbsp; text &am", [(OPEN, "plain <b> text &am")]),
    ("<!-- <p>no</p> --><script>if (a<b) '</p>'</script><STYLE>p{}</STYLE >a<b>b</b>c", [(OPEN, "abc")]),
    ("<nav><ul><li>A<li>B</ul></nav><article><header>top</header><h1>T</h1><p><b>x <i>y<br><p>z\n\t z</article><footer>f", [
        (FURNITURE, "A"), (FURNITURE, "B"), (FURNITURE, "top"), (ARTICLE, "T"), (ARTICLE, "x y"), (ARTICLE, "z z"), (FURNITURE, "f")]),
    ("<body class='menu'><div class='side-bar ad'>ad<p>ad</div>text<p class=notice>n<p>more</p></nav>end", [
        (FURNITURE, "ad"), (FURNITURE, "ad"), (OPEN, "text"), (FURNITURE, "n"), (OPEN, "more"), (OPEN, "end")]),
    ("<p title='a > b'>in</p><div/>x<unclosed", [(OPEN, "in"), (OPEN, "x<unclosed")]),
    ("<head><title>t</title></head><a href=/x>link</a> <span class=ad>buy</span> on", [(OPEN, "link"), (FURNITURE, "buy"), (OPEN, "on")]),
])
def test_blocks(page, want):
    assert list(blocks(page)) == want


def _plain(pages, run=8):
    """Main texts, with every shared run looked up in every other page."""
    cut = {h: [(role, w) for role, text in blocks(h) for w in text.split(" ")] for _, h in pages}
    streams = {h: [w for role, w in words if role != ARTICLE] for h, words in cut.items()}
    runs = {h: [tuple(s[i : i + run]) for i in range(len(s) - run + 1)] for h, s in streams.items()}
    for host, page in pages:
        others = {r for other, h in pages if other == host and h != page for r in runs[h]}
        covered = {i + k for i, r in enumerate(runs[page]) if r in others for k in range(run)}
        place, out = 0, []
        for role, word in cut[page]:
            if role == ARTICLE or role == OPEN and place not in covered:
                out.append(word)
            place += role != ARTICLE
        yield " ".join(out)


def test_same_as_looking_up_every_run(spark):
    rng = random.Random(8)
    say = lambda n: " ".join(rng.choice(["uno", "dos", "tres", "&amp;", "é"]) for _ in range(n))
    menu, legal, story = say(12), say(30), say(40)
    make = [
        lambda: f"<div>{menu}</div><div>{say(rng.randrange(60))}</div><div>{legal}</div>",
        lambda: f"<div>{menu} {say(3)}</div><article>{story}</article><p>{legal[:50]}",
        lambda: f"<footer>{legal}</footer>{say(5)} {menu}",
    ]
    pages = [(rng.choice(["a.org", "b.org"]), rng.choice(make)()) for _ in range(60)] + [("c.org", f"<div>{menu}</div>")]
    pages += pages[:5]
    rows = [(i, f"http://{host.upper()}/x?y", page, "old") for i, (host, page) in enumerate(pages)]
    table = spark.createDataFrame(rows, "page long, url string, html string, text string").repartition(7)
    got = {r.page: r.text for r in extract(table).collect()}
    assert got == dict(enumerate(_plain(pages)))


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, None, None), (2, None, ""), (3, "x", "<p>a</p>"), (3, "x", "<p>a</p>"), (4, "x", "word " * 300_000)], "page_id long, url string, html string")
    got = sorted((r.page_id, len(r.text)) for r in extract(table).collect())
    assert got == [(1, 0), (2, 0), (3, 1), (3, 1), (4, 1_499_999)]
    assert extract(table.limit(0)).count() == 0
