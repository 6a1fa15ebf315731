import time

import pytest

from statframe.llm.layouts import Layouts
from statframe.llm.main_text import decode, describe, extract_main_text, join_text, page_model, parse

# a made-up page with an open tag, a script that looks like markup, and character references
PAGE = """<!DOCTYPE html><html><head><title>Site: Title</title><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- ad > --><div class="ad">Buy now.</div>
<article><h1>A  title</h1><p><b>First&nbsp;&amp; <i>sec</i>ond<br>line.
<p>Next one, with a <a href="x>y">link</a> in the middle of a longer sentence.</p></article>
<div class="comments"><p>I disagree with every word of this.</p></div><footer>&copy; Site</footer></body></html>"""


def test_text_of_a_page_without_what_surrounds_it(spark):
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "just &lt;text&gt;\n here", "x"), (None, PAGE, "x"), (5, "<p", "x"), (6, "<b>" * 999, "x")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert found[1] == found[None] == "A title First & second line. Next one, with a link in the middle of a longer sentence."
    assert (found[2], found[3], found[4]) == ("", "", "just <text> here")
    assert len(found) == len(rows)


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("</head><body>", ""),
        ("</head><body>", "<body>"),
        ("<article>", '<svg class="a>b" width="1"/><article>'),
        ("<article>", "<article><svg><path d='M0'/><title>Icon</title></svg>"),
        ("<article>", "<svg><g><path d='M0'><text>Icon</text><article>"),
        ("<article>", "<svg/><article><svg><foreignObject><p>Icon</p></foreignObject></svg>"),
    ],
)
def test_missing_ends_of_head_and_drawings_lose_no_text(old, new):
    def texts(page):
        return " ".join("".join(text for _, text in parse(page)[1]).split())

    assert old in PAGE
    assert texts(PAGE.replace(old, new)) == texts(PAGE)


def test_article_after_an_open_head_and_an_empty_drawing(spark):
    page = PAGE.replace("</head><body>", "").replace("<article>", '<svg width="1"/><article>')
    found = extract_main_text(spark.createDataFrame([(1, page), (2, PAGE)], "page_id long, html string")).collect()
    assert found[0].text == found[1].text != ""


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_new_layouts():
    trees, names = page_model()
    source, right = Layouts(99), 0
    for _ in range(150):
        nodes, runs = parse(source.page())
        state: list[int] = []
        for node in nodes:
            above = state[node.parent] if state else 0
            state.append(2 if above == 2 or node.mark < 0 else 1 if above == 1 or node.mark > 0 else 0)
        kept = decode(nodes, trees.decide(describe(nodes, names)))
        right += join_text(runs, kept) == join_text(runs, [s == 1 for s in state])
        on_path = [(kept[n.parent], kept[i]) for i, n in enumerate(nodes) if i]
        assert len(on_path) == len(nodes) - 1
    assert right >= 127


@pytest.mark.parametrize("odds", [[-1, 2, -3, 5], [1, 1, 1, 1], [-1, -1, -1, -1]])
def test_main_text_never_starts_twice_on_a_path(odds):
    import numpy as np

    nodes, _ = parse("<div><div><div>x</div></div></div>")
    kept = decode(nodes, np.array(odds, dtype=float))
    assert sum(b and not a for a, b in zip([False, *kept], kept, strict=False)) <= 1


@pytest.mark.parametrize("part", ["<b ", "<b", '<a "', "<!", "<svg><desc>", "<b>|</i>", "<i><div>|<b>|</i>", "<p>|<b>|<hr>"])
def test_time_grows_with_the_length_of_broken_markup(part):
    """Made-up pages of tags that never end; reading each tag again from every other one would take minutes."""
    first, *repeated = part.split("|") if "|" in part else ("", part)
    start = time.process_time()
    parse(first + "".join(tag * 60_000 for tag in repeated))
    assert time.process_time() - start < 10


def test_inline_elements_end_inside_their_block_only():
    nodes, runs = parse("<a>one<div>two</a>three</div>four</a>five")
    assert [text for _, text in runs] == ["one", "two", "three", "four", "five"]
    assert (nodes[0].links, nodes[1].links) == (7, 8)
