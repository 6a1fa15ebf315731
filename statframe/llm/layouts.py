"""Labelled web pages to learn page structure from, made up by a seeded generator.

Real pages carry no marks for their main text, so pages are drawn from common layouts: an
article in one of several containers, surrounded (and now and then interrupted) by menus,
headers, sidebars, notices, adverts, forms, comments and footers.  The words are invented.
The attribute ``data-main`` marks the article and ``data-other`` what doesn't belong to it.
"""

from __future__ import annotations

import random

MAIN = [
    "<article {}>", "<main {}>", '<div class="content" {}>', '<div class="post-content" {}>', '<div id="main-content" {}>',
    '<div class="entry-content" {}>', '<section class="article-body" {}>', '<div class="story text" {}>', '<div class="article" {}>',
    '<article class="post" {}>', "<div {}>",
]
MENUS = ["<nav {}>", '<ul class="menu" {}>', '<div class="nav navbar" {}>', '<div class="breadcrumb" {}>', '<ul id="navigation" {}>', '<div class="tags related" {}>']
HEADERS = ["<header {}>", '<div class="header" {}>', '<div id="masthead" {}>', '<div class="site-header banner" {}>']
FOOTERS = ["<footer {}>", '<div class="footer" {}>', '<div id="site-footer" {}>', '<div class="copyright legal" {}>']
ASIDES = [
    "<aside {}>", '<div class="sidebar" {}>', '<div class="widget" {}>', '<div class="ad" {}>', '<div class="ads advert" {}>',
    '<div class="sponsored promo" {}>', '<div class="cookie-notice" {}>', '<div class="notice alert" {}>', '<div id="consent-banner" {}>',
    '<div class="newsletter subscribe" {}>', '<div class="share social" {}>', '<div class="related-posts" {}>', '<div class="popup modal" {}>',
]
COMMENTS = ['<div class="comments" {}>', '<section id="comments" {}>', '<ol class="comment-list" {}>', '<div class="replies discussion" {}>']
SYLLABLES = "ka lo mi ter san bel or un vi del pra so ne gul fa ri".split()


class Layouts:
    """A seeded source of labelled pages."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        pick = self.rng.choice
        found = ["".join(pick(SYLLABLES) for _ in range(pick((1, 2, 2, 3)))) for _ in range(self.rng.randint(low, high))]
        return " ".join(w + pick(("", "", "", "", "", ",", ".")) for w in found).capitalize() + pick((".", "", "."))

    def inside(self, opening: str, mark: str, content: str) -> str:
        return f"{opening.format(mark)}{content}</{opening[1:].split()[0].rstrip('>')}>"

    def links(self) -> str:
        return "".join(f'<li><a href="/x">{self.words(1, 3)}</a></li>' for _ in range(self.rng.randint(2, 9)))

    def other(self) -> str:
        """One part of a page that isn't main text."""
        pick, kind = self.rng.choice, self.rng.randrange(7)
        mark = "data-other"
        if kind == 0:
            return self.inside(pick(MENUS), mark, f"<ul>{self.links()}</ul>")
        if kind == 1:
            return self.inside(pick(HEADERS), mark, pick((f"<h1>{self.words(1, 4)}</h1>", f"<p>{self.words(2, 9)}</p>", self.words(2, 5))))
        if kind == 2:
            return self.inside(pick(FOOTERS), mark, pick((self.words(3, 20), f"<p>{self.words(3, 30)}</p>", f"<ul>{self.links()}</ul>")))
        if kind == 3:
            return f'<form {mark}><label>{self.words(1, 4)}</label><input name="q"><button>{self.words(1, 2)}</button></form>'
        if kind == 4:
            remarks = "".join(f'<div class="comment"><b>{self.words(1, 2)}</b><p>{self.words(3, 60)}</p></div>' for _ in range(self.rng.randint(1, 5)))
            return self.inside(pick(COMMENTS), mark, f"<h3>{self.words(1, 3)}</h3>{remarks}")
        text = pick((self.words(2, 40), f"<p>{self.words(3, 50)}</p>", f"<h3>{self.words(1, 4)}</h3><p>{self.words(4, 60)}</p>"))
        return self.inside(pick(ASIDES), mark, text)

    def block(self) -> str:
        """One block of an article."""
        pick, kind = self.rng.choice, self.rng.randrange(14)
        if kind == 0:
            return f"<h2>{self.words(1, 8)}</h2>"
        if kind == 1:
            return f"<ul>{''.join(f'<li>{self.words(1, 20)}</li>' for _ in range(self.rng.randint(2, 6)))}</ul>"
        if kind == 2:
            return f"<blockquote><p>{self.words(5, 40)}</p></blockquote>"
        if kind == 3:
            return f"<table><tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr></table>"
        if kind == 4:
            return f'<div class="{pick(("text", "paragraph", "section"))}"><p>{self.words(10, 80)}</p></div>'
        if kind == 5:
            return f'<p>{self.words(4, 30)} <a href="/y">{self.words(1, 3)}</a> {self.words(4, 30)}</p>'
        if kind == 6:
            return f"<p><b>{self.words(1, 30)}<br>"  # left open, as often seen
        return f"<p>{self.words(1, pick((4, 40, 150)))}</p>"

    def page(self) -> str:
        """A whole page."""
        rng = self.rng
        blocks = [f"<h1>{self.words(1, 12)}</h1>"] * (rng.random() < 0.8) + [self.block() for _ in range(rng.choice((1, 2, 4, 8, 14)))]
        if rng.random() < 0.3:
            blocks.insert(rng.randint(0, len(blocks)), self.other())
        main = self.inside(rng.choice(MAIN), "data-main", "".join(blocks))
        before, after = ("".join(self.other() for _ in range(rng.randint(0, 4))) for _ in range(2))
        body = f"{before}{main}{after}"
        for _ in range(rng.randrange(3)):
            body = f'<div class="{rng.choice(("wrapper", "container", "page", "row", "layout"))}">{body}</div>'
        return f"<html><head><title>{self.words(1, 9)}</title></head><body>{body}</body></html>"
