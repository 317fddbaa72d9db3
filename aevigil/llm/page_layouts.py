"""Labelled pages to learn from: made-up layouts of the kinds that web pages have.

Each page has one main text in a container of some kind, with other blocks
before it, after it and sometimes inside it. The words are filler; what the
pages teach is how blocks are nested, named, filled and linked.
"""

from __future__ import annotations

import random

from aevigil.llm.page_trees import LABEL

# Opening tags of containers of a main text.
CONTAINERS = (
    '<article>', '<article class="post">', '<main>', '<main id="main">', '<main role="main">', '<div class="content">', '<div id="content">',
    '<div class="article-body">', '<div class="entry-content">', '<div class="post-body">', '<div class="story">', '<section class="text">',
    '<div itemprop="articleBody" class="page-text">', '<section id="article">', '<div>', '<td>',
)

# Names that pages give to blocks beside their main text.
OTHER_NAMES = (
    "ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "sidebar", "widget", "related", "recommended", "popular", "trending",
    "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc", "header", "masthead", "topbar", "footer", "copyright", "legal",
    "cookie", "consent", "gdpr", "notice", "alert", "popup", "modal", "overlay", "paywall", "newsletter", "subscribe", "signup", "login", "search", "form",
    "share", "social", "tags", "comments", "comment", "disqus", "replies", "reply", "respond", "discussion",
)

# Elements that by their own name hold no main text.
OTHER_TAGS = ("nav", "aside", "footer", "header", "form", "noscript", "dialog", "button", "select")

SYLLABLES = ("ba", "ne", "ri", "to", "lu", "sha", "men", "ti", "on", "er", "ly", "va", "qui", "dor", "es")


class LayoutWriter:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def text(self, fewest: int, most: int) -> str:
        words = ("".join(self.random.choices(SYLLABLES, k=self.random.randint(1, 4))) for _ in range(self.random.randint(fewest, most)))
        return " ".join(words).capitalize() + self.random.choice([".", ".", "", "!"])

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.text(1, 3)}</a>' for i in range(self.random.randint(2, 9))]
        return self.random.choice(["<ul><li>" + "</li><li>".join(items) + "</li></ul>", " | ".join(items), "<p>" + "</p><p>".join(items) + "</p>"])

    def filling(self) -> str:
        """What blocks beside the main text hold: links, lines, whole paragraphs or fields."""
        return self.random.choice(
            [
                self.links,
                lambda: self.text(3, 25),
                lambda: f"<p>{self.text(5, 60)}</p>" * self.random.randint(1, 4),
                lambda: f"<h3>{self.text(1, 4)}</h3>{self.links()}",
                lambda: f"<div><b>{self.text(1, 2)}</b><p>{self.text(3, 50)}</p></div>" * self.random.randint(1, 5),
                lambda: f'<label>{self.text(1, 3)}</label><input name="x"><button>{self.text(1, 2)}</button>',
            ]
        )()

    def other(self) -> str:
        if self.random.random() < 0.4:
            tag, name = self.random.choice(OTHER_TAGS), ""
        else:
            tag, name = self.random.choice(["div", "div", "section", "aside", "ul", "p"]), self.random.choice(OTHER_NAMES)
        attribute = self.random.choice(["class", "id"])
        return f'<{tag} {LABEL}="0"' + (f' {attribute}="{name}"' if name else "") + f">{self.filling()}</{tag}>"

    def main_block(self) -> str:
        return self.random.choice(
            [
                *[lambda: f"<p>{self.text(1, 120)}</p>"] * 6,
                lambda: f"<p>{self.text(1, 8)}</p>",
                lambda: f"<p><b>{self.text(3, 12)}<br>",
                lambda: f"<h2>{self.text(1, 9)}</h2>",
                lambda: f"<blockquote><p>{self.text(5, 40)}</p></blockquote>",
                lambda: "<ul>" + "".join(f"<li>{self.text(2, 20)}</li>" for _ in range(4)) + "</ul>",
                lambda: f'<p>{self.text(5, 40)} <a href="/a">{self.text(1, 4)}</a> {self.text(5, 40)}</p>',
                lambda: f"<div><p>{self.text(10, 80)}</p></div>",
                lambda: f"<pre>{self.text(5, 40)}</pre>",
                lambda: f"<figure><figcaption>{self.text(4, 15)}</figcaption></figure>",
                lambda: f"<table><tr><td>{self.text(1, 5)}</td><td>{self.text(1, 5)}</td></tr></table>",
            ]
        )()

    def page(self) -> str:
        container = self.random.choice(CONTAINERS)
        tag = container[1:-1].split()[0]
        blocks = [self.main_block() for _ in range(self.random.choice([1, 2, 4, 8, 16]))]
        if self.random.random() < 0.8:
            heading = f"<h1>{self.text(2, 12)}</h1>"
            blocks.insert(0, f"<header>{heading}</header>" if self.random.random() < 0.1 else heading)
        for _ in range(self.random.choice([0, 0, 0, 1, 2])):
            blocks.insert(self.random.randint(0, len(blocks)), self.other())
        main = f'{container[:-1]} {LABEL}="1">' + "".join(blocks) + f"</{tag}>"
        if tag == "td":
            main = f"<table><tr>{main}</tr></table>"
        before, after = ("".join(self.other() for _ in range(self.random.randint(0, 3))) for _ in range(2))
        body = before + main + after
        if self.random.random() < 0.4:
            body = f'<div class="{self.random.choice(["wrapper", "container", "page", "site", "row"])}">{body}</div>'
        title = f"<head><title>{self.text(2, 10)}</title><style>p{{}}</style></head>"
        return f"<!DOCTYPE html><html>{title}<body>{body}</body></html>"


def labelled_pages(count: int = 800, seed: int = 1) -> list[str]:
    """Pages whose blocks are marked as main text or not."""
    writer = LayoutWriter(seed)
    return [writer.page() for _ in range(count)]
