"""HTML pages as trees of blocks with the text each block holds itself."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np

# Elements that lie within a line of text and so don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup"
    " time tt u var wbr".split()
)
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as such.
UNSEEN = frozenset(["script", "style", "template"])
# Elements that end an open one of these names, unless a list or table began in between.
ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
HOLDERS = frozenset(["ul", "ol", "dl", "table", "select"])
#: Attribute by which a labelled page marks a block, and with it all blocks inside, as main text (1) or not (0).
LABEL = "data-label"


@lru_cache(maxsize=1 << 16)
def block_words(tag: str, attributes: tuple) -> tuple[str, ...]:
    """The block's tag and the words of the attributes that name its purpose."""
    named = " ".join(v for k, v in attributes if v and k in ("class", "id", "role"))
    return (f"<{tag}>", *sorted(set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower()))))


class PageParser(HTMLParser):
    """Collects the blocks of one page after the other.

    ``parents``, ``words`` and ``labels`` have one entry per block, in page
    order; a page's first block is its own parent. ``texts`` holds the runs of
    text as (block, text, characters in links), white space made single spaces.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents: list[int] = []
        self.words: list[tuple[str, ...]] = []
        self.labels: list[int] = []
        self.texts: list[tuple[int, str, int]] = []

    def add_page(self, html: str) -> None:
        self.reset()
        self.open = [("", len(self.parents))]
        self.parents.append(len(self.parents))
        self.words.append(("<page>",))
        self.labels.append(0)
        self.line, self.linked, self.in_link, self.unseen = [], 0, False, 0
        self.feed(html)
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        if self.line:
            text = " ".join("".join(self.line).split())
            if text:
                self.texts.append((self.open[-1][1], text, self.linked))
            self.line, self.linked = [], 0

    def _close_to(self, names: set[str], stop: frozenset[str] = frozenset()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name in names:
                del self.open[depth:]
                return
            if name in stop:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.in_link = self.in_link or tag == "a"
            return
        if tag == "br":
            self.line.append(" ")
            return
        self._end_line()
        if tag in VOID:
            return
        if self.open[-1][0] == "p":
            self.open.pop()
        if tag in ENDS:
            self._close_to(ENDS[tag], HOLDERS)
        parent, number = self.open[-1][1], len(self.parents)
        self.open.append((tag, number))
        self.parents.append(parent)
        self.words.append(block_words(tag, tuple(attrs)))
        self.labels.append(next((int(v) for k, v in attrs if k == LABEL), self.labels[parent]))
        self.unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link = self.in_link and tag != "a"
            return
        self._end_line()
        self.in_link = False
        self._close_to({tag})
        if tag in UNSEEN:
            self.unseen = 0

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.line.append(data)
            self.linked += len(data) if self.in_link else 0

    def depth_levels(self) -> list[np.ndarray]:
        """The blocks at each depth below the pages, outermost first."""
        depths: list[int] = []
        for number, parent in enumerate(self.parents):
            depths.append(0 if parent == number else depths[parent] + 1)
        order = np.argsort(depths, kind="stable")
        return np.split(order, np.cumsum(np.bincount(depths))[:-1]) if depths else []
