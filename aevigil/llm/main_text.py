"""Extracts the main text of web pages with a graphical model over the tree of their blocks.

Every block of a page is main text or not. What speaks for either is the
block's tag and names, how much text it holds and how much of it is links, and
what its parent and children are: a potential for each pair of parent and child
lets a clear block decide its unclear neighbours. Messages passed once up and
once down the tree give every block's exact probability, for all pages of a
batch at once, depth by depth. The weights are learned from labelled pages by
maximum likelihood, with the same messages giving the gradient.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevigil.llm.page_layouts import labelled_pages
from aevigil.llm.page_trees import PageParser
from aevigil.llm.word_arrays import text_blocks
from aevigil.sources.tables import read_table

# Classes of text length (powers of two) and of the share in links, each for a block's own text and for all within it.
LENGTHS, SHARES = 16, 5
MEASURES = 2 * (LENGTHS + SHARES)
ROUNDS, STEP, PENALTY = 300, 0.1, 1e-4


@dataclass(frozen=True)
class Trees:
    """The blocks of several pages: their parents, depth levels, and the measure classes each one is in."""

    parents: np.ndarray
    levels: list[np.ndarray]
    measures: np.ndarray

    @classmethod
    def of(cls, pages: PageParser) -> Trees:
        parents, levels = np.array(pages.parents, np.int64), pages.depth_levels()
        size = np.zeros((len(parents), 2))
        if pages.texts:
            block, text, linked = zip(*pages.texts)
            np.add.at(size, np.array(block), np.stack([[len(t) for t in text], linked], axis=1))
        within = size.copy()
        for level in reversed(levels[1:]):
            np.add.at(within, parents[level], within[level])
        classes = []
        for n, (length, linked) in enumerate((size.T, within.T)):
            start = n * (LENGTHS + SHARES)
            classes.append(start + np.minimum(np.ceil(np.log2(length + 1)), LENGTHS - 1))
            classes.append(start + LENGTHS + np.minimum((linked / np.maximum(length, 1) * SHARES), SHARES - 1))
        return cls(parents, levels, np.stack(classes, axis=1).astype(np.int64))


def pass_messages(own: np.ndarray, pair: np.ndarray, trees: Trees) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum-product over the trees, with every potential and message as log odds.

    ``own`` is each block's potential for main text; ``pair[p, c]`` the
    potential of a parent p with a child c. Returns each block's log odds, the
    odds from the block and those below it, and its parent's odds without it.
    """
    below, up = own.copy(), np.zeros_like(own)
    for level in reversed(trees.levels[1:]):
        b = below[level]
        up[level] = np.logaddexp(pair[1, 1] + b, pair[1, 0]) - np.logaddexp(pair[0, 1] + b, pair[0, 0])
        np.add.at(below, trees.parents[level], up[level])
    odds, above = below.copy(), np.zeros_like(own)
    for level in trees.levels[1:]:
        above[level] = a = odds[trees.parents[level]] - up[level]
        odds[level] += np.logaddexp(pair[1, 1] + a, pair[0, 1]) - np.logaddexp(pair[1, 0] + a, pair[0, 0])
    return odds, below, above


@dataclass
class MainTextModel:
    """Weights of words and measure classes, and the potentials of parent and child."""

    words: dict[str, float]
    measures: np.ndarray
    pair: np.ndarray

    @classmethod
    def fit(cls, pages: Sequence[str]) -> MainTextModel:
        """Learn from pages whose blocks are labelled by attribute (see ``page_trees.LABEL``)."""
        parser = PageParser()
        for html in pages:
            parser.add_page(html)
        trees, labels = Trees.of(parser), np.array(parser.labels, float)
        names = sorted({w for words in parser.words for w in words})
        number = {w: i + MEASURES for i, w in enumerate(names)}
        block = np.concatenate([np.repeat(np.arange(len(labels)), 4), np.repeat(np.arange(len(labels)), [len(w) for w in parser.words])])
        feature = np.concatenate([trees.measures.ravel(), [number[w] for words in parser.words for w in words]]).astype(np.int64)
        children = np.concatenate(trees.levels[1:])
        place = 2 * labels[trees.parents[children]] + labels[children]
        seen = np.bincount(place.astype(np.int64), minlength=4)
        weights, moment, square = (np.zeros(MEASURES + len(names) + 4) for _ in range(3))
        for step in range(1, ROUNDS + 1):
            pair = weights[-4:].reshape(2, 2)
            own = np.bincount(block, weights[feature], minlength=len(labels))
            odds, below, above = pass_messages(own, pair, trees)
            miss = labels - sigmoid(odds)
            joint = np.stack([pair[p, c] + p * above[children] + c * below[children] for p in (0, 1) for c in (0, 1)])
            joint = np.exp(joint - joint.max(0))
            gradient = np.append(np.bincount(feature, miss[block], minlength=MEASURES + len(names)), seen - (joint / joint.sum(0)).sum(1))
            gradient = gradient / len(pages) - PENALTY * weights
            moment = 0.9 * moment + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient**2
            weights = weights + STEP * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return cls(dict(zip(names, weights[MEASURES:-4].tolist())), weights[:MEASURES], weights[-4:].reshape(2, 2))

    def odds(self, pages: PageParser, trees: Trees) -> np.ndarray:
        """The log odds of every block being main text."""
        known = {words: sum(self.words.get(w, 0.0) for w in words) for words in set(pages.words)}
        own = self.measures[trees.measures].sum(1) + np.array([known[w] for w in pages.words])
        return pass_messages(own, self.pair, trees)[0]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def main_texts(model: MainTextModel, pages: Sequence[str]) -> list[str]:
    """The main text of each page: its blocks of main text, in page order, joined by spaces."""
    parser, firsts = PageParser(), []
    for html in pages:
        firsts.append(len(parser.parents))
        parser.add_page(html)
    chosen = model.odds(parser, Trees.of(parser)) > 0
    found: list[list[str]] = [[] for _ in pages]
    of_page = np.searchsorted(firsts, [block for block, _, _ in parser.texts], "right") - 1
    for page, (block, text, _) in zip(of_page.tolist(), parser.texts, strict=True):
        if chosen[block]:
            found[page].append(text)
    return [" ".join(texts) for texts in found]


def _extract(model: MainTextModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = pc.fill_null(batch["_html"], "")
            others = batch.select([n for n in batch.schema.names if n != "_html"])
            for start, end in text_blocks(html):
                texts = pa.array(main_texts(model, html[start:end].to_pylist()), pa.string())
                part = others.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "_text"])

    return extract


def extract_main_text(pages: DataFrame, html: str, keep: Sequence[str], model: MainTextModel | None = None) -> DataFrame:
    """The columns ``keep`` of every page and its main text in column ``text``.

    Null and empty pages, and pages without main text, give empty text. Pages
    are read whole; broken markup is read as browsers do, as far as it decides
    which block a text belongs to. Without a ``model`` one is learned from the
    labelled layouts that come with this library.
    """
    model = model or MainTextModel.fit(labelled_pages())
    named = [F.col(c).alias(f"_{i}") for i, c in enumerate(keep)]
    rows = pages.select(*named, F.col(html).alias("_html"))
    kinds = [f"_{i} {pages.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)]
    found = rows.mapInArrow(_extract(model), ", ".join([*kinds, "_text string"]))
    return found.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], F.col("_text").alias("text"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    found = extract_main_text(read_table(spark, base_dir, "pages"), "html", ["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
