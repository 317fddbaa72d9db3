"""Language identification by a linear-chain conditional random field over words.

Every word of a text gets one of the learned languages. Its score for each
language comes from affixes and other letter n-grams up to three letters and
from a lexicon of whole words; learned transitions tie neighbouring words
together. Forward-backward gives each word's probabilities, also in texts that
switch languages, and their mean over the words is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aevigil.llm.code_points import LETTER, character_classes, code_points, lower_case, run_hashes
from aevigil.llm.word_arrays import mix, text_blocks
from aevigil.sources.tables import read_table

UNDETERMINED = "und"
FEATURES = 1 << 17
LONGEST_GRAM = 3

#: Training sample: labelled documents per language, and words taken from a random place of each.
SAMPLE_DOCS = 250
SAMPLE_WORDS = 60
EPOCHS = 40
#: Words of one language in a row in the spliced training chains, at most.
LONGEST_SPAN = 20


@dataclass
class Tagger:
    """Languages, feature weights (feature x language) and transition scores (from x to)."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all words, the index of each word's first feature, and of each text's first word.

    A word is a run of letters. Letter n-grams that reach over its edge serve
    as prefixes and suffixes.
    """
    _, codes, offsets = code_points(column)
    n = len(codes)
    letter = character_classes()[codes] == LETTER
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    inner = offsets[offsets < n]
    begins[inner] = letter[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(len(column) + 1, np.int64)
    stops = np.flatnonzero(np.append(letter, False)[:-1] & ~np.append(letter[1:] & ~begins[1:], False)) + 1
    lower = lower_case()[codes]
    # Letters of all words one after another, a zero after each word and two zeros at the front.
    lengths = stops - starts
    places = np.cumsum(lengths + 1)
    packed = np.zeros(places[-1] + 2, np.uint64)
    slot = np.arange(lengths.sum()) + np.repeat(np.arange(len(starts)), lengths) + 2
    source = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts, lengths)
    packed[slot] = lower[source]
    per = LONGEST_GRAM
    features = np.empty((len(packed) - 2, per), np.int64)
    with np.errstate(over="ignore"):
        gram = packed[2:].copy()
        for k in range(per):
            features[:, k] = mix(gram + np.uint64(k << 60)) % np.uint64(FEATURES)
            if k + 1 < per:
                before = packed[1 - k : len(packed) - 1 - k]
                gram = gram + (before << np.uint64(21 * (k + 1)))
        # The place after a word's last letter holds the whole word instead of the lone edge.
        features[places - 1, 0] = mix(run_hashes(lower, starts, stops)) % np.uint64(FEATURES)
    first = np.concatenate([[0], places]) * per
    return features.ravel(), first, np.searchsorted(starts, offsets)


def messages(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: each word's message from before, itself included, from after, and its own.

    ``scores`` holds a row of label scores per word; chain i has the rows from
    first[i] to first[i + 1]. Messages are known up to a factor per word.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    heads, lengths = first[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    own = np.exp(scores - scores.max(1, keepdims=True)) + 1e-30
    step = np.exp(transitions - transitions.max())
    ahead, back = own.copy(), np.ones_like(own)
    for t in range(len(active)):
        at = heads[: active[t]] + t
        if t:
            ahead[at] *= ahead[at - 1] @ step
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = heads[: active[t]] + t
        message = (back[at] * own[at]) @ step.T
        back[at - 1] = message / message.sum(1, keepdims=True)
    return ahead, back, own


def marginals(ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Each word's label probabilities, from its messages."""
    both = ahead * back
    return both / both.sum(1, keepdims=True)


def pair_marginals(ahead: np.ndarray, back: np.ndarray, own: np.ndarray, transitions: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The probabilities of the labels of the words in ``follows`` together with those of the words before them."""
    step = np.exp(transitions - transitions.max())
    pair = ahead[follows - 1][:, :, None] * step * (own * back)[follows][:, None, :]
    return pair / pair.sum((1, 2), keepdims=True)


def fit(sample: list[tuple[str, str]], seed: int = 0) -> Tagger:
    """Train on (language, text) rows.

    The texts' words are spliced into chains that change language, so that the
    transitions learn how long a language lasts rather than that it never ends.
    """
    languages = sorted({language for language, _ in sample})
    if not languages:
        return Tagger([], np.zeros((FEATURES, 0)), np.zeros((0, 0)))
    features, first, texts = word_features(pa.array([text for _, text in sample]))
    rng = np.random.default_rng(seed)
    spans = []
    for (language, _), a, b in zip(sample, texts[:-1], texts[1:], strict=True):
        while a < b:
            end = min(b, a + int(rng.integers(1, LONGEST_SPAN + 1)))
            spans.append((languages.index(language), a, end))
            a = end
    rng.shuffle(spans)
    words = np.concatenate([np.arange(a, b) for _, a, b in spans] or [np.zeros(0, np.int64)])
    labels = np.concatenate([np.full(b - a, k) for k, a, b in spans] or [np.zeros(0, np.int64)])
    counts = np.diff(first)[words]
    flat = features[np.repeat(first[words] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
    edges = np.cumsum(counts) - counts
    chains = np.append(np.arange(0, len(words), SAMPLE_WORDS), len(words)) if len(words) else np.zeros(1, np.int64)
    n = len(languages)
    weights, transitions = np.zeros((FEATURES, n)), np.zeros((n, n))
    seen_w, seen_t = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    truth = np.eye(n)[labels]
    follows = np.ones(len(words), bool)
    follows[chains[:-1]] = False
    follows = np.flatnonzero(follows)
    for _ in range(EPOCHS if len(words) else 0):
        scores = np.add.reduceat(weights[flat], edges)
        ahead, back, own = messages(scores, chains, transitions)
        found = marginals(ahead, back)
        miss = np.repeat(truth - found, counts, axis=0)
        slope = np.stack([np.bincount(flat, miss[:, k], FEATURES) for k in range(n)], 1) - 0.01 * weights
        pair = pair_marginals(ahead, back, own, transitions, follows)
        turn = truth[follows - 1].T @ truth[follows] - pair.sum(0) - 0.01 * transitions
        for values, grad, seen in ((weights, slope, seen_w), (transitions, turn, seen_t)):
            seen += grad**2
            values += 0.2 * grad / np.sqrt(seen)
    return Tagger(languages, weights.astype(np.float32), transitions)


def labelled_sample(docs: DataFrame, text: str, language: str, per_language: int = SAMPLE_DOCS) -> list[tuple[str, str]]:
    """About ``per_language`` documents of each language, with SAMPLE_WORDS words from a random place of each.

    Rows are chosen by a hash of their text. The number of languages must suit one machine.
    """
    docs = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.col(language).alias("language"), F.col(text).alias("text"))
    counts = docs.groupBy("language").count().withColumn("share", F.lit(float(per_language)) / F.col("count")).drop("count")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    words = F.split("text", r"\s+")
    place = F.pmod(F.hash("text"), F.greatest(F.size("words") - SAMPLE_WORDS, F.lit(0)) + 1) + 1
    drawn = docs.join(F.broadcast(counts), "language").where(draw < F.col("share")).withColumn("words", words)
    piece = F.left(F.array_join(F.slice("words", place, SAMPLE_WORDS), " "), F.lit(40 * SAMPLE_WORDS))
    return sorted((r.language, r.piece) for r in drawn.dropDuplicates(["text"]).select("language", piece.alias("piece")).collect())


def tag_languages(docs: DataFrame, text: str, tagger: Tagger) -> DataFrame:
    """Add lang_pred, score, the mean probability of the text's words for that language, and certainty.

    The certainty is the mean over the words of the probability of each word's
    own best language, which is high also where a text switches languages. A
    text that is null or has no letter is 'und' with score and certainty 0.
    Columns of the input that have one of these names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "certainty")
    names = np.array([*tagger.languages, UNDETERMINED], object)

    def guessed(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores, firsts = [], [np.zeros(1, np.int64)]
        for a, b in text_blocks(column, 1 << 18):
            features, first, texts = word_features(column[a:b])
            if len(first) > 1 and tagger.languages:
                scores.append(np.add.reduceat(tagger.weights[features], first[:-1]))
            firsts.append(texts[1:] + firsts[-1][-1])
        first = np.concatenate(firsts)
        best, score, certainty = np.full(len(column), len(names) - 1), np.zeros(len(column)), np.zeros(len(column))
        full = np.flatnonzero(np.diff(first))
        if scores and len(full):
            found = marginals(*messages(np.concatenate(scores), np.append(first[full], first[-1]), tagger.transitions)[:2])
            mean = np.add.reduceat(found, first[full]) / np.diff(first)[full, None]
            best[full], score[full] = mean.argmax(1), np.minimum(mean.max(1), 1.0)
            certainty[full] = np.add.reduceat(found.max(1), first[full]) / np.diff(first)[full]
        return names[best], score, certainty

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch[text]
            parts = [guessed(column[a:b]) for a, b in text_blocks(column, 1 << 21)]
            if parts:
                found = [pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "lang_pred", "score", "certainty"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("certainty", T.DoubleType())]
    return kept.mapInArrow(predict, T.StructType([*kept.schema.fields, *added]))


def held_out(key: str) -> Column:
    """Whether a row is kept from training: a quarter of all, by a checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_tagger(docs: DataFrame) -> Tagger:
    """A tagger trained on the documents that are not held out."""
    return fit(labelled_sample(docs.where(~held_out("doc_id")), "text", "lang"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; documents held out of training are marked."""
    docs = read_table(spark, base_dir, "documents")
    tagged = tag_languages(docs.select("doc_id", "text"), "text", document_tagger(docs))
    return tagged.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
