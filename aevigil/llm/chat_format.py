"""Chat formatting with a loss mask aligned to token offsets.

A conversation is rendered as one string and encoded once. The tokens whose
spans meet an assistant text, found by binary search in the sorted spans, carry
the loss. Control strings that occur inside a text are escaped reversibly, so
no text can open or close a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

FORMATTED = "conv_id long, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """Put one more backslash between each '<' and '|' that only backslashes part."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def chat_tokenizer(tokenizer_json: str) -> Tokenizer:
    """A byte-level tokenizer that knows the control strings and reports every character's span."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(t, special=True, normalized=False) for t in (TURN, TEXT, END)])
    return tokenizer


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans of the assistant texts in it."""
    parts, spans, at = [], [], 0
    for turn in turns:
        role, text = escape(turn["role"] or ""), escape(turn["text"] or "")
        head = f"{TURN}{role}{TEXT}"
        at += len(head)
        if turn["role"] == "assistant":
            spans.append((at, at + len(text)))
        at += len(text) + len(END)
        parts += [head, text, END]
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given by start and end, meet one of the sorted spans."""
    mask = np.zeros(len(offsets), bool)
    for start, end in spans:
        if end > start:
            mask[np.searchsorted(offsets[:, 1], start, "right") : np.searchsorted(offsets[:, 0], end, "left")] = True
    return mask


def format_conversations(rows: DataFrame, tokenizer_json: str) -> DataFrame:
    """Render and encode each conversation; one row per conv_id with its tokens, their spans and the loss mask.

    Rows are ordered by turn, then role and text, nulls first; repeated rows
    are turns of their own. A null role or text counts as empty. Spans count
    characters of ``formatted``. A conversation is one sequence for a model and
    is held whole by one task.
    """
    turn = F.struct("turn", "role", "text")
    conversations = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64).to_pydict()
                out: dict[str, list] = {k: [] for k in ("formatted", "token_ids", "token_starts", "token_ends", "loss_mask")}
                rendered = [render(turns) for turns in part["turns"]]
                encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                for (text, spans), tokens in zip(rendered, encoded, strict=True):
                    offsets = np.array(tokens.offsets, np.int32).reshape(-1, 2)
                    values = (text, tokens.ids, offsets[:, 0], offsets[:, 1], loss_mask(offsets, spans))
                    for name, value in zip(out, values, strict=True):
                        out[name].append(value)
                yield pa.RecordBatch.from_pydict({"conv_id": part["conv_id"]} | out, schema)

    ints = pa.list_(pa.int32())
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("token_ids", ints), ("token_starts", ints), ("token_ends", ints), ("loss_mask", pa.list_(pa.bool_()))])
    return conversations.mapInArrow(encode, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = formatted.split(TURN)[1:]
    return [tuple(unescape(x) for x in turn.removesuffix(END).split(TEXT, 1)) for turn in turns]


def read_loss_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the loss mask: each unbroken run of masked tokens, unescaped."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return [unescape(formatted[starts[a] : ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def format_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what can be read back from formatted conversations."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                text = batch["formatted"][i].as_py()
                arrays = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("token_starts", "token_ends", "loss_mask"))
                turns, loss = read_turns(text), "".join(read_loss_texts(text, *arrays))
                turns_sha = hashlib.sha256("".join(f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest()
                rows.append((batch["conv_id"][i].as_py(), len(turns), turns_sha, len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types, strict=True)], schema=schema) if rows else schema.empty_table().to_batches()[0]

    long, text = pa.int64(), pa.string()
    schema = pa.schema([("conv_id", long), ("n_turns", long), ("turns_sha256", text), ("loss_chars", long), ("loss_sha256", text), ("formatted_chars", long)])
    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
