"""Conversations as token sequences with a loss mask.

A whole conversation is rendered, encoded once with offsets, and the spans of the
assistant's texts are laid over the spans of the tokens by binary search. Turns are
parted by control tokens of their own, so that no token reaches over a turn's edge;
control strings within texts are escaped, reversibly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNT_ROLE = "assistant"

_ESCAPE, _UNESCAPE = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(rf"{re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}", re.DOTALL)
_tokenizers: dict[int, Tokenizer] = {}


def escape(text: str) -> str:
    """Put a backslash into every `<|`, and one more where there are some already."""
    return _ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def chat_tokenizer(vocabulary: str) -> Tokenizer:
    """The worker's tokenizer, with the control strings as tokens."""
    key = hash(vocabulary)
    if key not in _tokenizers:
        _tokenizers[key] = Tokenizer.from_str(vocabulary)
        _tokenizers[key].add_special_tokens([START, MIDDLE, END])
    return _tokenizers[key]


def render(turns: list[tuple[str, str]], tokenizer: Tokenizer) -> tuple[str, list[int], list[bool]]:
    """The conversation's text, its ids, and which of them the loss counts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
        if role == LEARNT_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    encoded = tokenizer.encode("".join(parts), add_special_tokens=False)
    begins, ends = np.array(encoded.offsets, np.int64).reshape(-1, 2).T
    mask = np.zeros(len(begins), bool)
    for begin, end in spans:
        if begin < end:
            mask[np.searchsorted(ends, begin, "right") : np.searchsorted(begins, end, "left")] = True
    return "".join(parts), encoded.ids, mask.tolist()


def format_conversations(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """A row per conversation of `turns` (conv_id, turn, role, text): conv_id, formatted, ids and loss_mask.

    Turns follow their number, then role and text; repeated rows stay. Missing roles and
    texts count as empty, and rows without a conv_id form one conversation. A task holds
    one conversation at a time.
    """
    vocabulary = read_tokenizer(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(vocabulary)

        def finished(conv: object, kept: list[tuple[str, str]]) -> pa.RecordBatch:
            formatted, ids, mask = render(kept, tokenizer)
            columns = [pa.array([conv], kind), pa.array([formatted]), pa.array([ids], pa.list_(pa.int32()))]
            return pa.RecordBatch.from_arrays([*columns, pa.array([mask], pa.list_(pa.bool_()))], names)

        names = ["conv_id", "formatted", "ids", "loss_mask"]
        kind, current, kept = None, None, []
        for batch in batches:
            kind = batch.column(0).type
            for conv, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if kept and conv != current:
                    yield finished(current, kept)
                    kept = []
                current = conv
                kept.append((role or "", text or ""))
        if kept:
            yield finished(current, kept)

    schema = T.StructType(
        [
            T.StructField("conv_id", turns.schema["conv_id"].dataType),
            T.StructField("formatted", T.StringType()),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("loss_mask", T.ArrayType(T.BooleanType())),
        ]
    )
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "turn", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return rows.select("conv_id", "role", "text").mapInArrow(run, schema)
