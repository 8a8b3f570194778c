"""Token ids of whole texts under a public byte-level BPE vocabulary.

The vocabulary file is read once where the job is built and travels with the
task, so executors need no copy of it. Invented or natural, most text repeats
its words: every worker keeps the ids of the words it has met, which is several
times faster than encoding each text anew and gives the same ids, because a
token never reaches over a single space between two visible characters.
"""

from __future__ import annotations

import base64
import os
from array import array

import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
END_ID = 50256
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words that a worker remembers; beyond this many it starts afresh.
REMEMBERED = 200_000
#: Longer stretches without a space are encoded each time.
LONGEST_REMEMBERED = 64

_encoders: dict[int, TextEncoder] = {}


def read_vocabulary(tokenizer_dir: str | None = None) -> bytes:
    """The rank file of the vocabulary, from `tokenizer_dir` or $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


class WordIds(dict):
    """Ids of a word with the space before it, as unsigned 16-bit numbers."""

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes | None:
        ids = array("H", self.encode(" " + word)).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


class _WordsInText(WordIds):
    """None for a word that can't stand alone, since more white space is next to it."""

    def __missing__(self, word: str) -> bytes | None:
        return None if not word or word[0].isspace() or word[-1].isspace() else super().__missing__(word)


class TextEncoder:
    def __init__(self, vocabulary: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding(
            "byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_ID}
        )
        self.words = _WordsInText(self.encoding.encode_ordinary)

    def ids(self, text: str) -> bytes:
        """The ids of a text, as unsigned 16-bit numbers; the end-of-text string is its special id."""
        if END_OF_TEXT in text:
            return array("H", self.encoding.encode(text, allowed_special="all")).tobytes()
        if len(self.words) > REMEMBERED:
            self.words.clear()
        first, *rest = text.split(" ")
        if rest and (not first or first[-1].isspace()):
            return array("H", self.encoding.encode_ordinary(text)).tobytes()
        try:
            return array("H", self.encoding.encode_ordinary(first)).tobytes() + b"".join(
                map(self.words.__getitem__, rest)
            )
        except TypeError:  # a word that can't stand alone: several white-space characters in a row
            return array("H", self.encoding.encode_ordinary(text)).tobytes()


def text_encoder(vocabulary: bytes) -> TextEncoder:
    """The worker's encoder, kept between tasks together with the words it has met."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]
