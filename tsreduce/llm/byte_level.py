"""Token ids of byte-level BPE vocabularies, one distinct word at a time.

Byte-level pre-tokenisation always starts a new piece at a space between two other characters, and
merges never cross pieces. So texts are split there, each distinct word is encoded once and
remembered, and the ids are the same as those of the whole text.
"""

from __future__ import annotations

import base64
import json
import sys
import types
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Distinct words that are remembered, half of them for their recent use; some 200 bytes each.
REMEMBERED = 300_000
# Characters of a text that are encoded at once.
_LONG = 1 << 20
# Distinct words that are encoded as one text.
_TOGETHER = 500
# The split pattern of the vocabularies that are stored as ranks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordMemory:
    """Ids of texts as little-endian 32-bit integers.

    ``encode_all`` gives the ids of each text of a list, and ``vocabulary`` each token's id.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[list[int]]], vocabulary: dict[str, int]):
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._encode_all = encode_all
        self._opens = np.zeros(self.vocabulary_size, bool)  # tokens that begin with a space, which is written as \u0120
        self._opens[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self._known: dict[str, bytes] = {}  # ids of a word after a space
        self._older: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        groups = [words[at:at + _TOGETHER] for at in range(0, len(words), _TOGETHER)]
        for group, made in zip(groups, self._encode_all([f" {' '.join(group)}" for group in groups]), strict=True):
            ids = np.array(made, "<u4")
            cuts = [*(4 * np.flatnonzero(self._opens[ids])).tolist(), 4 * len(ids)]
            ids = ids.tobytes()
            self._known.update(zip(group, [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self._encode([text if len(text) <= _LONG else "" for text in texts])
        return [ids if len(text) <= _LONG else b"".join(self._encode([part])[0] for part in _parts(text))
                for text, ids in zip(texts, found, strict=True)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        if 2 * len(self._known) > REMEMBERED:  # words that aren't used again until the next time are forgotten
            self._known, self._older = {}, self._known
        split = [text.split(" ") for text in texts]
        words = list(chain.from_iterable(split))
        ids = list(map(self._known.get, words))
        unknown = [i for i, found in enumerate(ids) if found is None]
        self._known.update({words[i]: self._older[words[i]] for i in unknown if words[i] in self._older})
        # A word next to other white space is no piece of its own: its text is encoded as a whole.
        self._learn([word for word in {words[i] for i in unknown} if word and word not in self._known and not (word[0].isspace() or word[-1].isspace())])
        for i in unknown:
            ids[i] = self._known.get(words[i])
        parts, at = [], 0
        for own in split:
            parts.append(ids[at:at + len(own)])
            at += len(own)
        whole = [None in found for found in parts]
        heads = self._encode_all([text if all_of_it else own[0] for text, own, all_of_it in zip(texts, split, whole, strict=True)])
        return [np.array(head, "<u4").tobytes() + (b"" if all_of_it else b"".join(found[1:]))
                for head, found, all_of_it in zip(heads, parts, whole, strict=True)]


def _parts(text: str) -> Iterator[str]:
    """A long text cut before single spaces, at which a new piece always starts."""
    start = 0
    while start < len(text):
        end = start + _LONG
        while 0 <= (end := text.find(" ", end)) < len(text) - 1 and (text[end - 1].isspace() or text[end + 1].isspace()):
            end += 1
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def kept_in_worker(name: str, make: Callable[[], WordMemory]) -> WordMemory:
    """What ``make`` returns, made once for all tasks of a Python worker process."""
    kept = sys.modules.setdefault("_kept_between_tasks", types.ModuleType("_kept_between_tasks")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]


def tokenizer_file(path: str) -> WordMemory:
    """Encoder for a ``.json`` file of the tokenizers library; special strings are handled as its default."""
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        made = json.load(file)
    before = made["pre_tokenizer"] or {}
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or made.get("normalizer"):
        raise ValueError("words can only be encoded apart with byte-level pieces and no normaliser")
    return WordMemory(lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
                      tokenizer.get_vocab())


def rank_file(path: str) -> tiktoken.Encoding:
    """Encoder for a ``.tiktoken`` file of base64 tokens and ranks; special strings are ordinary text."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
