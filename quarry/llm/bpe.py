"""Byte-level BPE ids of whole texts, encoded word by word through a cache.

A byte-level BPE vocabulary splits a text into pieces before it merges bytes, and no piece spans the
place between a visible character and a single space or line break that another visible character
follows. A text can therefore be cut there and each part encoded on its own. Parts repeat a lot, so
most of them come from a cache; the new ones of a batch of texts are merged in one call.
"""

from __future__ import annotations

import functools
import itertools
import json
import threading
from collections.abc import Iterator, Sequence

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary splits a text into pieces; part of the vocabulary's public definition.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Parts that a cache may hold before it starts anew, and the characters of the longest part kept.
# A text with a longer part is merged as a whole. Both bound a worker's memory, not what is encoded.
CACHE_PARTS = 800_000
CACHED_LENGTH = 40
# Characters of the texts whose new parts are merged in one call.
BATCH_CHARS = 1 << 20
# Workers outlive their tasks. One that has encoded nothing for so long gives its encoders' memory back.
IDLE_SECONDS = 10.0


def _byte_of_symbol() -> dict[str, int]:
    """Printable bytes stand for themselves in a vocabulary file, others for 256, 257, ..."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _separable(part: str) -> bool:
    """Whether a part is one space or line break followed by visible characters alone."""
    return part[:1] in (" ", "\n") and part[1:].split() == [part[1:]]


class BytePairEncoder:
    """Encodes texts to the ids that the tokenizer file gives without added special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._path = path
        self._specials = [t["content"] for t in spec.get("added_tokens", [])]
        symbols = _byte_of_symbol()
        ranks = {bytes(symbols[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in self._specials}
        self._merge = tiktoken.Encoding("parts", pat_str=PIECES, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self._id_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self._id_bytes[rank] = len(token)
        self._known: dict[str, bytes] = {}

    @functools.cached_property
    def _file(self) -> Tokenizer:
        """The tokenizer as its file states it, loaded for the first text that names a special token."""
        return Tokenizer.from_file(self._path)

    def _whole(self, text: str) -> bytes:
        if any(s in text for s in self._specials):
            ids = self._file.encode(text, add_special_tokens=False).ids
        else:
            ids = self._merge(text)
        return np.asarray(ids, dtype="<u4").tobytes()

    def _learn(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of parts that all start with a space or line break, merged as one text."""
        ids = np.asarray(self._merge("".join(parts)), dtype="<u4")
        ends = np.cumsum([len(p.encode()) for p in parts])
        cuts = (4 * (np.searchsorted(np.cumsum(self._id_bytes[ids]), ends) + 1)).tolist()
        data = ids.tobytes()
        return {p: data[a:b] for p, a, b in zip(parts, [0, *cuts], cuts)}

    def _encode_few(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > CACHE_PARTS:
            self._known = {}
        known = self._known
        split = [t.replace(" ", "\x00 ").replace("\n", "\x00\n").split("\x00") for t in texts]
        new = set(itertools.chain.from_iterable(itertools.islice(p, 1, None) for p in split))
        new.difference_update(known)
        odd = {p for p in new if not _separable(p)}
        long = {p for p in new if len(p) > CACHED_LENGTH}
        known.update(self._learn(list(new - odd - long)))
        odd |= long
        out = []
        for text, (first, *parts) in zip(texts, split):
            if (first.split() != [first] or (odd and not odd.isdisjoint(parts))
                    or any(s in text for s in self._specials)):
                out.append(self._whole(text))
            else:
                out.append(self._whole(first) + b"".join(map(known.__getitem__, parts)))
        return out

    def encode(self, texts: Sequence[str]) -> Iterator[bytes]:
        """Each text's ids in order, as little-endian unsigned 32-bit integers."""
        _release.cancel()
        try:
            few, chars = [], 0
            for text in texts:
                few.append(text)
                chars += len(text)
                if chars >= BATCH_CHARS:
                    yield from self._encode_few(few)
                    few, chars = [], 0
            yield from self._encode_few(few)
        finally:
            _release_later()


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> BytePairEncoder:
    """One encoder for each file and worker process, so that tasks that follow each other share its cache."""
    return BytePairEncoder(path)


_release = threading.Timer(IDLE_SECONDS, encoder.cache_clear)


def _release_later() -> None:
    global _release
    _release.cancel()
    _release = threading.Timer(IDLE_SECONDS, encoder.cache_clear)
    _release.daemon = True
    _release.start()
