"""Byte-level BPE encoding by a walk over a trie of distinct words, and decoding.

The encoding of a word's prefix is fixed by its last token: the token before it is the last
token of the shorter prefix, and so on. Distinct words are visited in byte order, which is a
depth-first walk over their trie, and each trie node stores only its last token. A prefix
shared by many words is therefore worked out once.

A token may follow another only if no merge of lower rank would have joined text across their
boundary, and a sequence in which all neighbours may follow each other is the BPE encoding.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from os.path import commonprefix
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

# The split pattern of byte-level BPE vocabularies with 50,257 entries.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space beside a space: there, words do not simply start at the space.
WIDE_GAP = regex.compile(r"\s | \s|^ | $")
NEVER = 1 << 60
KNOWN_PARTS = 600_000  # encodings a worker remembers before it starts afresh
CHUNK_CHARS = 1 << 20  # text split into words at a time


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE file in the JSON format of the tokenizers library."""

    def __init__(self, content: str):
        spec = json.loads(content)
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.pieces = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.left: dict[int, int] = {}
        self.right: dict[int, int] = {}
        self.rank: dict[int, int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = (as_bytes(t) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            a_id, b_id, token = self.ids[a], self.ids[b], self.ids[a + b]
            self.merges[a_id, b_id] = rank
            if token not in self.rank:
                self.left[token], self.right[token], self.rank[token] = a_id, b_id, rank
        # Some tokens never come out of their own text, because other merges come first.
        for token in sorted(self.rank, key=self.rank.get):
            a, b = self.left[token], self.right[token]
            reachable = self.pieces[a] in self.ids and self.pieces[b] in self.ids
            if not reachable or not self._apart(a, b, self.rank[token], self.rank[token] - 1):
                del self.ids[self.pieces[token]]
        self.longest = max(map(len, self.ids))
        self.may_follow: dict[int, bool] = {}
        self.likely: dict[int, int] = {}  # by the token before and the next byte: how long the token was that then fitted
        self.known: dict[str, bytes] = {}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _apart(self, a: int, b: int, a_until: int = NEVER, b_until: int = NEVER) -> bool:
        """Whether no merge joins text across the boundary of ``a`` and ``b``.

        At any rank, the boundary lies between a token on the right edge of ``a`` and one on the left
        edge of ``b``, each of which lasts until the merge that makes its parent.
        """
        edge, edge_until = a, a_until
        while edge is not None:
            other, other_until = b, b_until
            while other is not None:
                rank = self.merges.get((edge, other))
                if rank is not None and rank < edge_until and rank <= other_until:
                    return False
                other_until = self.rank.get(other)
                other = self.left.get(other)
            edge_until = self.rank.get(edge)
            edge = self.right.get(edge)
        return True

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Each distinct word's ids, packed as little-endian unsigned 32-bit integers."""
        ids, may_follow, likely, longest, pieces = self.ids, self.may_follow, self.likely, self.longest, self.pieces
        found: dict[str, bytes] = {}
        last: list[int] = [-1]  # last[n]: the token that ends the first n bytes on the current trie path
        before = b""
        for text, word in sorted((w.encode(), w) for w in set(words)):
            shared = len(commonprefix((before, text)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                # Exactly one token fits; most often it is as long as the last time that this byte came after this token.
                step = last[end - 1] << 8 | text[end - 1]
                start = end - likely.get(step, end)
                if start >= 0:
                    token = ids.get(text[start:end])
                    if token is not None and (start == 0 or may_follow.get(last[start] << 32 | token)):
                        last.append(token)
                        continue
                for start in range(end - longest if end > longest else 0, end):
                    token = ids.get(text[start:end])
                    if token is None:
                        continue
                    if start == 0:
                        break
                    pair = last[start] << 32 | token
                    fits = may_follow.get(pair)
                    if fits is None:
                        fits = may_follow[pair] = self._apart(last[start], token)
                    if fits:
                        break
                likely[step] = end - start
                last.append(token)
            before, end, tokens = text, len(text), []
            while end:
                tokens.append(last[end])
                end -= len(pieces[last[end]])
            found[word] = pack(f"<{len(tokens)}I", *tokens[::-1])
        if len(may_follow) > KNOWN_PARTS:
            may_follow.clear()
            likely.clear()
        return found

    def _learn(self, parts: set[str]) -> None:
        """Remember the ids of new parts, each a run of text whose words no neighbour can change."""
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        split = {part: WORDS.findall(part) for part in parts if part not in self.known}
        words = self.encode_words({w for own in split.values() for w in own})
        self.known.update((part, b"".join(map(words.__getitem__, own))) for part, own in split.items())

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, special tokens included, as little-endian unsigned 32-bit integers.

        Texts are taken together up to a bounded length, so that one walk serves their new words.
        """
        batch: list[list[str]] = []
        size = 0
        for text in texts:
            batch.append(self._parts(text))
            size += len(text)
            if size > CHUNK_CHARS:
                yield from self._encode_parts(batch)
                batch, size = [], 0
        yield from self._encode_parts(batch)

    def _parts(self, text: str) -> list[str]:
        """``text`` cut where a word always starts, whatever its neighbours."""
        parts: list[str] = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                parts.append(part)
            elif "\0" in part or WIDE_GAP.search(part):
                parts += WORDS.findall(part)
            else:
                # A single space between two other characters always starts a word.
                parts += part.replace(" ", "\0 ").split("\0")
        return parts

    def _encode_parts(self, batch: list[list[str]]) -> Iterator[bytes]:
        known = self.known
        if len(known) > KNOWN_PARTS:
            known.clear()
        known.update((text, pack("<I", token)) for text, token in self.special.items())
        split = {part: WORDS.findall(part) for part in set().union(*batch) if part not in known}
        known.update(self.encode_words({w for own in split.values() for w in own if w not in known}))
        known.update((part, b"".join(map(known.__getitem__, own))) for part, own in split.items() if len(own) != 1)
        for parts in batch:
            yield b"".join(map(known.__getitem__, parts))

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; byte sequences that are not UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode(errors="replace")


def _vocabulary(content, cache={}) -> Vocabulary:
    """The vocabulary of a broadcast file, built once per Python worker."""
    key = hash(content.value)
    if key not in cache:
        cache.clear()
        cache[key] = Vocabulary(content.value)
    return cache[key]


def encode_text(docs: DataFrame, vocabulary: str, text: str = "text", tokens: str = "tokens", decoded: str | None = None) -> DataFrame:
    """Add column ``tokens``: the ids of ``text`` packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of the tokenizer's JSON file on the driver; its content, a few
    megabytes at most, is broadcast. Special tokens in a text become their ids; none are added. A
    NULL text counts as empty and gives no ids; an existing column named ``tokens`` is replaced.
    With ``decoded``, that column gets the text that the ids stand for; it may be ``text`` itself.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.withColumn("__text", F.col(text)).drop(tokens, *([decoded] if decoded else []))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _vocabulary(content)
        for frame in frames:
            # Ids take more room than text, so long texts leave in small frames.
            part = np.cumsum(frame["__text"].str.len().fillna(0).to_numpy()) // CHUNK_CHARS
            for start, end in zip(cuts := np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)]), [*cuts[1:], len(part)]):
                own = frame.iloc[start:end]
                packed = list(coder.encode(t or "" for t in own["__text"]))
                added = {tokens: packed} | ({decoded: list(map(coder.decode, packed))} if decoded else {})
                yield own.drop(columns="__text").assign(**added)
        coder.known.clear()  # the worker goes on to other tasks, which need the memory
        coder.may_follow.clear()
        coder.likely.clear()

    # Only the text itself crosses to Python besides the columns that are kept.
    kept = [*docs.drop("__text").schema.fields, StructField(tokens, BinaryType())]
    return docs.mapInPandas(encode, StructType([*kept, *([StructField(decoded, StringType())] if decoded else [])]))


def decode_text(docs: DataFrame, vocabulary: str, tokens: str = "tokens") -> Column:
    """An expression for the text of packed ids; NULL ids give NULL."""
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(_vocabulary(content).decode, na_action="ignore")

    return decode(F.col(tokens))
