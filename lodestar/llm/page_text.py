"""The main text of web pages.

Boilerplate is what pages of a host share: the token streams of its pages are concatenated, their suffixes are
sorted bucket by bucket, and runs of tokens that another page of the host holds too are removed; unique runs
stay. Tags correct this where they say more: the text of an ``article`` or ``main`` element stays, as other pages
may quote or copy it, and menus, headers, footers, sidebars, adverts, forms and comments go even if unique.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from html.parser import HTMLParser
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.repeats import DEALT, by_document, deal_out, few_at_once, mark_columns, mark_repeats, marked, within
from lodestar.llm.storage import release_shuffles, written
from lodestar.llm.url_filter import url_host

TEXT_AT_ONCE = 1 << 19  # keeps the running sums in the processor's cache
RUN = 8  # tokens that another page must repeat
LEAST_BUCKETS = 64  # a page sends its key to each bucket that it has runs in, so few buckets keep those below the runs
BUCKET_BYTES = 16 << 20  # text whose runs make one bucket, on average
TURNS = 8  # shares of the buckets that are sorted one after another, which divides the disk that sorting needs
LETTERS = np.random.default_rng(8).integers(1, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
OPEN, KEPT, LEFT_OUT = range(3)  # what tags say of a token: nothing, that it is main text, or that it is not
MAIN = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "iframe", "svg"}
WRAPPERS = {"form", "dialog", "header"}  # these may hold the whole page, its main text included
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    *("a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark"),
    *("q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"),
}
# Whole class, id and role names that mark what is not the article.
NOT_TEXT = re.compile(
    r"ads?|advert\w*|banner|cookies?|consent|notice|comments?|disqus|sidebar|menu|navbar|breadcrumbs?"
    r"|share|social|promo|sponsor\w*|related|newsletter|subscribe|popup|modal|footer|masthead",
    re.I,
)


class Blocks(HTMLParser):
    """The visible text blocks of a page in order, each with what tags say of it."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, frozenset[int], bool]] = []  # tag, hidden, asides around it, in a main element
        self.found: list[tuple[str, frozenset[int], bool]] = []
        self.text: dict[frozenset[int], list[str]] = {}  # of the current block, by the asides around it
        self.asides = 0
        self.weak: set[int] = set()  # asides that are none if they hold a main element
        self.around_main: set[int] = set()
        self.feed(html)
        self.close()
        self._end_block()
        self.blocks = [(text, LEFT_OUT if asides - self.around_main else KEPT if main else OPEN) for text, asides, main in self.found]

    def _state(self) -> tuple[bool, frozenset[int], bool]:
        return self.open[-1][1:] if self.open else (False, frozenset(), False)

    def _end_block(self) -> None:
        main = self._state()[2]
        for asides, parts in self.text.items():
            if text := " ".join("".join(parts).split()):
                self.found.append((text, asides, main))
        self.text = {}

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        hidden, asides, main = self._state()
        if tag in MAIN:
            self.around_main |= asides & self.weak
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).split()
        named = tag not in MAIN and tag not in ("html", "body") and any(map(NOT_TEXT.fullmatch, names))
        # The header of an article holds its title; any other is the site's.
        if named or tag in ASIDE or tag == "header" and not main:
            self.asides += 1
            asides |= {self.asides}
            if tag not in ASIDE or tag in WRAPPERS:
                self.weak.add(self.asides)
        self.open.append((tag, hidden or tag in HIDDEN, asides, main or tag in MAIN))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        hidden, asides, _ = self._state()
        if not hidden:
            self.text.setdefault(asides, []).append(data)


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    """The powers of a number from 0 to ``n``, modulo 2**64."""
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def token_runs(hosts: Sequence[str], texts: Sequence[bytes]) -> list[np.ndarray]:
    """Fingerprints of every run of RUN tokens in each page's stream, which differ between hosts.

    Tokens have one space between them. A run's fingerprint is the sum of its letters' numbers times powers of
    BASE, taken from running sums over the text of all these pages.
    """
    letters = np.frombuffer(b" ".join(texts), np.uint8)
    spaces = np.flatnonzero(letters == 32)
    starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(letters)]
    # The first token of each page, and how many runs start there.
    first = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    counts = np.where([bool(host) for host in hosts], np.maximum(np.diff(first) - RUN + 1, 0), 0)
    at = within(first[:-1], first[:-1] + counts)
    starts, ends = starts[at], ends[at + RUN - 1]
    n = max(len(letters), 2 * TEXT_AT_ONCE)
    sums = np.r_[np.uint64(0), np.cumsum(LETTERS.take(letters) * powers(BASE, n)[: len(letters)])]
    runs = (sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), n)[starts]
    site = np.repeat(np.array([zlib.crc32((host or "").encode()) for host in hosts], np.uint64), counts)
    for _ in range(2):
        runs = (runs ^ runs >> np.uint64(32) ^ site) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.split(runs ^ runs >> np.uint64(32), np.cumsum(counts)[:-1])


def unique_text(text: str, tags: bytes, shared: np.ndarray) -> str:
    """The tokens that tags keep, and of those on which they say nothing, the ones outside the shared runs."""
    said = np.frombuffer(tags, np.uint8)
    stays = said != LEFT_OUT
    if len(shared):
        covered = np.zeros(len(said) + RUN, int)
        covered[shared] += 1
        covered[shared + RUN] -= 1
        stays &= (said == KEPT) | (np.cumsum(covered)[: len(said)] == 0)
    return " ".join(compress(text.split(" "), stays.tolist()))


def main_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the page's main text, empty if it has none.

    Character references are decoded, white space becomes one space, and blocks are joined by one space. A NULL
    page counts as empty. Pages with equal ``id``, url and content count as one page. Pages whose url names no
    host share nothing with others. Copies of a page under other ids or urls count as one page in the search.
    """
    others = [c for c in pages.columns if c not in (html, "text")]
    rows = pages.select(
        F.struct(*others).alias("row"), F.col(html).alias("html"), url_host(F.col(url)).alias("host"), F.xxhash64(id, url, html).alias("key")
    )

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, tags, same = [], [], []
            for content in frame.pop("html"):
                blocks = Blocks(content or "").blocks
                texts.append(" ".join(text for text, _ in blocks).encode(errors="replace"))
                tags.append(b"".join(bytes([said]) * (text.count(" ") + 1) for text, said in blocks))
                # Adverts and menus may change between two copies of a page.
                own = " ".join(text for text, said in blocks if said != LEFT_OUT)
                same.append(xxhash.xxh64_intdigest(own.encode(errors="replace")) >> 1)
            yield frame.assign(bytes=texts, tags=tags, same=same)

    kind = rows.schema["row"].dataType.simpleString()
    parsed = written(rows.mapInPandas(parse, f"row {kind}, host string, key bigint, bytes binary, tags binary, same bigint"), "page-streams")
    buckets = LEAST_BUCKETS + (parsed.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // BUCKET_BYTES
    marks = []
    for turn in range(TURNS):

        def runs(frames: Iterator[pd.DataFrame], turn: int = turn) -> Iterator[pd.DataFrame]:
            for f in few_at_once(frames, TEXT_AT_ONCE):
                yield deal_out(token_runs(f["host"], f["bytes"]), f["key"], f["same"], buckets, "<u8", turn, TURNS)

        dealt = parsed.select("host", "bytes", "key", "same").mapInPandas(runs, DEALT)
        marks.append(written(mark_repeats(dealt, "<u8", earlier=False), "shared-runs"))
        release_shuffles(pages.sparkSession)
    shared = by_document(reduce(DataFrame.unionAll, marks))

    def rest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in few_at_once(frames, TEXT_AT_ONCE):
            runs = token_runs(f["host"].where(f["marks"].notna(), ""), f["bytes"])
            shared = map(np.flatnonzero, marked(runs, buckets, f["marked_in"], f["marks"]))
            yield f[["row"]].assign(text=[unique_text(t.decode(), tags, places) for t, tags, places in zip(f["bytes"], f["tags"], shared)])

    # Shared runs change nothing where tags speak of every token, so only the other pages are shuffled.
    undecided = F.contains("tags", F.lit(bytes([OPEN])))
    columns = ["row", "host", "bytes", "tags"]
    decided = parsed.where(~undecided).select(*columns, *mark_columns(F.lit(None).cast(shared.schema["marks"].dataType)))
    joined = parsed.where(undecided).join(shared, "key", "left").select(*columns, *mark_columns(F.col("marks")))
    done = decided.unionAll(joined).mapInPandas(rest, f"row {kind}, text string")
    return done.select(*(F.col("row")[c].alias(c) for c in others), "text")
