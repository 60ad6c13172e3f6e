"""Exact removal of long byte strings that an earlier document already holds.

The suffixes of all documents are put in order bucket by bucket, so that memory holds one bucket at a time.
Only suffixes that tie over ``length`` bytes matter, and a difference cover finds them before any is sorted:
of each period of 21 positions, five are sampled, chosen such that every two positions have a common offset
below 21 at which both are sampled. If two documents share 50 bytes, they therefore share one of the
30-byte strings at the samples. The samples are ranked first, and only suffixes near a sample whose rank
another text shares are sorted and compared in full.

A bucket is a range of fingerprints of the strings, which keeps buckets even whatever letters are common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.storage import release_shuffles, written

PERIOD = 21
COVER = (0, 1, 4, 14, 16)  # every difference modulo 21 occurs between two of these
TEXT_AT_ONCE = 4 << 20
PLACES_AT_ONCE = 1 << 13  # few enough for the processor's cache
BUCKET_BYTES = 16 << 20  # text whose suffixes make one bucket, on average
LEAST_BUCKETS = 40  # keeps all tasks busy on small inputs
TURNS = 3  # shares of the buckets that are sorted one after another, which divides the disk that sorting needs
NO_ID = (1 << 63) - 1  # rows without id come after all others


def string_hashes(text: bytes, at: np.ndarray, length: int) -> np.ndarray:
    """64-bit fingerprints of the ``length`` bytes (8 at least) that start at each position of ``text``."""
    if not len(at):
        return np.zeros(0, np.uint64)
    # A copy has aligned numbers, which are read faster.
    eight = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)).copy()
    hashes = np.full(len(at), length, np.uint64)
    for first in range(0, len(at), PLACES_AT_ONCE):
        places, own = at[first : first + PLACES_AT_ONCE], hashes[first : first + PLACES_AT_ONCE]
        for start in [*range(0, length - 8, 8), length - 8]:
            own ^= eight[start:].take(places)
            own *= np.uint64(0x9E3779B97F4A7C15)
            own ^= own >> np.uint64(32)
        own *= np.uint64(0xC2B2AE3D27D4EB4F)
    return hashes


def sample_places(n_bytes: int, length: int) -> np.ndarray:
    """The sampled positions of a text at which a string of ``length`` bytes fits."""
    places = (np.arange(0, n_bytes, PERIOD)[:, None] + np.array(COVER)).ravel()
    return places[places + length <= n_bytes]


def all_sample_places(sizes: Sequence[int], length: int) -> list[np.ndarray]:
    """``sample_places`` of texts of these sizes."""
    places = sample_places(max(sizes), length)
    return [places[:n] for n in np.searchsorted(places, np.array(sizes) - length, side="right")]


def all_hashes(texts: Sequence[bytes], at: list[np.ndarray], length: int) -> list[np.ndarray]:
    """``string_hashes`` of many texts in one go, which short texts need to be fast."""
    counts = [len(own) for own in at]
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    hashes = string_hashes(b"".join(texts), np.concatenate(at) + np.repeat(starts, counts), length)
    return np.split(hashes, np.cumsum(counts)[:-1])


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def deal_out(
    hashes: list[np.ndarray], keys: Sequence[int], ids: Sequence[int], buckets: int, kind: str, turn: int = 0, turns: int = 1
) -> pd.DataFrame:
    """Each document's fingerprints, a row for each bucket; documents keep the order of their own.

    Of ``turns`` equal shares of the buckets, only one is dealt out.
    """
    counts = np.array([len(h) for h in hashes])
    owner, hashes = np.repeat(np.arange(len(hashes), dtype=np.int32), counts), np.concatenate(hashes)
    if turns > 1:
        # A share is a range of buckets, and so of fingerprints.
        low, high = (-(-(buckets * t // turns << 32) // buckets) for t in (turn, turn + 1))
        upper = hashes >> np.uint64(32)
        now = np.flatnonzero((upper >= low) & (upper < high))
        owner, hashes = owner[now], hashes[now]
    bucket = bucket_of(hashes, buckets)
    order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
    bucket, owner, hashes = bucket[order], owner[order], hashes[order].astype(kind)
    keys, ids = np.array(keys, np.int64), np.array(ids, np.int64)
    new = np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)]
    starts = np.flatnonzero(new)
    # Where the strings of each document in each bucket start.
    own = np.flatnonzero(new | np.r_[True, owner[1:] != owner[:-1]][: len(bucket)])
    count, owner = np.diff(np.r_[own, len(bucket)]).astype("<u4"), owner[own]
    first = np.searchsorted(own, starts)
    rows = []
    for start, end, a, b in zip(starts, [*starts[1:], len(bucket)], first, [*first[1:], len(own)]):
        rows.append((bucket[start], keys[owner[a:b]].tobytes(), ids[owner[a:b]].tobytes(), count[a:b].tobytes(), hashes[start:end].tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "keys", "ids", "counts", "hashes"])


DEALT = "bucket bigint, keys binary, ids binary, counts binary, hashes binary"


def equal_together(hashes: np.ndarray) -> np.ndarray:
    """An order of the fingerprints in which equal ones are neighbours.

    Plain numbers are sorted several times faster than their places, so each number holds its place in its last bits.
    """
    bits = np.uint64(len(hashes).bit_length())
    numbers = hashes.astype(np.uint64) << bits | np.arange(len(hashes), dtype=np.uint64)
    numbers.sort()
    order = (numbers & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    if hashes.itemsize * 8 + int(bits) > 64:
        # The first bits of the fingerprints were lost, so different ones may be mixed.
        numbers >>= bits
        ranked = hashes[order]
        if np.any((numbers[1:] == numbers[:-1]) & (ranked[1:] != ranked[:-1])):
            return np.argsort(hashes)
    return order


def pack_marks(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The marks of each range as bits that fill whole bytes."""
    n_bytes = (ends - starts + 7) // 8
    last = np.cumsum(n_bytes)
    bits = np.zeros(n_bytes.sum() * 8, bool)
    first = (last - n_bytes) * 8
    bits[within(first, first + ends - starts)] = marks[within(starts, ends)]
    packed = np.packbits(bits).tobytes()
    return [packed[a:b] for a, b in zip((last - n_bytes).tolist(), last.tolist())]


def mark_repeats(dealt: DataFrame, kind: str, earlier: bool) -> DataFrame:
    """Sort each bucket and mark the strings that a document of another id holds, or only of a smaller one.

    Returns, for each document ``key`` with any, the ``marks`` of each bucket: a bit for each string, in the
    order in which the document sent them.
    """

    def sort(frame: pd.DataFrame) -> pd.DataFrame:
        hashes, keys, ids, counts = (
            np.frombuffer(b"".join(frame[name]), t) for name, t in (("hashes", kind), ("keys", "<i8"), ("ids", "<i8"), ("counts", "<u4"))
        )
        order = equal_together(hashes)
        ranked = hashes[order]
        same = ranked[1:] == ranked[:-1]
        # Strings that occur once need no look at their documents.
        again = np.flatnonzero(np.r_[False, same] | np.r_[same, False])
        order, ranked = order[again], ranked[again]
        owners = np.repeat(ids, counts)[order]
        starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][: len(ranked)])
        times = np.diff(np.r_[starts, len(ranked)])
        first = np.repeat(np.minimum.reduceat(owners, starts), times)
        marks = np.zeros(len(hashes), bool)
        marks[order] = owners > first if earlier else np.repeat(np.maximum.reduceat(owners, starts), times) > first
        ends = np.cumsum(counts, dtype=np.int64)
        sums = np.r_[0, np.cumsum(marks)]
        marked = np.flatnonzero(sums[ends] > sums[ends - counts])
        packed = pack_marks(marks, ends[marked] - counts[marked], ends[marked])
        return pd.DataFrame({"key": keys[marked], "bucket": frame["bucket"].iloc[0], "marks": packed})

    return dealt.groupBy("bucket").applyInPandas(sort, "key bigint, bucket bigint, marks binary")


def by_document(marks: DataFrame) -> DataFrame:
    """All marks of each document together; there is one entry for each bucket at most."""
    return marks.groupBy("key").agg(F.collect_list(F.struct("bucket", "marks")).alias("marks"))


def mark_columns(marks: Column) -> list[Column]:
    """The collected marks of a document as two plain lists, which are quicker to hand to Python than one of structs."""
    return [marks["bucket"].alias("marked_in"), marks["marks"].alias("marks")]


def marked_in_turns(rows: DataFrame, deal: Callable[..., Iterator[pd.DataFrame]], kind: str, earlier: bool, purpose: str) -> DataFrame:
    """All marks of each document, where ``deal`` turns frames of ``rows`` and the number of a turn into dealt ones."""
    marks = []
    for turn in range(TURNS):
        dealt = rows.mapInPandas(lambda frames, turn=turn: deal(frames, turn), DEALT)
        marks.append(written(mark_repeats(dealt, kind, earlier), purpose))
        release_shuffles(rows.sparkSession)
    return by_document(reduce(DataFrame.unionAll, marks))


def marked(hashes: list[np.ndarray], buckets: int, marked_in: Sequence, marks: Sequence) -> list[np.ndarray]:
    """Which of each document's fingerprints were marked.

    ``marked_in`` has the buckets in which a document has marks, and ``marks`` the marks of each; None means none.
    """
    counts = [len(own) for own in hashes]
    ends = np.cumsum(counts)[:-1]
    found = np.zeros(sum(counts), bool)
    rows = [i for i, own in enumerate(marks) if own is not None and counts[i]]
    if rows:
        # By bucket, fingerprints keep their order within a document.
        bucket = bucket_of(np.concatenate(hashes), buckets)
        order = np.argsort(bucket.astype(np.uint16) if buckets < 1 << 16 else bucket, kind="stable")
        place = (bucket * len(counts) + np.repeat(np.arange(len(counts)), counts))[order]
        sent = np.concatenate([marked_in[i] for i in rows]).astype(np.int64) * len(counts) + np.repeat(rows, [len(marks[i]) for i in rows])
        low, high = np.searchsorted(place, sent), np.searchsorted(place, sent, side="right")
        packed = [own for i in rows for own in marks[i]]
        # The marks of a bucket fill whole bytes.
        bits = np.cumsum([0, *map(len, packed)])[:-1] * 8
        found[order[within(low, high)]] = np.unpackbits(np.frombuffer(b"".join(packed), np.uint8))[within(bits, bits + high - low)]
    return np.split(found, ends)


def stretches(starts: np.ndarray, before: int, after: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the union of the ranges from ``start - before`` to ``start + after``, within 0 to ``n``."""
    if not len(starts):
        return starts, starts
    low, high = np.maximum(starts - before, 0), np.minimum(starts + after, n)
    new = np.flatnonzero(low[1:] > high[:-1]) + 1
    return low[np.r_[0, new]], high[np.r_[new - 1, len(high) - 1]]


def within(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of disjoint ranges."""
    lengths = np.maximum(ends - starts, 0)
    return np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]].astype(np.int64), lengths) + np.arange(lengths.sum())


def places_in(starts: Sequence[bytes], ends: Sequence[bytes]) -> list[np.ndarray]:
    """All positions of each document's ranges, whose starts and ends are packed as 64-bit numbers."""
    last = np.cumsum([len(own) // 8 for own in starts])
    low, high = (np.frombuffer(b"".join(own), "<i8") for own in (starts, ends))
    return np.split(within(low, high), np.r_[0, np.cumsum(np.maximum(high - low, 0))][last[:-1]])


def few_at_once(frames: Iterator[pd.DataFrame], size: int = TEXT_AT_ONCE) -> Iterator[pd.DataFrame]:
    """Frames whose texts make up about ``size`` bytes."""
    for frame in frames:
        if len(frame):
            part = np.cumsum([len(t) for t in frame["bytes"]]) // size
            for _, own in frame.groupby(part, sort=False):
                yield own.reset_index(drop=True)


def remove_repeats(docs: DataFrame, length: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace ``text`` by its remaining bytes, and add ``n_bytes``, ``n_removed`` and ``spans``.

    Texts are UTF-8 bytes; NULL counts as empty. A byte goes if a string of ``length`` bytes that covers it also
    starts in a document with a smaller id; strings are judged on the input. ``spans`` are the maximal removed
    runs as (start, end). Rows of the same id do not affect each other, and rows without id come after all
    others. ``text`` becomes binary, as a cut may fall inside a character. ``length`` must be at least 28.
    """
    sample = length - PERIOD + 1
    others = [c for c in docs.columns if c != text]
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = docs.select(
        F.struct(*others).alias("row"),
        content.alias("bytes"),
        F.coalesce(F.col(id).cast("bigint"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(F.lit(1), id, F.coalesce(F.col(text), F.lit(""))).alias("key"),
    )
    total = rows.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    buckets = LEAST_BUCKETS + total // BUCKET_BYTES

    def samples(frames: Iterator[pd.DataFrame], turn: int) -> Iterator[pd.DataFrame]:
        for f in few_at_once(frames):
            hashes = all_hashes(f["bytes"], all_sample_places([len(t) for t in f["bytes"]], sample), sample)
            yield deal_out(hashes, f["key"], f["same"], buckets, "<u4", turn, TURNS)

    # Copies of a text share one number here, as their strings need no comparison with each other.
    numbered = rows.select("bytes", "key", F.xxhash64("bytes").alias("same"))
    ranked = marked_in_turns(numbered, samples, "<u4", earlier=False, purpose="shared-samples")
    # Whole copies need no comparison: all their strings are in the earliest document of the same text.
    digests = rows.where(F.octet_length("bytes") >= length).select("id", "key", F.sha2("bytes", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(first, "digest").where("id > first").select("key", F.lit(True).alias("copy")).distinct()
    known = written(ranked.join(copies, "key", "full"), "repeated-samples")
    release_shuffles(docs.sparkSession)

    def suspects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in few_at_once(frames):
            # Copies go whole, so their strings need no look.
            sizes = [0 if copy is True or marks is None else len(t) for t, marks, copy in zip(f["bytes"], f["marks"], f["copy"])]
            at = all_sample_places(sizes, sample)
            shared = marked(all_hashes(f["bytes"], at, sample), buckets, f["marked_in"], f["marks"])
            # The strings of full length around a marked sample.
            near = [stretches(own[m], PERIOD - 1, 1, n - length + 1) for own, m, n in zip(at, shared, sizes)]
            starts, ends = ([x[side].astype("<i8").tobytes() for x in near] for side in (0, 1))
            yield f.drop(columns=["marked_in", "marks"]).assign(starts=starts, ends=ends)

    kind = rows.schema["row"].dataType.simpleString()
    fields = "bytes binary, id bigint, key bigint, copy boolean, starts binary, ends binary"
    near = rows.join(known, "key", "left").select("row", "bytes", "id", "key", "copy", *mark_columns(F.col("marks")))
    near = written(near.mapInPandas(suspects, f"row {kind}, {fields}"), "suspect-strings")
    release_shuffles(docs.sparkSession)

    open_rows = F.octet_length("starts") > 0
    suspect = near.where(open_rows).select("bytes", "id", "key", "starts", "ends")

    def strings(frames: Iterator[pd.DataFrame], turn: int) -> Iterator[pd.DataFrame]:
        for f in few_at_once(frames):
            hashes = all_hashes(f["bytes"], places_in(f["starts"], f["ends"]), length)
            yield deal_out(hashes, f["key"], f["id"], buckets, "<u8", turn, TURNS)

    repeated = marked_in_turns(suspect, strings, "<u8", earlier=True, purpose="repeated-strings")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in few_at_once(frames):
            at = places_in(*([b"" if marks is None else own for own, marks in zip(f[side], f["marks"])] for side in ("starts", "ends")))
            repeated = marked(all_hashes(f["bytes"], at, length), buckets, f["marked_in"], f["marks"])
            kept, spans = [], []
            for content, copy, own, m in zip(f["bytes"], f["copy"], at, repeated):
                low, high = (np.array([0]), np.array([len(content)])) if copy is True else stretches(own[m], 0, length, len(content))
                kept.append(b"".join(content[a:b] for a, b in zip([0, *high], [*low, len(content)])))
                spans.append([{"start": a, "end": b} for a, b in zip(low.tolist(), high.tolist())])
            yield f[["row", "bytes"]].assign(bytes=kept, n_bytes=[len(t) for t in f["bytes"]], spans=spans)

    result = f"row {kind}, bytes binary, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>"
    columns = ["row", "bytes", "copy", "starts", "ends"]
    # Only texts with suspect strings are shuffled once more.
    decided = near.where(~open_rows).select(*columns, *mark_columns(F.lit(None).cast(repeated.schema["marks"].dataType)))
    rest = near.where(open_rows).join(repeated, "key", "left").select(*columns, *mark_columns(F.col("marks")))
    done = decided.unionAll(rest).mapInPandas(cut, result)
    kept_names = [F.col("bytes").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_bytes", "n_removed", "spans")]
    return done.select(*kept_names, "n_bytes", (F.col("n_bytes") - F.octet_length("bytes")).cast("bigint").alias("n_removed"), "spans")
