"""Removal of passages that an earlier document has already, found with a Burrows-Wheeler transform.

Every passage of 50 bytes holds an anchor: the 32 bytes in it with the smallest hash.
Equal passages have equal anchors, so a text is cut into pieces, each with all
passages around one anchor, and pieces of one anchor meet in one task.  There a
Burrows-Wheeler transform of the pieces tells where neighbouring suffixes differ:
intervals of suffixes with a common prefix are extended to the left, breadth first,
which finds common prefixes in order of length.  It stops at 50 bytes, so longer
common prefixes cost nothing more.

Short anchors would be common phrases that ever more documents share by chance.  Long
ones would cut texts into many pieces, so hashes are ordered by their smaller half:
16 bytes that stay the smallest for long keep the anchor on one of their two sides.

Anchors that only one document has are left out before anything but their hashes is
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlake.llm.words import let
from medlake.session import write_checkpoint

LENGTH = 50
ANCHOR = 32
#: Bits that mark shared anchors, 32 MB; where more data fills them, more pieces are compared in vain.
MARKS = 1 << 28
#: Ranges of anchors that are counted apart; one takes about 30 MB for 30 GB of text.
RANGES = 1 << 10
RANGE_SHIFT = 64 - 10
#: Pieces that meet in one task; they take about 70 bytes each.
PIECES_AT_ONCE = 20_000
#: Documents with one anchor from which on their equal pieces are merged before the shuffle to one task.
FREQUENT = 10_000
#: Texts that are hashed together, in bytes; their hashes fit the processor's cache.
BYTES_AT_ONCE = 1 << 15
#: Spans that every executor can hold; they take about 40 bytes each.
BROADCAST_SPANS = 1_000_000
#: Ends a piece; UTF-8 has no such byte.
END = 0xFF
KEYS = ["doc_id", "text_hash"]


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """Each text without the bytes of passages that also start in a document with a smaller doc_id.

    Texts count as UTF-8 bytes; a passage is 50 of them.  Returns one row per row of
    ``docs``: ``doc_id``, ``n_bytes``, ``removed`` (array of ``start`` and ``stop``,
    in order and apart from each other) and ``kept``, the other bytes.  A character
    may lose a part of its bytes.

    Null and empty texts have no bytes.  Rows of one doc_id are one document and
    remove nothing from each other.  Rows without doc_id count as one document after
    all others.  An empty table gives an empty one; further columns are ignored.
    """
    docs = docs.select("doc_id", "text", F.hash("text").alias("text_hash"))  # tells texts of one doc_id apart
    spans = write_checkpoint(_merged(_shared_spans(docs)))
    size = spans.agg(F.sum(F.size("removed"))).first()[0] or 0
    found = docs.join(
        F.broadcast(spans) if size <= BROADCAST_SPANS else spans,
        (_order(docs["doc_id"]) == spans["doc_id"]) & (docs["text_hash"] == spans["text_hash"]), "left",
    )
    data = F.coalesce(docs["text"], F.lit("")).cast("binary")

    def kept(whole):
        parts = F.transform("kept", lambda k: F.substring(whole, k["start"] + 1, k["stop"] - k["start"]))
        return F.concat(
            F.aggregate(parts, F.lit(b""), lambda left, right: F.concat(left, right)),
            F.substring(whole, F.col("rest") + 1, F.length(whole)),
        )

    return found.select(
        docs["doc_id"], F.length(data).cast("long").alias("n_bytes"),
        F.coalesce("removed", F.array().cast("array<struct<start:int,stop:int>>")).alias("removed"),
        F.when(F.col("removed").isNull(), data).otherwise(let(data, kept)).alias("kept"),
    )


def _order(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(np.iinfo("int64").max))


def _shared_spans(docs: DataFrame) -> DataFrame:
    """Parts of texts to remove as ``doc_id``, ``text_hash``, ``start``, ``stop``; they may overlap."""
    texts = docs.where(F.length("text") > 0).select(_order(F.col("doc_id")).alias("doc_id"), "text_hash", "text")
    anchors = write_checkpoint(_shared_anchors(texts))
    expected, most = anchors.agg(F.sum("count"), F.max("count")).first()
    groups = max(1, math.ceil((expected or 0) / PIECES_AT_ONCE))
    group = F.pmod(F.xxhash64("anchor"), F.lit(groups))

    def pieces(marks: np.ndarray) -> DataFrame:
        return texts.mapInArrow(_marked_pieces(marks), "doc_id long, text_hash int, start int, anchor int, piece binary")

    shared, frequent = _marks(anchors), _marks(anchors.where(F.col("count") > FREQUENT))
    spans = pieces(shared & ~frequent).groupBy(group).applyInPandas(
        _spans_in_group, "doc_id long, text_hash int, start int, stop int"
    )
    return spans.union(_spans_of_frequent(pieces(frequent), group)) if (most or 0) > FREQUENT else spans


def _shared_anchors(texts: DataFrame) -> DataFrame:
    """Anchors that several texts have, as ``anchor`` and ``count``.

    Nearly all anchors differ, so they are shuffled as packed arrays of a range each instead of as rows.
    """
    packed = texts.select("text").mapInArrow(_anchors, "range int, anchors binary").where(F.length("anchors") > 0)
    return packed.groupBy("range").applyInPandas(_repeated, "anchor long, count long")


def _spans_of_frequent(pieces: DataFrame, group: Column) -> DataFrame:
    """The same for anchors of very many documents: equal pieces are merged before they meet in one task."""
    pieces = write_checkpoint(pieces.withColumn("piece_hash", F.xxhash64("piece")))  # few, and read twice
    different = pieces.groupBy("anchor", "piece_hash", "piece").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    compared = different.groupBy(group).applyInPandas(
        lambda some: _compared(some)[["anchor", "piece_hash", "first", "spans"]],
        "anchor int, piece_hash long, first long, spans array<struct<start:int,stop:int>>",
    )
    places = pieces.select(*KEYS, "start", F.length("piece").alias("length"), "anchor", "piece_hash")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("length").alias("stop")))
    found = places.join(compared, ["anchor", "piece_hash"]).withColumn(
        "span", F.explode(F.when(F.col("doc_id") > F.col("first"), whole).otherwise(F.col("spans")))
    )
    return found.select(*KEYS, (F.col("start") + F.col("span.start")).alias("start"), (F.col("start") + F.col("span.stop")).alias("stop"))


def _merged(spans: DataFrame) -> DataFrame:
    """Per text what is ``removed``, what is ``kept`` before it, and where the ``rest`` begins."""
    before = Window.partitionBy(*KEYS).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    numbered = spans.withColumn("reached", F.max("stop").over(before)).withColumn(
        "number", F.sum(F.coalesce((F.col("start") > F.col("reached")).cast("int"), F.lit(1))).over(
            Window.partitionBy(*KEYS).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
        )
    )
    merged = numbered.groupBy(*KEYS, "number").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return merged.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("removed")).select(
        *KEYS, "removed", F.element_at("removed", -1)["stop"].alias("rest"),
        F.transform("removed", lambda r, i: F.struct(
            F.when(i == 0, 0).otherwise(F.get("removed", i - 1)["stop"]).alias("start"), r["start"].alias("stop")
        )).alias("kept"),
    )


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different anchors of each text, those of many texts together by range."""
    for batch in batches:
        found = [np.zeros(0, dtype="int64")]
        for _, data, offsets in _some_texts(batch.column("text")):
            row, _, _, anchor = cut(data, offsets)
            order = np.argsort(anchor, kind="stable")
            row, anchor = row[order], anchor[order]
            found.append(anchor[np.r_[True, (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])][: len(row)]])
        anchors = np.sort(np.concatenate(found))
        ends = np.searchsorted(anchors >> RANGE_SHIFT, np.arange(-RANGES // 2, RANGES // 2), "right")
        offsets = np.append(0, ends * anchors.itemsize).astype("int32")
        packed = pa.Array.from_buffers(pa.binary(), RANGES, [None, pa.py_buffer(offsets), pa.py_buffer(anchors)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(RANGES, dtype="int32")), packed], names=["range", "anchors"])


def _repeated(packed: pd.DataFrame) -> pd.DataFrame:
    anchors, counts = np.unique(np.frombuffer(b"".join(packed.anchors), dtype="int64"), return_counts=True)
    return pd.DataFrame({"anchor": anchors[counts > 1], "count": counts[counts > 1]})


def _marks(anchors: DataFrame) -> np.ndarray:
    """One bit for each shared anchor, as a table of MARKS bits."""
    bit = F.pmod("anchor", F.lit(MARKS))
    words = anchors.groupBy(F.shiftright(bit, 5).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(anchor & 31 as int))")).alias("bits")
    )
    table = np.zeros(MARKS // 32, dtype="uint32")
    rows = words.toArrow()  # no more than the table has words
    table[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().astype("uint32")
    return table


def _marked_pieces(marks: np.ndarray) -> Callable:
    """Pieces whose anchors are marked, with their place."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in _some_texts(batch.column("text")):
                row, start, stop, anchor = cut(data, offsets)
                bit = anchor & (MARKS - 1)
                of = np.flatnonzero(marks[bit >> 5] >> (bit & 31).astype("uint32") & 1)
                whole, text = data.tobytes(), pa.array(row[of] + first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(text), batch.column("text_hash").take(text),
                        pa.array((start[of] - offsets[row[of]]).astype("int32")), pa.array((anchor[of] >> 32).astype("int32")),
                        pa.array([whole[a:b] for a, b in zip(start[of].tolist(), stop[of].tolist(), strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "text_hash", "start", "anchor", "piece"],
                )

    return pieces


def _some_texts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts of about BYTES_AT_ONCE: the first one's number, all bytes, and where each text begins and the last ends."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype="int64")[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype="uint8") if len(texts) else np.zeros(0, "uint8")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of texts that follow each other: number of the text, first byte, end, and hash of the anchor.

    A piece holds all passages next to each other that have one anchor.
    """
    n = len(data) - LENGTH + 1  # passages, those across two texts included
    if n < 1:
        none = np.zeros(0, dtype="int64")
        return none, none, none, none
    hashes, length = data.astype("uint64"), 1
    while length < ANCHOR // 2:
        hashes = _mixed(hashes[:-length], hashes[length:])
        length *= 2
    left, right, half = hashes[:-length], hashes[length:], np.uint64(32)
    hashes = (np.minimum(left, right) >> half << half) | (_mixed(left, right) >> half)
    span, wanted = 1, LENGTH - ANCHOR + 1
    while span < wanted:
        step = min(span, wanted - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    text_end = np.repeat(offsets[1:], np.diff(offsets))[:n]
    inside = np.arange(LENGTH, n + LENGTH) <= text_end
    new = np.ones(n, dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_end[1:] != text_end[:-1])
    start = np.flatnonzero(new)
    of_text = inside[start]
    stop = np.append(start[1:], n)[of_text] + LENGTH - 1
    start = start[of_text]
    row = np.searchsorted(offsets, start, "right") - 1
    stop = np.minimum(stop, offsets[row + 1])
    return row, start, stop, _mixed(hashes[start], hashes[start]).view("int64")


def _compared(pieces: pd.DataFrame) -> pd.DataFrame:
    """Of each different piece, the ``spans`` that a document before its ``first`` one has too.

    Pieces that only one document has and that share nothing are left out.  The first
    document with a piece loses these spans; all later ones lose the whole piece.
    """
    pieces = pieces.reset_index(drop=True)
    compared = np.flatnonzero(pieces.anchor.duplicated(keep=False))
    spans: list[list[dict]] = [[] for _ in range(len(pieces))]
    for number, start, stop in earlier_parts(pieces.piece.to_numpy()[compared].tolist(), pieces["first"].to_numpy()[compared]):
        spans[compared[number]].append({"start": start, "stop": stop})
    pieces["spans"] = spans
    return pieces[(pieces["last"] > pieces["first"]) | (pieces.spans.str.len() > 0)]


def _spans_in_group(places: pd.DataFrame) -> pd.DataFrame:
    of_piece = places.groupby(["anchor", "piece"], sort=False).doc_id
    compared = _compared(of_piece.agg(first="min", last="max").reset_index())
    found = places.merge(compared, on=["anchor", "piece"])
    later = found.doc_id > found["first"]
    whole, parts = found[later], found[~later].explode("spans").dropna(subset="spans")
    return pd.concat([
        whole[KEYS].assign(start=whole.start, stop=whole.start + whole.piece.str.len()),
        parts[KEYS].assign(
            start=parts.start + parts.spans.str.get("start").astype("int64"), stop=parts.start + parts.spans.str.get("stop").astype("int64")
        ),
    ])


def earlier_parts(pieces: list[bytes], documents: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Number of a piece, start and end of each part whose passages a piece of an earlier document has."""
    if not pieces:
        return
    text = np.frombuffer(b"".join(piece + bytes([END]) for piece in pieces), dtype="uint8")
    lengths = np.array([len(piece) + 1 for piece in pieces])
    begins = np.cumsum(lengths) - lengths
    suffixes = _sorted_suffixes(text)
    group = np.cumsum(_differences(text, suffixes)) - 1
    owner = np.repeat(np.arange(len(pieces)), lengths)
    document = documents[owner[suffixes]]
    inside = suffixes + LENGTH < (begins + lengths)[owner[suffixes]]
    # passages of one group are equal; those that run over a piece's end only meet each other
    earliest = np.minimum.reduceat(document, np.flatnonzero(np.r_[True, group[1:] != group[:-1]]))[group]
    starts = np.sort(suffixes[inside & (document > earliest)])
    if len(starts):
        apart = np.flatnonzero((starts[1:] > starts[:-1] + LENGTH) | (owner[starts[1:]] != owner[starts[:-1]]))
        first, last = starts[np.r_[0, apart + 1]], starts[np.r_[apart, len(starts) - 1]]
        number = owner[first]
        yield from zip(number.tolist(), (first - begins[number]).tolist(), (last - begins[number] + LENGTH).tolist(), strict=True)


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Positions of a text in order of the LENGTH bytes from there on."""
    padded = np.concatenate([text, np.zeros(LENGTH + 8, dtype="uint8")])
    keys = np.lib.stride_tricks.as_strided(padded, (len(padded) - 7, 8), (1, 1))
    ranks, length = np.ascontiguousarray(keys).view(">u8")[:, 0].astype("uint64"), 8
    while True:
        order = np.argsort(ranks)
        if length == LENGTH:
            return order[order < len(text)]
        in_order = ranks[order]
        ranks = np.empty(len(order), dtype="uint64")
        ranks[order] = np.cumsum(np.r_[False, in_order[1:] != in_order[:-1]]).astype("uint64")
        step = min(length, LENGTH - length)
        ranks = (ranks << np.uint64(32)) + np.append(ranks[step:], np.zeros(step, dtype="uint64"))
        length += step


def _differences(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Whether each suffix differs within LENGTH bytes from the one sorted before it.

    In order of the transform, ``followers[k][r]`` is the place of suffix r without its
    first 2^k bytes.  Between two differences lies an interval of suffixes that begin
    alike.  Neighbours in it have the next bytes in common too if their followers share
    an interval, so each round up to doubles the length to which differences are known.
    """
    transform = text[suffixes - 1]
    followers = [np.argsort(transform, kind="stable")]
    first = transform[followers[0]]
    differs, length = np.r_[True, first[1:] != first[:-1]], 1
    while length < LENGTH:
        k = min(length, LENGTH - length).bit_length() - 1
        if k == len(followers):
            followers.append(followers[-1][followers[-1]])
        interval = np.cumsum(differs, dtype="int32")[followers[k]]
        differs[1:] |= interval[1:] != interval[:-1]
        length += 1 << k
    return differs
