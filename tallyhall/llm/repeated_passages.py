"""Remove passages that repeat across a corpus, found with suffix arrays.

A text of ``length`` bytes is repeated when the same bytes start earlier in the corpus: in a document
with a smaller id, or further up in the same one.  Every repeated byte goes, the first copy stays.

Each window of ``length`` bytes is marked by the smallest hash of the short strings in it.
Equal windows have equal marks, so only stretches whose mark occurs twice can repeat
anything.  They are dealt to shards by mark, and each shard sorts its stretches' suffixes: windows that are
equal stand next to each other in its suffix array.  Where a mark is so common that its stretches would overfill a
shard, they are cut into single windows, and each window is dealt by a hash of all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhall.llm.suffix_array import common_prefixes, suffix_array
from tallyhall.llm.texts import blocks, documents, id_and_text, staged

LENGTH = 100
GRAM = 16  # bytes hashed together; a power of two
BLOCK_BYTES = 4 << 20
PART_BYTES = 1 << 18  # hashed at once
SHARD_BYTES = 6 << 20

# No UTF-8 text has this byte, so no match reaches across it.
BETWEEN = b"\xff"


def _over_windows(least, values: np.ndarray, width: int) -> np.ndarray:
    """``least`` (np.minimum or np.maximum) of every ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = least(values[:-step], values[step:])
        span += step
    return values


def string_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    span = 1
    while span < GRAM:
        hashes = hashes[:-span] * np.uint64(0x9E3779B97F4A7C15) + hashes[span:]
        hashes ^= hashes >> np.uint64(29)
        span *= 2
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def window_marks(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a window of ``length`` bytes, the smallest hash of the ``GRAM``-byte strings in it.

    Also returns where strings start that are the smallest of one window after another and stand there twice.
    """
    width = length - GRAM + 1
    edge = np.zeros(width - 1, np.uint64)
    marks = np.empty(len(data) - length + 1, np.uint64)
    places, found = [], []
    # A part at a time: the arrays that a mark is taken from are many times as large as the text.
    for at in range(0, len(marks), PART_BYTES):
        hashes = string_hashes(data[at:at + PART_BYTES + length - 1])
        part = marks[at:at + PART_BYTES] = _over_windows(np.minimum, hashes, width)
        # A string is the smallest of some window if no window that has it has only smaller marks.
        least = np.flatnonzero(hashes == _over_windows(np.maximum, np.concatenate([edge, part, edge]), width))
        places.append(least + at)
        found.append(hashes[least])
    # Windows of two parts may share their smallest string.
    least, first = np.unique(np.concatenate(places), return_index=True)
    hashes = np.concatenate(found)[first]
    again = (hashes[1:] == hashes[:-1]) & (np.diff(least) <= width)
    return marks.view(np.int64), least[:-1][again]


@dataclass
class Stretches:
    """Runs of window starts with one mark: the text's row, where its piece lies, first and last start.

    ``folded`` runs may repeat themselves.
    """

    row: np.ndarray
    offset: np.ndarray
    first: np.ndarray
    last: np.ndarray
    mark: np.ndarray
    folded: np.ndarray
    data: bytes

    @classmethod
    def of(cls, texts: list[bytes], length: int) -> Iterator[Stretches]:
        """Stretches of all windows of the texts, in blocks of about ``BLOCK_BYTES``."""
        held: list[tuple[int, int, bytes]] = []
        size = 0
        for row, text in enumerate(texts):
            for at in range(0, max(1, len(text) - length + 1), BLOCK_BYTES):
                piece = text[at:at + BLOCK_BYTES + length - 1]
                if len(piece) >= length:
                    held.append((row, at, piece))
                    size += len(piece)
                if size >= BLOCK_BYTES:
                    yield cls._of_pieces(held, length)
                    held, size = [], 0
        if held:
            yield cls._of_pieces(held, length)

    @classmethod
    def _of_pieces(cls, held: list[tuple[int, int, bytes]], length: int) -> Stretches:
        data = b"".join(p for _, _, p in held)
        sizes = np.array([len(p) for _, _, p in held])
        begins = np.cumsum(sizes) - sizes
        marks, twice = window_marks(np.frombuffer(data, np.uint8), length)
        new = np.append(True, marks[1:] != marks[:-1])
        new[begins] = True
        stops = begins + sizes - length + 1  # the first start whose window leaves the piece
        new[stops[:-1]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(marks)) - 1
        folded = np.zeros(len(first), bool)
        twice = np.minimum(twice, stops[np.searchsorted(begins, twice, side="right") - 1] - 1)
        folded[np.searchsorted(first, twice, side="right") - 1] = True
        piece = np.searchsorted(begins, first, side="right") - 1
        inside = first < stops[piece]
        first, last, piece, folded = first[inside], last[inside], piece[inside], folded[inside]
        rows, offsets = np.array([r for r, _, _ in held]), np.array([a for _, a, _ in held])
        return cls(rows[piece], offsets[piece] - begins[piece], first, last, marks[first], folded, data)


def _marked(length: int):
    """Marks of each text; one that a block has twice is ``known`` to repeat, and sent on once to be matched."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes=BLOCK_BYTES):
            keys = block["key"].to_numpy()
            for found in Stretches.of([t.as_py() for t in block["text"]], length):
                order = np.lexsort((found.row, found.mark))
                mark, key = found.mark[order], keys[found.row[order]]
                new_mark = np.append(True, mark[1:] != mark[:-1])
                new = new_mark | np.append(True, key[1:] != key[:-1])
                known = ~new_mark | np.append(~new_mark[1:], False) | found.folded[order]
                # The copies need no matching: they go by their own keys, not by the mark's.
                copies = np.where(new_mark, 0, key)
                yield pa.record_batch([key[new], mark[new], copies[new], known[new].astype(np.int32) + 1],
                                      ["key", "mark", "copy", "times"])

    return of_batches


def repeated_marks(texts: DataFrame, length: int) -> DataFrame:
    """``key`` and the ``marks`` of each text's stretches that may repeat."""
    found = texts.select("key", "text").mapInArrow(_marked(length), "key long, mark long, copy long, times int")
    times = F.sum("times").over(Window.partitionBy("mark", "copy"))
    return (found.withColumn("all_times", times).where("all_times > 1")
            .groupBy("key").agg(F.collect_list("mark").alias("marks")))


def _stretches(length: int, shards: int):
    """The bytes of stretches that may repeat, with their shard.  Of equal ones in a block only the first
    keeps them; the others repeat it wholly and come without bytes, dealt evenly.  The same holds for the
    windows that stretches with ``common`` marks are cut into."""
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes=BLOCK_BYTES):
            ids, keys = block["id"].to_numpy(), block["key"].to_numpy()
            marks = np.unique(block["marks"].flatten().to_numpy())
            common = set(block["common"].flatten().to_pylist())
            for found in Stretches.of([t.as_py() for t in block["text"]], length):
                at = np.flatnonzero(np.isin(found.mark, marks))
                begin = found.first[at] + found.offset[at]
                at = at[np.lexsort((begin, keys[found.row[at]], ids[found.row[at]]))]
                seen: dict[bytes, tuple[int, int, int]] = {}
                rows = []
                for row, offset, first, last, mark in zip(*(c[at].tolist() for c in (
                        found.row, found.offset, found.first, found.last, found.mark))):
                    text = found.data[first:last + length]
                    place = int(ids[row]), int(keys[row]), first + offset
                    if seen.setdefault(text, place) != place:
                        rows.append((place[2] % shards, *place, len(text), None))
                    elif mark not in common:
                        rows.append((mark % shards, *place, len(text), text))
                    else:
                        for i in range(len(text) - length + 1):
                            window, at = text[i:i + length], (*place[:2], place[2] + i)
                            new = seen.setdefault(window, at) == at
                            rows.append(((crc32(window) if new else at[2]) % shards, *at, length, window if new else None))
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), (
                        pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                          ["shard", "id", "key", "start", "size", "text"])

    return of_batches


def dealt_stretches(texts: DataFrame, length: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The stretches of the texts that may repeat, dealt to shards of about ``shard_bytes``."""
    marks = staged(repeated_marks(texts, length), "marks")
    size = 3 * length // 2  # of a stretch, on average
    each = marks.select("key", F.explode("marks").alias("mark"))
    common = staged(each.groupBy("mark").count().where(F.col("count") * size > shard_bytes), "common-marks")
    count = marks.agg(F.sum(F.size("marks"))).first()[0] or 0
    windows = (common.agg(F.sum("count")).first()[0] or 0) * (size - length + 1)
    shards = (count * size + windows * length) // shard_bytes + 1
    with_common = each.join(common, "mark").groupBy("key").agg(F.collect_list("mark").alias("common"))
    marks = marks.join(with_common, "key", "left")
    return texts.join(marks, "key").mapInArrow(
        _stretches(length, shards), "shard int, id long, key long, start long, size long, text binary")


def repeats_of_shard(length: int):
    """A function from a shard's stretches to the spans in them that repeat earlier text."""
    def of_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("id", "key", "start")])
        where = group["key"].to_numpy(), group["start"].to_numpy()
        known = group["text"].is_null().to_numpy()
        stretches, sizes = group["text"].to_pylist(), group["size"].to_numpy()
        spans = [(where[0][known], where[1][known], where[1][known] + sizes[known])]
        seen: dict[bytes, int] = {}
        for i, text in enumerate(stretches):
            if text is None:
                continue
            j = seen.setdefault(text, i)
            if (where[0][i], where[1][i]) != (where[0][j], where[1][j]):
                spans.append(([where[0][i]], [where[1][i]], [where[1][i] + len(text)]))
        if seen:
            texts, first = [*seen], np.array([*seen.values()])
            sorted_ones = np.flatnonzero(may_repeat(texts, length))
            if len(sorted_ones):
                spans.append(_repeats([texts[i] for i in sorted_ones], *(w[first[sorted_ones]] for w in where), length))
        key, start, end = (np.concatenate(c).astype(np.int64) for c in zip(*spans))
        return pa.table({"key": key, "start": start, "end": end})

    return of_group


def may_repeat(texts: list[bytes], length: int) -> np.ndarray:
    """Which of some different stretches may share a window of ``length`` bytes, with another one or within themselves.

    All windows of a stretch have one mark.  Its string then stands in both windows, and one of them in a longer stretch.
    """
    sizes = np.array([len(t) for t in texts])
    least, stands = np.empty(len(texts), np.uint64), np.empty(len(texts), np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PART_BYTES, prepend=-1, append=-1))
    for at, end in zip(cuts, cuts[1:]):
        size = sizes[at:end]
        begins = np.cumsum(size) - size
        hashes = string_hashes(np.frombuffer(b"".join(texts[at:end]), np.uint8))
        # Strings that reach into the next stretch are in no window.
        across = (begins[1:, None] - np.arange(1, GRAM)).ravel()
        hashes[across] = np.uint64(2 ** 64 - 1)
        least[at:end] = np.minimum.reduceat(hashes, begins)
        stands[at:end] = np.add.reduceat(hashes == np.repeat(least[at:end], size)[:len(hashes)], begins, dtype=np.int64)
    mark = np.unique(least, return_inverse=True)[1]
    return (np.bincount(mark, stands)[mark] > 1) & (np.bincount(mark, sizes > length)[mark] > 0)


def _repeats(texts: list[bytes], key: np.ndarray, start: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Spans of the texts, which come in corpus order, whose windows occur earlier in them."""
    data = np.frombuffer(BETWEEN.join([*texts, b""]), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    order = suffix_array(data)
    shared = common_prefixes(data, order)[order]
    whole = np.repeat((begins + sizes - 1 - length).astype(order.dtype), sizes) >= np.arange(len(data), dtype=order.dtype)
    groups = np.flatnonzero(shared < length)
    places = np.where(whole[order], order, len(data))
    earliest = np.repeat(np.minimum.reduceat(places, groups), np.diff(groups, append=len(data)))
    late = np.sort(order[whole[order] & (order > earliest)])
    if not len(late):
        return (np.empty(0, np.int64),) * 3
    text = np.searchsorted(begins, late, side="right") - 1
    new = np.append(True, (np.diff(late) > 1) | (np.diff(text) > 0))
    first, last = late[new], late[np.append(new[1:], True)]
    text = text[new]
    return key[text], start[text] + first - begins[text], start[text] + last - begins[text] + length


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each text and take them out of it.  Columns after the first five stay."""
    for batch in blocks(batches, block_bytes=BLOCK_BYTES):
        rows = []
        for doc, key, text, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "key")), batch["text"],
                                         batch["spans"].to_pylist()):
            text, kept, at, removed = text.as_py(), [], 0, []
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if removed and start <= at:
                    removed[-1]["end"] = at = max(at, end)
                else:
                    kept.append(text[at:start])
                    removed.append({"start": start, "end": end})
                    at = end
            rows.append((doc, key, len(text), removed, b"".join([*kept, text[at:]])))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, (
            pa.int64(), pa.int64(), pa.int64(), span, pa.binary()))] + batch.columns[5:],
                              ["doc_id", "key", "n_bytes", "removed", "kept", *batch.schema.names[5:]])


def remove_repeats(docs: DataFrame, length: int = LENGTH, key: str | None = None, also: str | None = None,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Every row's ``doc_id``, ``key``, ``n_bytes``, ``removed`` spans (start, end in bytes) and ``kept`` bytes.

    A null text is empty.  A null id counts as the smallest.  ``key`` names a column with a unique number for each row,
    which also orders rows of one id.  Without it rows that repeat both id and text are
    one document: they lose the same bytes.  ``also`` names one more column that stays, such as a struct of all others.
    ``length`` is more than ``GRAM``.  A cut may part the bytes of a character; make_valid_utf8 mends such a text.
    An empty table gives an empty one.
    """
    if length <= GRAM:
        raise ValueError(f"length must be more than {GRAM}")
    texts = id_and_text(docs, binary=True, also=[c for c in (key, also) if c])
    # The texts meet their marks and their spans in two joins with the same columns, so that Spark shuffles them once.
    texts = texts.select("doc_id", F.coalesce("doc_id", F.lit(-2 ** 63)).alias("id"), "text",
                         (F.coalesce(F.col(key), F.lit(-1)) if key else F.xxhash64("doc_id", "text")).alias("key"),
                         *([F.col(also).alias("also")] if also else []))
    spans = dealt_stretches(texts, length, shard_bytes).groupBy("shard").applyInArrow(repeats_of_shard(length), "key long, start long, end long")
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = texts.join(spans, "key", "left").select("doc_id", "key", "id", "text", "spans", *(["also"] if also else []))
    schema = StructType.fromDDL(
        "doc_id long, key long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    found = joined.mapInArrow(_cut, schema.add(joined.schema["also"]) if also else schema)
    return found.withColumnRenamed("also", also) if also else found


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated passages of 100 bytes and more from all documents."""
    done = remove_repeats(documents(spark, tables))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return done.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
