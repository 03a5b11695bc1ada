"""Pack tokenized documents into training sequences of a fixed length.

Pieces are placed best-fit first.  A local search then exchanges one piece for one,
two for one, or moves a piece between underfull sequences, as long as that
raises the sum of squared fills, until sequences run empty.
"""

from __future__ import annotations

import re
import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.texts import documents, id_and_text, staged
from tallyhall.llm.tokenizer_files import in_folder, plain_tokenizer, word_encoding, word_pattern

CAPACITY = 2048
END = np.array([0], "<u4").tobytes()
GROUP_PIECES = 20_000
KEPT_WORDS = 1_000_000

# Latin, Greek, Cyrillic, Chinese, Japanese and Korean, where every Unicode version tells the same letters.
SETTLED = re.compile("[\0-\u052f\u2010-\u2027\u3000-\u9fff\uac00-\ud7a3]*")


class WordEncoder:
    """Encodes texts word by word and keeps the ids of the words it has met.

    It suits tokenizers that drop white space, as theirs do not depend on what stands
    beyond it.  When it knows ``KEPT_WORDS`` words it starts afresh.
    """

    def __init__(self, path: str):
        self.tokenizer, self.pattern, self.encoding = plain_tokenizer(path), word_pattern(path), word_encoding(path)
        self.words = {}

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if "<|" in text:  # may be a special token
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            plain = text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)
            if SETTLED.fullmatch(plain):
                parts = self.pattern.findall(plain)
            else:  # Python may know newer letters than the tokenizer does
                parts = [plain[at:end] for _, (at, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)]
            ids = self.encoding.encode_ordinary("".join(f"{part} " for part in parts))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        known = self.words
        said = text.split()
        for word in set(said).difference(known):
            known[word] = self._word(word)
        ids = b"".join(map(known.__getitem__, said))
        if len(known) > KEPT_WORDS:
            self.words = {}
        return ids


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process: what one task has met, the next one knows."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids, with an end id 0 added, into pieces of at most ``capacity``.

    Columns: ``doc_id``, ``piece`` from 0, ``start`` and ``length`` in ids, and the
    ``ids`` as little-endian unsigned 32-bit integers.  A null text is empty: its piece is the end id.
    """
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + END
                rows += [(doc, n, at // 4, min(capacity, (len(ids) - at) // 4), ids[at:at + 4 * capacity])
                         for n, at in enumerate(range(0, len(ids), 4 * capacity))]
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)],
                                  ["doc_id", "piece", "start", "length", "ids"])

    return id_and_text(docs, binary=True).mapInArrow(
        of_batches, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place pieces, longest first, each where it leaves least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when a bin has r ids of room
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[piece]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(piece)
        with_room[room - size].append(at)
        if room > size:
            rooms |= 1 << (room - size)
    return bins


def exchange(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty the emptiest bins by moves and exchanges that each raise the sum of squared fills."""
    fill = [sum(lengths[p] for p in b) for b in bins]
    open_bins = sorted((b for b in range(len(bins)) if fill[b] < capacity), key=fill.__getitem__)
    for source in open_bins:
        changed = True
        while changed and bins[source]:
            changed = False
            for target in reversed(open_bins):
                room = capacity - fill[target]
                if target == source or not room or not bins[target] or fill[target] < fill[source]:
                    continue
                step = _step(bins[source], bins[target], lengths, room)
                if step:
                    gone, back = step
                    for p in gone:
                        bins[source].remove(p)
                    for p in back:
                        bins[target].remove(p)
                    bins[source] += back
                    bins[target] += gone
                    gain = sum(lengths[p] for p in gone) - sum(lengths[p] for p in back)
                    fill[source] -= gain
                    fill[target] += gain
                    changed = True
                    if not bins[source]:
                        break
    return [b for b in bins if b]


def _step(source: list[int], target: list[int], lengths: list[int], room: int) -> tuple[list[int], list[int]] | None:
    """What to give the fuller bin and what to take for it, so that most of its ``room`` is filled."""
    best, step = 0, None
    pairs = [(lengths[a] + lengths[b], [a, b]) for i, a in enumerate(source) for b in source[:i]]
    gifts = sorted([(lengths[p], [p]) for p in source] + pairs, key=lambda g: g[0])
    sizes = [g[0] for g in gifts]
    for size, back in [(0, []), *((lengths[p], [p]) for p in target)]:
        at = bisect_left(sizes, size + room + 1) - 1
        if at >= 0 and sizes[at] - size > best:
            best, step = sizes[at] - size, (gifts[at][1], back)
    return step


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt at random to groups of about ``group_pieces``, and each group is packed by itself.
    So a group can waste the better part of one sequence, among thousands.
    """
    numbered = staged(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = numbered.count() // group_pieces + 1
    dealt = numbered.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))

    def of_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        lengths = group["length"].tolist()
        bins = exchange(best_fit(lengths, capacity), lengths, capacity)
        order = np.concatenate(bins)
        sizes = group["length"].to_numpy()[order]
        sequence = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = np.cumsum(sizes)
        first = np.concatenate([[True], sequence[1:] != sequence[:-1]])
        begins = ends - sizes
        return pd.DataFrame({"row": group["row"].to_numpy()[order],
                             "sequence_id": (int(group["group"][0]) << 32) + sequence,
                             "offset": begins - begins[first][sequence]})

    # Rows are a few bytes each, so Spark would put most groups in one task by their size.
    tasks = min(groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = dealt.repartition(tasks, "group").groupBy("group").applyInPandas(of_group, "row long, sequence_id long, offset long")
    return numbered.join(placed, "row").drop("row")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The ``ids`` of each piece of each document, and where they lie in the packed sequences."""
    return pack(token_pieces(docs, tokenizer, capacity), capacity)


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 ids; a CRC-32 stands for each piece's ids."""
    packed = pack_documents(documents(spark, tables), in_folder("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
