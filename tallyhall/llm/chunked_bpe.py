"""Byte-level BPE of whole texts, with chunks that documents share encoded once.

A rolling hash over the last bytes decides where a text is cut, so copied passages are
cut alike wherever they stand.  Each chunk's tokens are kept and used again.  Next to a
cut the tokens of the chunks need not be those of the text.  So the stretch around each
cut is encoded again, out to the nearest places where any text's tokens must end.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm.texts import documents, id_and_text
from tallyhall.llm.tokenizer_files import byte_encoding, in_folder

WINDOW = 16
MEAN_CHUNK = 1024
KEPT_BYTES = 64 << 20

# Between a letter and a space that a letter follows, every text's tokens part:
# no word, number, sign or space token reaches across.
SURE = re.compile(rb"[A-Za-z](?= [A-Za-z])")


def cuts(text: bytes, mean: int = MEAN_CHUNK) -> list[int]:
    """Where a text is cut: after windows whose hash is a multiple of ``mean``, never inside a character."""
    if len(text) <= WINDOW:
        return [0, len(text)]
    data = np.frombuffer(text, np.uint8)
    rolled = np.zeros(len(data) - WINDOW, np.uint32)
    for i in range(WINDOW):
        rolled *= np.uint32(0x01000193)
        rolled += data[i:i + len(rolled)]
    rolled ^= rolled >> 15
    at = np.flatnonzero(((rolled * np.uint32(0x9E3779B1)) >> 8) % mean == 0) + WINDOW
    at = at[(data[at] & 0xC0) != 0x80]
    return [0, *at.tolist(), len(text)]


class ChunkEncoder:
    """Encodes texts and keeps the tokens of chunks, up to ``KEPT_BYTES`` of them, then starts afresh."""

    def __init__(self, path: str, mean: int = MEAN_CHUNK):
        self.encoding, self.mean = byte_encoding(path), mean
        self.kept, self.size = {}, 0

    def _ids(self, text: bytes) -> bytes:
        ids = self.encoding.encode(text.decode("utf-8", "replace"), allowed_special="all")
        return np.array(ids, "<u4").tobytes()

    def _parts(self, chunk: bytes) -> tuple[bytes, bytes, bytes] | None:
        """What stands before the chunk's first sure end, the tokens up to its last, and the rest."""
        if chunk in self.kept:
            return self.kept[chunk]
        first = SURE.search(chunk)
        parts = None
        if first:
            last = first.end()
            for found in SURE.finditer(chunk, max(last, len(chunk) - 64)):
                last = found.end()
            parts = chunk[:first.end()], self._ids(chunk[first.end():last]), chunk[last:]
        self.size += 2 * len(chunk) + 400
        if self.size > KEPT_BYTES:
            self.kept, self.size = {}, 0
        self.kept[chunk] = parts
        return parts

    def encode(self, text: bytes) -> bytes:
        """The ids of the whole text, as little-endian unsigned 32-bit integers."""
        out, open_end = [], b""
        at = cuts(text, self.mean)
        for start, end in zip(at, at[1:]):
            parts = self._parts(text[start:end])
            if parts is None:
                open_end += text[start:end]
                continue
            before, ids, after = parts
            out += self._ids(open_end + before), ids
            open_end = after
        return b"".join([*out, self._ids(open_end)])

    def decode(self, ids: bytes) -> str:
        return self.encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The encoder of this Python process: what one task has met, the next one knows."""
    return ChunkEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, the ``ids`` of each whole text and the text ``decoded`` from them.

    ``ids`` holds little-endian unsigned 32-bit integers.  An empty or null text has none.
    Special tokens written out in a text get their special ids, as the tokenizer file has it.
    """
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer)
        for batch in batches:
            ids = [encoder.encode(t.as_py()) for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(ids, pa.binary()),
                                   pa.array([encoder.decode(i) for i in ids], pa.string())],
                                  ["doc_id", "ids", "decoded"])

    return id_and_text(docs, binary=True).mapInArrow(of_batches, "doc_id long, ids binary, decoded string")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode all documents; ids and decoded texts as digests."""
    done = encode_documents(documents(spark, tables), in_folder("byte_bpe_50k.json"))
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
