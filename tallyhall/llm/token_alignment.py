"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers' tokens spell the text's bytes, so each token has an end in it.  Where a token of both ends, the
texts can be cut: the tokens between two such places form a group, and every token of one side in it is linked to
every one of the other.  Over a whole corpus the links tell which tokens stand for each other.

No token of either side reaches across a space that has a word on both sides.  So a block of texts is cut there, and each distinct
chunk is tokenized and aligned once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.llm.texts import blocks, documents, id_and_text, staged
from tallyhall.llm.tokenizer_files import byte_encoding, in_folder

BLOCK_BYTES = 2 << 20

# A space between two words; every text's tokens part before it.
SURE = re.compile(r"(?<=[^ ]) (?=\S)")
# Spaces that are not.
OTHER = re.compile(r"^ | \s| $")


@lru_cache(maxsize=1)
def piece_encoding(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A piece model and the bytes that each of its ids spells."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spelt = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(spelt)]


@lru_cache(maxsize=1)
def byte_lengths(path: str) -> np.ndarray:
    """How many bytes each id of a byte-level vocabulary spells."""
    encoding = byte_encoding(path)
    sizes = np.zeros(encoding.n_vocab, np.int64)
    for token in encoding.token_byte_values():
        sizes[encoding.encode_single_token(token)] = len(token)
    return sizes


def shared_cuts(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ends that two rising lists share, and how many of each list lie up to every one of them."""
    at_first, at_second = (dict(zip(ends.tolist(), count(1))) for ends in (first, second))
    common = sorted(at_first.keys() & at_second.keys())
    return (np.array(common, np.int64), *(np.fromiter(map(at.__getitem__, common), np.int64, len(common))
                                          for at in (at_first, at_second)))


def all_in_groups(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    """The values in lists that end where ``ends`` says."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


@dataclass
class Aligned:
    """Distinct chunks of text: their groups written out, their counts of tokens, groups and links, and the links.

    ``known`` tells which chunks both tokenizers spell as they are.  ``reach`` has each chunk's end in ``links``.
    """

    text: pa.Array
    known: np.ndarray
    n_first: np.ndarray
    n_second: np.ndarray
    n_groups: np.ndarray
    reach: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, chunks: list[str], byte_level: str, pieces: str) -> Aligned:
        model, spelt = piece_encoding(pieces)
        encoding, second = byte_encoding(byte_level), model.encode(chunks, num_threads=1)
        known = np.ones(len(chunks), bool)
        if b"".join(map(spelt.__getitem__, chain.from_iterable(second))) != " ".join(["", *chunks]).encode():
            known[:] = [b"".join(map(spelt.__getitem__, ids)) == b" " + c.encode() for ids, c in zip(second, chunks)]
        # Chunks that go on with a space or the like can only stand at the start of a text, and are encoded alone.
        alone = np.fromiter((c[:1].isspace() for c in chunks), bool, len(chunks))
        order = np.concatenate([np.flatnonzero(known & ~alone), np.flatnonzero(known & alone)])
        said = [*map(chunks.__getitem__, order.tolist())]
        together = len(said) - (known & alone).sum()
        first = (encoding.encode_to_numpy(" " + text, disallowed_special=())
                 for text in (" ".join(said[:together]), *said[together:]) if text)
        a = np.concatenate([np.empty(0, np.int64), *first])
        b = np.array([*chain.from_iterable(map(second.__getitem__, order.tolist()))], np.int64)
        ends, to_a, to_b = shared_cuts(np.cumsum(byte_lengths(byte_level)[a]),
                                       np.cumsum(np.array([*map(len, spelt)])[b]))
        in_a, in_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)

        # Every token of one side with every one of the other.
        left = np.repeat(all_in_groups(in_a, to_a - in_a), np.repeat(in_b, in_a))
        right = all_in_groups(np.repeat(in_b, in_a), np.repeat(to_b - in_b, in_a))
        links = a[left] << 32 | b[right]

        groups = pc.binary_join_element_wise(*(pc.binary_join(lists(to, pa.array(ids).cast(pa.string())), ",")
                                               for to, ids in ((to_a, a), (to_b, b))), "|")
        sizes = pc.binary_length(pa.array(said, pa.string())).to_numpy(zero_copy_only=False) + 1
        last = np.searchsorted(ends, np.cumsum(sizes), side="right")
        place = np.full(len(chunks), len(order))
        place[order] = np.arange(len(order))
        text = pc.binary_join(lists(np.append(last, last[-1:]), groups), ";")

        def of_chunk(per_group: np.ndarray) -> np.ndarray:
            """Sums over each chunk's groups, and nothing for those that are not known."""
            total = np.append(0, np.cumsum(per_group))[last]
            return np.append(np.diff(total, prepend=0), 0)[place]

        n_links = of_chunk(in_a * in_b)
        begin = np.append(np.cumsum(n_links[order]) - n_links[order], 0)[place]
        return cls(text.take(pa.array(np.minimum(place, len(text) - 1))), known, of_chunk(in_a), of_chunk(in_b),
                   of_chunk(np.ones_like(in_a)), np.cumsum(n_links), links[all_in_groups(n_links, begin)])


def _decoded(text: bytes) -> str | None:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return None


def sure_chunks(text: str) -> list[str]:
    """The text cut at every space between two words."""
    return SURE.split(text) if OTHER.search(text) else text.split(" ")


def _aligned(byte_level: str, pieces: str):
    def of_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes=BLOCK_BYTES):
            number: defaultdict[str, int] = defaultdict(count().__next__)
            said = [[*map(number.__getitem__, sure_chunks(text))] if text else []
                    for text in (_decoded(t.as_py()) for t in block["text"])]
            found = Aligned.of([*number], byte_level, pieces)
            if not found.known.all():
                known = found.known.tolist()
                said = [s if all(map(known.__getitem__, s)) else [] for s in said]
            size = np.array([*map(len, said)], np.int64)
            chunk = np.fromiter(chain.from_iterable(said), np.int64, size.sum())
            row = np.repeat(np.arange(len(said)), size)
            n_links = np.diff(found.reach, prepend=0)
            sums = [np.bincount(row, n[chunk], len(said)).astype(np.int64)
                    for n in (found.n_first, found.n_second, found.n_groups, n_links)]
            # Each text's distinct links and how often it has them.
            distinct, link = np.unique(found.links, return_inverse=True)
            link = link[all_in_groups(n_links[chunk], (found.reach - n_links)[chunk])]
            link, times = np.unique(np.repeat(row, n_links[chunk]) * len(distinct) + link, return_counts=True)
            bounds = np.searchsorted(link, np.arange(1, len(said) + 1) * len(distinct))
            link = distinct[link % max(len(distinct), 1)]
            yield pa.record_batch([
                block["doc_id"], *sums, pc.binary_join(lists(np.cumsum(size), found.text.take(pa.array(chunk))), ";"),
                lists(bounds, pa.array(link)), lists(bounds, pa.array(times))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return of_batches


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each row's tokens by a byte-level vocabulary (A) and by a piece model (B), in groups with common ends.

    Both read the text after one space.  Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, the ``groups``
    as text (``a1,a2|b1;a3|b2,b3``), the distinct ``pairs`` of linked ids (A's times 2 ** 32, plus B's) and how many
    ``times`` each is linked.  Special tokens written out in a text are plain text.  A text that is null or empty, or that one side
    cannot spell, has no tokens; nor has one that is no valid UTF-8.
    """
    return id_and_text(docs, binary=True).mapInArrow(
        _aligned(byte_level, pieces), "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                      "pairs array<long>, times array<long>")


def rate_links(aligned: DataFrame) -> DataFrame:
    """Add how common each row's links are in all rows: ``n_best`` and ``count_sum``.

    A pair's count is the number of rows that link it.  ``n_best`` is the number of a row's links whose count is the highest
    that their A token has with any B token, ties included; ``count_sum`` adds up the counts of its links.
    ``aligned`` has ``pairs`` and ``times`` as :func:`align_tokens` gives them, and is written once; other columns stay.
    """
    rows = staged(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    linked = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "_row", F.col("link")["pairs"].alias("pair"), F.col("link")["times"].alias("n"))
    counts = linked.groupBy("pair").agg(F.count("*").alias("docs"))
    # A token's rivals are at most as many as the other vocabulary has ids.
    rivals = Window.partitionBy(F.shiftright("pair", 32))
    rated = staged(counts.withColumn("best", F.col("docs") == F.max("docs").over(rivals)), "pair-counts")
    sums = linked.join(rated, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("docs")).alias("count_sum"))
    return (rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row")
            .fillna(0, ["n_best", "count_sum"]))


def document_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """Align all documents' tokens by two public vocabularies; groups as digests."""
    found = align_tokens(documents(spark, tables), in_folder("byte_bpe_50k.json"), in_folder("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return rate_links(found.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
