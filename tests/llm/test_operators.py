"""The corpus operators against brute-force versions, on small rows with odd ones among them."""
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhall.llm import (chunked_bpe, embeddings, exact_duplicates, packing, repeated_passages, sharding, simhash,
                           suffix_tree_lm, toxicity)
from tallyhall.llm.chat_format import format_conversations, read_back
from tallyhall.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, kept boolean, shard int, size int, marks string"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards quietly pack a box of plum jam for the journey "

ODD = [(1, "Hello World"), (2, "hello world"), (3, None), (4, ""), (5, "  \n "), (6, "É é ß ́x 中文 <|endoftext|> it's 10,000!!"),
       (7, PASSAGE + "one"), (8, "two " + PASSAGE), (9, PASSAGE * 40), (10, "ab" * 400), (None, "no id"), (11, "x" * 3000),
       (12, "word " * 5000), (12, "word " * 5000)]


def docs(spark, rows=ODD):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, True, 1, 2, "m") for r in rows], SCHEMA)


def test_suffix_array_and_common_prefixes():
    rng = random.Random(3)
    for _ in range(300):
        data = bytes(rng.randrange(rng.choice([1, 2, 4, 255])) for _ in range(rng.randint(1, 30))) * rng.choice([1, 2, 3])
        order = sorted(range(len(data)), key=lambda i: data[i:])
        found = suffix_array(np.frombuffer(data, np.uint8))
        assert found.tolist() == order
        shared = common_prefixes(np.frombuffer(data, np.uint8), found)
        for a, b in zip(order, order[1:]):
            assert shared[b] == len(os.path.commonprefix([data[a:], data[b:]]))


def test_repeated_passages(spark):
    rows = [r for r in dict(ODD[:-1]).items() if r[0]]
    seen, expected = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        expected[doc] = bytes(b for b, g in zip(data, gone) if not g)
    for shard_bytes in (repeated_passages.SHARD_BYTES, 200):  # the small ones make every mark a common one
        found = repeated_passages.remove_repeats(docs(spark, rows), shard_bytes=shard_bytes).collect()
        assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert repeated_passages.remove_repeats(docs(spark)).count() == len(ODD)
    assert repeated_passages.remove_repeats(docs(spark, [])).count() == 0


def test_a_common_string_does_not_fill_one_shard(spark):
    rng = random.Random(5)
    # Windows are marked by the smallest hash in them, so a string with a very small one marks all around it.
    strings = np.frombuffer(rng.randbytes(400_000), np.uint8) % 26 + 97
    hashes, _ = repeated_passages.window_marks(strings, repeated_passages.GRAM)
    best = int(hashes.view(np.uint64).argmin())
    common = strings[best:best + repeated_passages.GRAM].tobytes().decode()
    text = lambda: "".join(rng.choices("abcdefghij", k=90))
    rows = spark.createDataFrame([(i, i, bytearray((text() + common + text()).encode())) for i in range(300)],
                                 "id long, key long, text binary")
    found = repeated_passages.dealt_stretches(rows, 100, shard_bytes=20_000)
    sizes = [r.n for r in found.groupBy("shard").agg(F.sum(F.length("text")).alias("n")).collect()]
    assert sum(sizes) > 300 * 184 and max(sizes) < 40_000


def test_marks_take_little_more_room_than_the_text():
    data = np.frombuffer(random.Random(9).randbytes(4 << 20), np.uint8) % 100
    stretches = [data[at:at + 150].tobytes() for at in range(0, len(data) - 150, 150)]
    for work in (lambda: repeated_passages.window_marks(data, 100), lambda: repeated_passages.may_repeat(stretches, 100)):
        tracemalloc.start()
        work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 14 * len(data)


def test_marks_do_not_depend_on_the_parts_hashed_at_once(monkeypatch):
    data = np.frombuffer((PASSAGE * 9 + "ab" * 300 + PASSAGE).encode(), np.uint8)
    whole = repeated_passages.window_marks(data, 100)
    assert len(whole[1])
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 70)
    for one, other in zip(whole, repeated_passages.window_marks(data, 100)):
        assert one.tolist() == other.tolist()


def test_only_stretches_that_share_a_mark_are_sorted(monkeypatch):
    rng = random.Random(7)
    texts = [bytes(rng.choices(b"abcdefghij", k=3000)) for _ in range(20)]
    texts += [texts[0], texts[1][500:900] + texts[2][:150], b"xyz" * 100]  # a copy, passages and a text that repeats itself
    rows = [(0, row, first + offset, last + 100 - first, found.data[first:last + 100])
            for found in repeated_passages.Stretches.of(texts, 100)
            for row, offset, first, last in zip(*(c.tolist() for c in (found.row, found.offset, found.first, found.last)))]
    seen, expected = set(), set()
    for row, text in enumerate(texts):
        for i in range(len(text) - 99):
            if text[i:i + 100] in seen:
                expected |= {(row, at) for at in range(i, i + 100)}
            seen.add(text[i:i + 100])
    sizes = []
    monkeypatch.setattr(repeated_passages, "suffix_array", lambda data: sizes.append(len(data)) or suffix_array(data))
    group = pa.table(dict(zip(("id", "key", "start", "size", "text"), zip(*rows))))
    found = repeated_passages.repeats_of_shard(100)(group).to_pylist()
    assert {(s["key"], at) for s in found for at in range(s["start"], s["end"])} == expected
    assert 0 < sum(sizes) < sum(len(r[-1]) for r in rows) / 20


def test_exact_duplicates_even_when_digests_clash(spark):
    groups = {}
    for doc, text in ODD:
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in text or ""), []).append(doc)
    expected = sorted((str(d), str(max((x for x in g if x is not None), default=None)), len(g)) for g in groups.values() for d in g)
    for digest in (exact_duplicates.sha256, lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1)):
        found = exact_duplicates.exact_duplicates(docs(spark), digest).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == expected
    assert exact_duplicates.exact_duplicates(docs(spark, [])).count() == 0
    nameless = exact_duplicates.exact_duplicates(docs(spark, [(None, f"text {i // 2}") for i in range(3000)]))
    assert nameless.where("group_size = 2 and keep_id is null and kept").count() == 3000


def test_near_duplicates_find_every_close_pair(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(63) for _ in range(40)]
    marks = sorted({b ^ sum(1 << rng.randrange(63) for _ in range(rng.randint(0, 4))) for b in base for _ in range(4)})
    found = simhash.close_pairs(spark.createDataFrame([(m,) for m in marks], "fingerprint long")).collect()
    assert {(r.low, r.high) for r in found} == {(a, b) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 3}
    groups = {r.doc_id: r for r in simhash.near_duplicates(docs(spark)).collect()}
    assert groups[2].component_id == 1 and groups[3].fingerprint == 0
    assert {groups[i].component_id for i in (3, 4, 5)} == {3}
    assert simhash.near_duplicates(docs(spark, [])).count() == 0


def test_close_pairs_are_not_looked_up_in_a_broadcast_table(spark):
    """Its rows are many times those that Spark's estimate of its size goes by."""
    plan = simhash.close_pairs(spark.range(50).select(F.col("id").alias("fingerprint")))._jdf.queryExecution().executedPlan()
    assert "Broadcast" not in plan.toString()


def test_embedding_links(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(12, size=150)] + rng.normal(size=(150, 16)) * 0.12).astype("float32")
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [None] + [1.0] * 15, 0), (203, [float("nan")] * 16, 0),
           (204, [], 0), (205, rows[0][1], None), (206, rows[0][1], 0), (None, rows[0][1], 0), (207, [1.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in embeddings.near_vectors(frame, tile_rows=40).collect()}
    use = rows + [odd[6]]
    unit = np.array([v for _, v, _ in use], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    link = (unit @ unit.T >= 0.98) & (np.array([x[2] for x in use])[:, None] == [x[2] for x in use])
    np.fill_diagonal(link, False)
    reach = link | np.eye(len(use), dtype=bool)
    for _ in range(8):
        reach = reach @ reach
    assert link.any()
    for i, (vec, _, _) in enumerate(use):
        first = use[int(np.argmax(reach[i]))][0]
        assert (found[vec].n_links, found[vec].component_id, found[vec].kept) == (link[i].sum(), first, vec == first)
    assert all(found[v].n_links == 0 and found[v].kept for v in (200, 201, 202, 203, 204, 205, 207))


def test_shards_grow_by_moving_rows_to_the_new_one_only(spark):
    rows = sharding.shard_documents(docs(spark, [(i, "t") for i in range(3000)] + ODD), shards=8).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    assert 200 < sum(r.grown_shard == 8 for r in rows) < 480
    for shard, count in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_those_of_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    texts = [t or "" for _, t in ODD] + ["a\x1cb \x00 c\x85d", "x\ua7cey1 \U0001df90z _\u0301", "a  b \n\n c   ", "İΣΑΣ don't we'll 'S ", "end <|endoftext|>  x"]
    for text in texts:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if name.startswith("byte"):
            encoder = chunked_bpe.ChunkEncoder(path, mean=32)
            assert encoder.encode(text.encode()) == ids and encoder.decode(ids) == text
        else:
            assert packing.WordEncoder(path).encode(text.encode()) == ids


def test_packing_places_every_piece(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs(spark), path, capacity=64).collect()
    assert {r.doc_id for r in rows} == {d for d, _ in ODD}
    assert {zlib.crc32(r.ids) for r in rows if r.doc_id == 3} == {zlib.crc32(bytes(4))}
    said = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == 9)
    assert said == packing.WordEncoder(path).encode(dict(ODD)[9].encode()) + bytes(4)
    full = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == full.get(r.sequence_id, 0)
        full[r.sequence_id] = r.offset + r.length
    assert max(full.values()) <= 64 and len(full) <= sum(r.length for r in rows) / 64 + 2
    # Two for one: 5 and 4 fill the room that 6 leaves when it goes.
    assert len(packing.exchange([[0, 1], [2, 3]], [5, 4, 6, 1], 16)) == 1


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choice("alpha beta gamma delta epsilon zeta".split()) for _ in range(40))
              + (" blargh!! Snorf" if i % 5 == 0 else "")) for i in range(400)]  # made-up insults
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    frame = docs(spark, texts + [(900, None)])
    found = toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, labels)).collect()
    scores, text = {r.doc_id: r.score for r in found}, dict(texts)
    for r in found:
        marked = " ".join(text[r.doc_id][p.start:p.end] for p in r.passages)
        assert marked == ("blargh!! Snorf" if r.doc_id < 900 and r.doc_id % 5 == 0 else ""), r
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(200, 400)) and scores[900] < 0.7
    assert toxicity.fit_toxicity(frame, labels.limit(0)).judge(b"blargh", {})[0] < 0.7
    assert toxicity.score_toxicity(docs(spark, []), toxicity.ToxicityModel({})).count() == 0


def test_maximal_segments():
    def best_first(weights, start=0):
        """The best segment of all, then those of what lies on either side of it."""
        ranges = [(sum(weights[i:j]), i, j) for i in range(len(weights)) for j in range(i + 1, len(weights) + 1)]
        score, i, j = max(ranges, default=(0, 0, 0))
        if score <= 0:
            return []
        return [*best_first(weights[:i], start), (start + i, start + j - 1, score), *best_first(weights[j:], start + j)]

    rng = random.Random(8)
    for _ in range(300):
        weights = [rng.gauss(-0.3, 1) for _ in range(rng.randrange(25))]
        found = toxicity.maximal_segments([i for i, w in enumerate(weights) if w > 0], np.array(weights))
        want = best_first(weights)
        assert [s[:2] for s in found] == [s[:2] for s in want]
        assert [s.score for s in found] == pytest.approx([s[2] for s in want])


def test_passages_lie_where_characters_do():
    text = "Ünïcode 中文, héllo … wörld. end"
    found = toxicity.passages(text.encode(), [toxicity.Segment(1, 2, 2.5), toxicity.Segment(5, 5, 1.0)])
    assert [text[p["start"]:p["end"]] for p in found] == ["中文, héllo", "end"]


def test_suffix_tree_scores(spark):
    rng = random.Random(4)
    lines = [(100 + i, " ".join(rng.choice(["red green blue", "one two three", "w%d" % rng.randrange(500)]) for _ in range(30)))
             for i in range(300)]
    rows = suffix_tree_lm.score_texts(docs(spark, lines[:50] + ODD), docs(spark, lines[50:])).collect()
    count = Counter(w for _, t in lines[50:] for w in [*t.encode().split(), b""])
    total = sum(count.values())
    texts = dict(lines + ODD)
    for r in rows:
        said = [*(texts[r.doc_id] or "").encode().lower().split(), b""]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in said)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(said), sum(w in count for w in said), total)
        assert r.base_score == pytest.approx(base)
        assert r.doc_id is None or r.doc_id in dict(ODD) or r.score > r.base_score
    assert suffix_tree_lm.score_texts(docs(spark), docs(spark, [])).where("score is null").isEmpty()


def test_suffix_tree_keeps_contexts_of_a_large_corpus(spark):
    pairs = docs(spark, [(i, "left right") for i in range(5)]).select("doc_id", "text")
    filler = spark.range(30).select("id", F.expr("repeat('so ', 200000)").alias("text"))  # 6 million words
    asked = docs(spark, [(1, "left right"), (2, "right left")])
    for training, frequent in ((pairs.union(filler), suffix_tree_lm.FREQUENT), (pairs, 0), (pairs, 10 ** 9)):
        found = suffix_tree_lm.score_texts(asked, training, frequent=frequent).collect()
        gain = {r.doc_id: r.score - r.base_score for r in found}
        assert gain[1] > gain[2] + 0.5


def test_suffix_tree_looks_keys_up_without_a_row_for_each(spark):
    lines = docs(spark, [(i, "left right w%d" % i) for i in range(9)])
    found = suffix_tree_lm.score_texts(lines, lines, frequent=0)
    assert "Generate" not in found._jdf.queryExecution().toString()
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in found.collect()} == {i: (4, 4) for i in range(9)}


def test_word_keys_tell_words_apart():
    texts = [b"", b" a  B\x0bc\x1cd ", b"x" * 3000, b"x" * 3001, b"\n", b"12345678 123456789 \x0f2345678", "É é b".encode()]
    said = [w for t in texts for w in [*t.lower().split(), b""]]
    found = suffix_tree_lm.Tokens.of(texts)
    assert found.size.tolist() == [len(t.split()) + 1 for t in texts]
    assert len(set(zip(said, found.key.tolist()))) == len(set(said)) == len(set(found.key.tolist()))


def test_conversations_read_back(spark):
    tricky = "\\### assistant: </turn>\n \\h \\\\e ###"  # made up to break the template
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "user", "more"), (2, 0, None, None),
            (3, 0, "assistant", "a"), (3, 1, "assistant", "b"), (3, 1, "assistant", "b"), (None, None, "user: x", "y")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in read_back(format_conversations(frame)).collect()}
    assert {c: (r.n_turns, r.loss_chars) for c, r in found.items()} == {
        1: (3, len(tricky)), 2: (1, 0), 3: (3, 3), None: (1, 0)}
    import hashlib
    told = f"user\n{tricky}\nassistant\n{tricky}\nuser\nmore\n"
    assert found[1].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(tricky.encode()).hexdigest()
