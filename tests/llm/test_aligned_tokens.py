"""Token alignment against tokens of whole texts, aligned by walking along both lists."""
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tallyhall.llm import token_alignment
from tests.llm.test_operators import ODD, docs

# Made up to hold what tokenizers treat apart: special tokens, odd spaces, the piece model's own space, lone marks.
TRICKY = ["<|endoftext|> <s> x", "  two  spaces \n\n and\tlines \n", "▁ under", "a b　c \x1c d", "it's 10,000!! é ́x 中文 字", " ", "x " * 400]


def walked(text, first, second, spelt):
    """The groups of a text, or none where a side does not spell it."""
    a, b = first.encode(" " + text, add_special_tokens=False), second.encode(text)
    said = [second.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, said)]
    a_bytes = [spelt[i] for i in a.ids]
    if not text or b"".join(b_bytes) != (" " + text).encode():
        return []
    groups, i, j = [([], [])], 0, 0
    ends = [0, 0]
    while i < len(a.ids) or j < len(b):
        side = 0 if ends[0] <= ends[1] and i < len(a.ids) else 1
        groups[-1][side].append((a.ids if side == 0 else b)[i if side == 0 else j])
        ends[side] += len((a_bytes if side == 0 else b_bytes)[i if side == 0 else j])
        i, j = i + (side == 0), j + (side == 1)
        if ends[0] == ends[1]:
            groups.append(([], []))
    return groups[:-1]


def test_groups_and_link_counts(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    first.no_truncation()
    byte = {v: k for k, v in token_alignment.byte_encoding(paths[0])._mergeable_ranks.items()}
    rows = [r for r in ODD if r[0] != 12] + [(100 + i, t) for i, t in enumerate(TRICKY)]
    expected = {doc: walked(text or "", first, second, byte) for doc, text in rows}
    links = {doc: [(a, b) for g in groups for a in g[0] for b in g[1]] for doc, groups in expected.items()}
    counts = Counter(pair for found in links.values() for pair in set(found))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    found = token_alignment.rate_links(token_alignment.align_tokens(docs(spark, rows), *paths)).collect()
    assert len(found) == len(rows)
    for r in found:
        groups, mine = expected[r.doc_id], links[r.doc_id]
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(mine))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == best[p[0]] for p in mine), sum(counts[p] for p in mine))
    assert expected[102] == [] and expected[3] == [] and expected[100]
    assert token_alignment.rate_links(token_alignment.align_tokens(docs(spark, []), *paths)).count() == 0
    # Repeated rows, and a text of some MB.
    twice = token_alignment.align_tokens(docs(spark, [(1, "many words " * 200_000 + "end")] * 2), *paths).select("n_groups", "times").distinct()
    assert [r.n_groups for r in twice.collect()] == [400_001]
