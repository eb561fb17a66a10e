import os
from collections import Counter
from itertools import accumulate

import pytest

FOLDER = os.environ.get("TOKENIZER_DIR")
if not FOLDER:
    pytest.skip("TOKENIZER_DIR names no folder of tokenizers", allow_module_level=True)

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sprocket.llm.token_alignment import align_tokenizers, merge_runs, sorted_runs

A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def brute_force(texts):
    """Every text encoded whole, its tokens compared end by end."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    sizes = {i: len(token) for token, i in a.get_vocab().items()}
    out, pairs = [], Counter()
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        known = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, b.id_to_piece(ids_b))]
        if b"".join(known) != (" " + text).encode() if text else True:
            ids_a, ids_b, known = [], [], []
        ends = [dict(zip(accumulate(lengths), range(len(ids)))) for lengths, ids in (([sizes[i] for i in ids_a], ids_a), (map(len, known), ids_b))]
        links, groups, x, y = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i, j = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, ids_a[x:i])) + "|" + ",".join(map(str, ids_b[y:j])))
            links.append((ids_a[i - 1], ids_b[j - 1]))
            x, y = i, j
        pairs.update(links)
        out.append((len(ids_a), len(ids_b), links, ";".join(groups)))
    top = Counter()
    for (_, second), n in pairs.items():
        top[second] = max(top[second], n)
    return [(n, m, len(links), len(links), groups, sum(pairs[x] == top[x[1]] for x in links), sum(pairs[x] for x in links)) for n, m, links, groups in out]


def test_alignment_equals_whole_texts_compared_end_by_end(spark):
    # Made-up texts, some deliberately odd.
    texts = ["The cat sat, didn't it?", " two  spaces \n\n and\tlines ", "Übergrößen 1234567 naïve", "漢字 かな 한국어", "a▁b", "<|endoftext|> <s> </s>", "", None, "x" * 5000, "　wide space ", "🙂 and 🙃!", "The cat sat, didn't it?", "\0 zero", " ", "word " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(3)
    found = sorted(align_tokenizers(docs, A, B).collect())
    assert [tuple(r)[1:] for r in found] == brute_force(texts)
    assert align_tokenizers(docs.limit(0), A, B).count() == 0


def test_runs_merge_to_the_counts_of_all_links():
    import numpy as np

    rng = np.random.default_rng(0)
    blocks = [np.sort(rng.integers(0, 500, 2000)) for _ in range(5)]
    runs = [sorted_runs(keys, rng.integers(0, 9, len(keys)))[0]["pairs"] for keys in blocks]
    keys, counts = merge_runs(runs)
    want = np.unique(np.concatenate(blocks), return_counts=True)
    assert (keys == want[0]).all() and (counts == want[1]).all()
