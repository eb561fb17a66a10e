import os
import random

import pytest

from sprocket.llm.byte_bpe import decode_ids, encode_and_decode, encode_text, load_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("leaf", [1, 2, 7])
def test_tree_gives_the_ids_of_the_whole_text(leaf):
    encoder, table = load_ranks(RANKS)
    pick = random.Random(leaf)
    parts = ["a", "b ", " ", "\n", "  ", "é", "'s", "'", "1", "!", " the", "\t", "😀", "漢", ".\n\n", " "]
    for _ in range(400):
        text = "".join(pick.choices(parts, k=30))
        ids = encode_text(text, encoder.encode_ordinary, table, leaf)
        assert ids == encoder.encode_ordinary(text)
        assert decode_ids(ids, table, leaf) == text.encode()


def test_rows_with_odd_texts_and_columns(spark):
    long = "word and more. " * 20_000
    rows = [(1, None, "x"), (1, "", "x"), (2, long, None), (2, long, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    found = encode_and_decode(df, RANKS)
    assert found.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert sorted((r.doc_id, r.text or "", bytes(r.decoded).decode()) for r in found.collect()) == [(1, "", ""), (1, "", ""), (2, long, long), (2, long, long)]
    assert encode_and_decode(df.limit(0), RANKS).count() == 0
