import re

import pyarrow as pa
from hypothesis import given, settings, strategies as st

from sprocket.llm.words import ALPHANUMERIC, SPACED, bounded_slices, words


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("aBé \n\t.\x00 z", max_size=12)), max_size=6))
def test_words_are_those_of_the_pattern(texts):
    low = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    for table, pattern in ((SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        expected = [re.findall(pattern, t) for t in low]
        found = words(pa.array(texts, pa.string()), table)
        assert [b - a for a, b in zip(found.rows, found.rows[1:])] == [len(x) for x in expected]
        flat = [w for x in expected for w in x]
        assert len(dict.fromkeys(zip(flat, found.hashes.tolist()))) == len(set(flat)) == len(set(found.hashes.tolist()))


def test_slices_keep_every_row_whole():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 5, None, "b" * 50, "", "c"]})
    parts = list(bounded_slices(batch, "text", 10))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict() and len(parts) == 3
