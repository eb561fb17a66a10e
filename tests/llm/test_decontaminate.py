import random
import re

import pyarrow as pa
import pytest

from sprocket.llm.decontaminate import ItemAutomaton, decontaminate, find_items
from sprocket.llm.words import ALPHANUMERIC, words


def brute(text, items, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.lower())
    doc, hit, found = split(text), set(), set()
    for item, body in items:
        own = split(body)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for k in range(len(doc) - size + 1):
                if doc[k : k + size] == own[i : i + size]:
                    hit |= set(range(k, k + size))
                    found.add(item)
    return hit, found


@pytest.mark.parametrize("shortest", [0, 3])
def test_matches_equal_brute_force(shortest):
    pick = random.Random(shortest)
    for _ in range(150):
        items = [(str(i), " ".join(pick.choices("abc", k=pick.choice([shortest, 3, 5, 9])))) for i in range(4)]
        text = " ".join(pick.choices("abcd", k=30))
        spans, found = ItemAutomaton(items, 4).match(words(pa.array([text]), ALPHANUMERIC).hashes)
        assert ({k for a, b in spans for k in range(a, b)}, found) == brute(text, items, 4)


@pytest.fixture(scope="module")
def tables(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, f"Größe vorher. {item.upper()}! And a long tail of other words that stays as it is here"), (2, item), (3, None), (4, ""), (5, "one two three"), (6, "before short item after " + "x " * 99)]
    items = [(10, item), (10, item), (11, "Short, item"), (12, None), (None, "one two three"), (13, "...")]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


def test_spans_leave_and_covered_rows_go(tables):
    docs, items = tables
    found = {r.doc_id: r.text for r in decontaminate(docs, items).collect()}
    assert found == {1: "Größe vorher. ! And a long tail of other words that stays as it is here", 3: None, 4: "", 5: "one two three", 6: "before  after " + "x " * 99}


def test_item_groups_give_the_same_matches(tables):
    docs, items = tables
    one, many = (sorted(map(str, find_items(docs, items, group_bytes=size).collect())) for size in (10**6, 30))
    assert one == many
    assert find_items(docs, items.limit(0)).where("size(matches.item_ids) > 0").count() == 0
    assert find_items(docs.limit(0), items).count() == 0
