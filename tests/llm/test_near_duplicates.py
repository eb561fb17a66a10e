import random
import re

import pytest

from sprocket.llm.components import connected_components
from sprocket.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute(rows, width):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(found[k : k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    return {(i, len(sets[i]), group[i]) for i in sets}


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(2)
    vocabulary = [f"w{i}" for i in range(500)]
    out = []
    for base in range(12):
        text = pick.choices(vocabulary, k=60)
        for copy in range(pick.choice([1, 2, 9])):
            changed = list(text)
            for _ in range(copy % 4):
                changed[pick.randrange(60)] = pick.choice(vocabulary)
            out.append((len(out), " ".join(changed)))
    return out + [(500, None), (501, ""), (502, " \n"), (503, "One"), (504, "one"), (505, "one two")]


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_brute_force(spark, rows, width):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_groups(df, shingle_words=width)
    assert {(r.doc_id, r.shingles, r.group_id) for r in found.collect()} == brute(rows, width)


def test_one_row_of_each_group_stays(spark, rows):
    df = spark.createDataFrame([*rows, rows[0], (None, rows[0][1]), (None, "no id here")], "doc_id long, text string")
    kept = sorted((r.doc_id is None, r.doc_id) for r in drop_near_duplicates(df, shingle_words=2).collect())
    assert kept == sorted([(False, i) for i, _, group in brute(rows, 2) if i == group] + [(True, None)])
    assert drop_near_duplicates(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {k: 100 for k in range(100, 160)}
