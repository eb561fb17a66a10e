import numpy as np
import pytest

from sprocket.llm.vector_codes import assign, build_tree, compress, entry_sums, nearest, point_codes


def brute_force(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    codes, books, error = [], [], 0
    for part in np.split(vectors, parts, axis=1):
        book = part[:entries].copy()
        for k in range(rounds + 1):
            squares = ((part[:, None] - book) ** 2).sum(axis=2)
            code = squares.argmin(axis=1)
            for entry in set(code) if k < rounds else ():
                book[entry] = part[code == entry].sum(axis=0) // (code == entry).sum()
        codes.append(code)
        books.append(book)
        error = error + squares.min(axis=1)
    return np.stack(codes, axis=1), error, np.stack(books)


@pytest.mark.parametrize("points", [np.zeros((40, 3), np.int64), np.random.default_rng(1).integers(-9, 9, (700, 3)), np.random.default_rng(2).integers(-4000, 4000, (900, 8))])
def test_trees_give_the_sums_of_exact_comparisons(points):
    tree, entries = build_tree(points.copy()), points[:7]
    code, squares = nearest(points, entries)
    sums, counts = entry_sums(tree, entries)
    assert [sums[k].tolist() for k in range(7)] == [points[code == k].sum(axis=0).tolist() for k in range(7)]
    assert counts.tolist() == np.bincount(code, minlength=7).tolist()
    assert all((a == b).all() for a, b in zip(point_codes(tree, entries), (code, squares)))


def test_far_groups_are_assigned_as_whole_subtrees():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.integers(0, 50, (500, 4)), rng.integers(9000, 9050, (500, 4))])
    *_, single, _ = assign(build_tree(points.copy()), points[[0, 999]])
    assert len(single) == 0


def test_codes_equal_brute_force(spark):
    vectors = np.random.default_rng(4).integers(-500, 500, (1200, 16))
    vectors[300:700] = vectors[299]  # one very common vector
    df = spark.createDataFrame([(i, v.tolist(), f"x{i}", i) for i, v in enumerate(vectors)], "id long, vector array<long>, other string, error long")
    coded, books = compress(df.repartition(4), "id", "vector", parts=4, entries=8, rounds=3)
    codes, error, want = brute_force(vectors, 4, 8, 3)
    assert coded.columns == ["id", "other", "code", "error"] and (books == want).all()
    assert {(r.id, r.other, bytes(r.code), r.error) for r in coded.collect()} == {(i, f"x{i}", codes[i].astype(np.uint8).tobytes(), error[i]) for i in range(1200)}


def test_odd_vectors(spark):
    schema = "id long, vector array<long>"
    rows = [(1, [5, 5, 5]), (1, [5, 5, 5]), (2, None), (None, []), (3, [None, 7])]
    coded, books = compress(spark.createDataFrame(rows, schema), "id", "vector", parts=2, entries=16, rounds=2)
    assert sorted((r.id or 0, r.error) for r in coded.collect()) == [(0, 0), (1, 0), (1, 0), (3, 0)] and books.shape == (2, 4, 2)
    assert compress(spark.createDataFrame([], schema), "id", "vector")[0].count() == 0
