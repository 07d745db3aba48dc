"""Vector codes against plain search through all entries."""

from hashlib import sha256
from math import floor, isfinite

import numpy as np
import pytest

from quoteflow.llm import vector_codes


def plain_nearest(parts, entries):
    far = ((parts[:, None, :] - entries[None]) ** 2).sum(2)
    return far.argmin(1), far.min(1)


def test_search_by_sums_equals_plain_search():
    draw = np.random.default_rng(5)
    for size, spread, entries in ((16, 900, 256), (3, 4, 256), (1, 50, 7), (8, 1 << 27, 256), (5, 1, 1)):
        parts, book = draw.integers(-spread, spread, (3000, size)), draw.integers(-spread, spread, (entries, size))
        for found, right in zip(vector_codes.nearest(parts, book), plain_nearest(parts, book)):
            assert (found == right).all()


def compressed(rows):
    """Codes by plain Python over (vec_id, embedding, label) rows."""
    usable = [r for r in rows if r[1] is not None and all(v is not None and isfinite(v) for v in r[1])]
    usable.sort(key=lambda r: (r[0] is None, r[0] or 0, [floor(1024 * v) for v in r[1]]))
    whole = np.array([[floor(1024 * v) for v in r[1]] for r in usable], np.int64)
    parts = whole.reshape(len(usable), 4, -1).swapaxes(0, 1)
    books = parts[:, :256].copy()
    for _ in range(4):
        for own, book in zip(parts, books):
            index = plain_nearest(own, book)[0]
            for entry in set(index.tolist()):
                book[entry] = own[index == entry].sum(0) // (index == entry).sum()
    found = [plain_nearest(own, book) for own, book in zip(parts, books)]
    errors = sum(error for _, error in found).tolist()
    by_label = {}
    for (_, _, label), error in zip(usable, errors):
        by_label[label] = by_label.get(label, 0) + error
    told = sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    return [(r[0], "".join(f"{int(index[i]):02x}" for index, _ in found), errors[i], by_label[r[2]], told)
            for i, r in enumerate(usable)]


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with copies, ties, repeated and null ids and labels, and unusable rows."""
    draw = np.random.default_rng(2)
    middle = draw.normal(size=(40, 8))
    rows = [(i // 2 if i < 20 else i, (middle[i % 40] + draw.normal(size=8) * 0.1).tolist(), i % 3 or None)
            for i in range(700)]
    rows += [rows[30]] * 300 + [(900, [0.0] * 8, 1), (None, [0.5] * 8, 1), (901, None, 1), (902, [1.0] * 7 + [None], 2),
                                (903, [float("nan")] * 8, 2), (904, [1.0] * 7 + [float("-inf")], 2)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)


def test_codes_equal_plain_python(vectors):
    rows, frame = vectors
    found = vector_codes.compress(frame.selectExpr("*", "'x' as code", "1 as error"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, compressed(rows)))


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    few = vector_codes.compress(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1), (2, [1e30, 0.0, 0.0, 0.0, 5.0], 1)], schema))
    assert [(r.code, r.error) for r in few.orderBy("vec_id").collect()] == [("00000000", 0), ("01010100", 0)]
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1)], schema)).count() == 0
    assert vector_codes.compress(spark.createDataFrame([], schema)).count() == 0
