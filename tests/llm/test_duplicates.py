"""SimHash groups, vector links, components and recurring lines against brute force."""

from itertools import combinations

import numpy as np
from xxhash import xxh64_intdigest

from quoteflow.llm import line_templates, simhash, vector_links
from quoteflow.llm.components import connected_components


def groups(nodes, links) -> dict:
    """Smallest member of each node's component."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def fingerprint(text: str | None) -> int:
    words = bytes((text or "").encode()).lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(documents, texts):
    prints = {doc: fingerprint(t) for doc, t in enumerate(texts)}
    close = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups(prints, close)
    rows = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        d: (f"{p:016x}", expected[d]) for d, p in prints.items()}
    kept = simhash.without_near_duplicates(documents)
    assert {r.doc_id for r in kept.collect()} == set(expected.values())
    assert kept.columns == documents.columns


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(5, a), (5, a), (3, a), (5, b), (5, b), (None, c), (None, c), (None, None), (9, ""), (7, None)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.text or "", r.doc_id or 0) for r in kept.collect()) == [("", 7), (a, 3), (b, 5), (c, 0)]


def test_crowded_buckets_lose_no_link(spark):
    draw = np.random.default_rng(5)
    base = int(draw.integers(1 << 62))
    prints = {base ^ sum(1 << int(b) for b in draw.choice(63, draw.integers(0, 7), replace=False)) for _ in range(500)}
    prints |= {int(x) for x in draw.integers(1 << 62, size=300)}
    expected = groups(prints, [(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 3])
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long").repartition(5)
    for crowded in (100, 50_000):
        links = simhash.close_fingerprints(table, crowded=crowded).collect()
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        assert groups(prints, links) == expected


def test_covering_masks_leave_out_any_three_bits():
    for turn in range(2):
        masks = [m % (1 << 64) for m in simhash.covering_masks(3, turn)]
        assert all(any(not m & bits for m in masks)
                   for bits in (1 << a | 1 << b | 1 << c for a, b, c in combinations(range(64), 3)))


def test_components_of_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(i, (i + 1 - 100) % 9 + 100) for i in range(100, 109)] + [(7, 7), (300, 200)]
    expected = groups({n for l in links for n in l}, links)
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == expected
    assert len(rows) == len(expected)


def test_vector_links(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(700, 24))
    x[100:200] = x[0] + 0.12 * draw.normal(size=(100, 24))
    x[200:260] = x[np.arange(200, 260) - 100] + 0.05 * draw.normal(size=(60, 24))
    x[300:330] = x[1]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [float("inf"), 1.0], [1.0]]
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate([*x.tolist(), *odd])],
                                    "vec_id long, embedding array<double>, id string, shard int")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    expected = groups(range(707), np.argwhere(near).tolist())
    rows = {r.vec_id: r for r in vector_links.link_vectors(vectors, shard_rows=100, overlap=3).collect()}
    assert len(rows) == 707
    found = sum(min(rows[i].n_links, near[i].sum() - 1) for i in range(700))
    assert found >= 0.98 * (near.sum() - 700)
    assert all(rows[i].n_links <= near[i].sum() - 1 for i in range(700))
    assert np.mean([rows[i].component_id == expected[i] for i in rows]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows.values())
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(700, 707))
    assert vector_links.link_vectors(vectors.where("vec_id >= 700 and vec_id < 706")).count() == 6
    assert vector_links.link_vectors(vectors.where("false")).count() == 0


def link_counts(spark, x: np.ndarray, **settings) -> tuple[list[int], list[int]]:
    """Links of each vector as found, and by brute force."""
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    rows = vector_links.link_vectors(vectors, **settings).orderBy("vec_id").collect()
    return [r.n_links for r in rows], ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()


def test_vectors_near_the_middle_of_a_group_keep_all_links(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(120, 24))
    x[:60] = x[0] + 0.05 * draw.normal(size=(60, 24))
    x[60:80] = x[0]
    found, expected = link_counts(spark, x)
    assert found == expected


def test_dense_groups_link_to_each_other(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(400, 24))
    x[80:160] = x[0] + 0.24 * draw.normal(size=24)
    x[:80] = x[0]
    x[:160] += 0.01 * draw.normal(size=(160, 24))
    found, expected = link_counts(spark, x, shard_rows=60, overlap=2)
    assert min(expected[:160]) == 159
    assert found == expected


def test_vectors_that_all_point_one_way_are_dealt_to_many_tasks(spark):
    draw = np.random.default_rng(6)
    x = 3 + draw.normal(size=(400, 24))
    x[:150] = x[0] + 0.1 * draw.normal(size=(150, 24))
    classes = spark.createDataFrame(
        [(i, 1, (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(x)], "id long, weight long, vector array<double>")
    middle = vector_links.centres(classes, 8)
    assert len(middle) == 8
    near = (unit := np.array([r.vector for r in classes.orderBy("id").collect()])) @ unit.T >= 0.95
    visits = vector_links.visit(classes, vector_links.settle(classes, middle, 0.95), 8, 0.95)
    blocks = vector_links.find_links(visits, middle, 0.95, shard_rows=20, asked_rows=50)
    rows = blocks.orderBy("id").collect()
    assert [r.links for r in rows] == near.sum(1).tolist()
    assert groups(range(400), [(r.id, root) for r in rows for root in r.roots]) == groups(range(400), np.argwhere(near).tolist())


def test_links_count_for_both_vectors(spark):
    """Few visits a vector, so that many links are met from one side only."""
    draw = np.random.default_rng(8)
    x = draw.normal(size=(1500, 5))
    classes = spark.createDataFrame(
        [(i, 1, (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(x)], "id long, weight long, vector array<double>")
    middle = vector_links.centres(classes, 40)
    visits = vector_links.visit(classes, vector_links.settle(classes, middle, 0.95), 1, 0.95)
    rows = {r.id: r for r in vector_links.find_links(visits, middle, 0.95, shard_rows=30, asked_rows=90).collect()}
    homes = {r.id: (r.home // 2, {*r.near}) for r in visits.collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    wide = unit @ middle.T >= 2 * 0.95 ** 2 - 1
    meets = np.array([[wide[i, homes[j][0]] or homes[j][0] in homes[i][1] for j in range(1500)] for i in range(1500)])
    near = unit @ unit.T >= 0.95
    assert (near & meets & ~meets.T).any()
    assert [rows[i].links for i in range(1500)] == (near & (meets | meets.T)).sum(1).tolist()


def test_dense_groups_are_added_up_without_comparing(spark):
    draw = np.random.default_rng(9)
    x = draw.normal(size=24) + 0.01 * draw.normal(size=(900, 24))
    x[800:] = draw.normal(size=(100, 24))
    found, expected = link_counts(spark, x, shard_rows=50, overlap=2)
    assert found == expected and min(expected[:800]) == 799
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    classes = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(unit)], "id long, weight long, vector array<double>")
    middle = vector_links.centres(classes, 18)
    visits = vector_links.visit(classes, vector_links.settle(classes, middle, 0.95), 2, 0.95).where("id < 800")
    assert visits.selectExpr("avg(array_size(filter(shards, s -> s % 2 = 0)))").first()[0] < 3


def test_repeated_rows_and_null_ids(spark):
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (5, [0.0, 1.0]), (3, [0.0, 2.0]), (None, [1.0, 0.0]), (4, None), (4, None)]
    found = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (5, 1, 5, True), (5, 1, 5, True), (5, 1, 3, False), (3, 1, 3, True), (None, 0, None, True), (4, 0, 4, True),
        (4, 0, 4, True)]))


def test_audit_counts_links_between_different_vectors(spark):
    near, far = [1.0, 0.0], [0.0, 1.0]
    vectors = spark.createDataFrame([(0, 1000, near), (1, 1, [0.999, 0.0447]), (2, 1, far)],
                                    "id long, weight long, vector array<double>")
    nothing = spark.createDataFrame([(0, 1000), (1, 1), (2, 1)], "id long, links long")
    assert vector_links.audit(vectors, nothing, 0.95) == 0
    assert vector_links.audit(vectors, spark.createDataFrame([(0, 1001), (1, 1), (2, 1)], "id long, links long"), 0.95) == 0.5


def test_recurring_lines(spark):
    own = [f"text {chr(97 + i) * 4} of its own with nothing that others share" for i in range(9)]
    shared = "Page {} of the printed report, all rights reserved by the publisher in every country of the world"
    rows = [(i, f"{own[i]}\n{shared.format(i)}\nshort line\n{own[i]} end", "k") for i in range(6)]
    rows += [(6, None, "k"), (7, "", "k"), (8, own[8], "k"), (8, own[8], "k"), (9, f"{own[8]}\n\n", "k"), (None, own[7], "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    found = line_templates.drop_recurring_lines(docs)
    assert found.columns == ["doc_id", "text", "key", "dropped_lines"]
    out = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    assert out[0].text == rows[0][1] and out[0].dropped_lines is None
    for i in range(1, 6):
        assert (out[i].text, out[i].dropped_lines) == (f"{own[i]}\nshort line\n{own[i]} end", [1])
    assert [out[i].text for i in (6, 7, 8, 9, None)] == [None, "", own[8], f"{own[8]}\n\n", own[7]]
    assert line_templates.drop_recurring_lines(docs.where("false")).count() == 0


def test_templates_do_not_depend_on_the_size_of_their_leaf(spark, monkeypatch):
    line = "the daily report {} lists sales and stock of all shops in the {} region for the head office {}"
    rows = [(i, line.format("abcdef"[i % 6] * (2 + i // 6), "north", "today")) for i in range(60)]
    rows += [(100 + i, " ".join(["the daily report", *(f"{chr(97 + i % 26)}{'xyz'[i // 26]}{w}" for w in "abcdefghijklmnop")]))
             for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        for crowded in (2048, 4):
            monkeypatch.setattr(line_templates, "CROWDED", crowded)
            out = line_templates.drop_recurring_lines(docs).where("dropped_lines is not null").collect()
            assert sorted(r.doc_id for r in out) == list(range(1, 60))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_lines_alike_only_by_way_of_others_stay(spark):
    ends = ["the beach", "the mall", "my mall", "my office", "see office"]
    docs = spark.createDataFrame([(i, f"we went to {e}") for i, e in enumerate(ends)], "doc_id long, text string")
    assert line_templates.drop_recurring_lines(docs).where("dropped_lines is not null").count() == 0


def test_equal_and_null_ids_keep_one_copy(spark):
    passage = " ".join(f"{a}{b}" for a in "abcdefg" for b in "stuvwxyz")
    docs = spark.createDataFrame([(i, f"{passage}\n{own}") for i in (None, 4) for own in ("first", "second")],
                                 "doc_id long, text string")
    for part, kept in (("doc_id is null", 1), ("doc_id = 4", 1), ("true", 1)):
        assert line_templates.drop_recurring_lines(docs.where(part)).where("dropped_lines is null").count() == kept


def shares_template(a: list[str], b: list[str]) -> bool:
    """Whether both lines fit one template, by plain comparison of segments."""
    if len(a) != len(b) or a[:3] != b[:3]:
        return False
    cuts = [len(a) * k // 8 for k in range(9)]
    parts = [(a[i:j], b[i:j]) for i, j in zip(cuts, cuts[1:]) if i < j]
    return sum(x == y for x, y in parts) >= 0.75 * len(parts)


def test_dropped_lines_resemble_a_line_that_stays(spark):
    draw = np.random.default_rng(3)
    words = ["".join(chr(97 + (i * k) % 26) for k in (1, 3, 7)) for i in range(6)]
    texts = ["\n".join(" ".join(["we", "went", "to", *draw.choice(words, 7)]) for _ in range(4)) for _ in range(150)]
    out = line_templates.drop_recurring_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    lines = [(r.doc_id, i, line.split()) for r in out for i, line in enumerate(texts[r.doc_id].split("\n"))]
    gone = {(r.doc_id, i) for r in out for i in r.dropped_lines or []}
    stay = [(doc, line) for doc, i, line in lines if (doc, i) not in gone]
    assert 0 < len(gone) < len(lines)
    for doc, i, line in lines:
        if (doc, i) in gone:
            assert any(d < doc and shares_template(line, other) for d, other in stay)


def test_long_passage_of_two_documents_stays_in_the_first(spark):
    passage = " ".join(f"{a}{b}" for a in "abcdefg" for b in "stuvwxyz")
    docs = spark.createDataFrame([(1, f"one text\n{passage}\nthank you for your time"),
                                  (2, f"{passage}\nthank you for your time\nanother text")], "doc_id long, text string")
    out = {r.doc_id: r.dropped_lines for r in line_templates.drop_recurring_lines(docs).collect()}
    assert out == {1: None, 2: [0]}


def test_empty_documents_table(no_documents):
    assert simhash.near_duplicates(no_documents).count() == 0
    assert simhash.without_near_duplicates(no_documents).count() == 0
