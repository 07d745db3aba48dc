"""The corpus pipeline stage by stage and as a whole."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE, COPY, REPEATED = 6, 40, 3


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented prose: documents 5 and 6 share a long line, 40 copies 0, 3 comes twice, and odd rows follow."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(3000)]
    line = lambda n: " ".join(draw.choices(words, k=n))
    texts = {i: "\n".join(line(draw.randint(20, 60)) for _ in range(4)) for i in range(40)}
    shared = line(60)
    texts[5] += "\n" + shared
    texts[PASSAGE] = shared + "\n" + texts[PASSAGE]
    texts[COPY] = texts[0]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, None if i == 9 else len(t)) for i, t in texts.items()]
    rows += [rows[REPEATED], (50, None, None, None, None), (51, "", "en", "s1", 0), (52, "too short", "en", "s1", 9),
             (53, "the same eight words come again and again " * 20, "en", "s1", 840), (None, line(50), "en", "s1", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def landed(spark, corpus, tmp_path_factory):
    """The corpus as landed tables, without any label."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    corpus.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(rows) -> list[int]:
    return sorted(-1 if r.doc_id is None else r.doc_id for r in rows)


def test_rules_drop_short_and_repetitive_documents(spark, corpus, landed):
    kept = corpus_pipeline.rule_out_junk(spark, corpus, landed)
    assert kept.columns == corpus.columns
    assert ids(kept.collect()) == sorted([-1, *range(41), REPEATED])


def test_classifier_without_labels_keeps_all(spark, corpus, landed):
    kept = corpus_pipeline.classify(spark, corpus, landed)
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, corpus.collect()))


def test_shared_passage_stays_in_the_first_document(spark, corpus, landed):
    before = {r.doc_id: r for r in corpus.collect()}
    cleaned = corpus_pipeline.drop_recurring_lines(spark, corpus, landed)
    assert cleaned.schema == corpus.schema
    rows = cleaned.collect()
    assert ids(rows) == ids(corpus.collect())
    after = {r.doc_id: r for r in rows}
    assert after[PASSAGE].text == before[PASSAGE].text.split("\n", 1)[1]
    assert after[PASSAGE].n_chars == len(after[PASSAGE].text)
    assert all(after[i] == before[i] for i in before if i not in (PASSAGE, COPY, REPEATED, 53))


def test_one_document_of_each_group_stays(spark, corpus, landed):
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus, landed)
    assert kept.columns == corpus.columns
    # Null and empty texts are one group.
    assert ids(kept.collect()) == [-1, *range(40), 50, 52, 53]


def test_whole_run_packs_what_is_left(spark, landed):
    pieces = corpus_pipeline.run(spark, landed).collect()
    assert set(range(40)) <= {r.doc_id for r in pieces} <= {None, *range(41)}
    assert len({(r.doc_id, r.piece) for r in pieces}) == len(pieces)
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_empty_corpus(spark, corpus, landed, tmp_path):
    corpus.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{landed}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
