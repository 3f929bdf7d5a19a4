"""The corpus pipeline from end to end."""

import corpus_pipeline
from tests.llm.rows import frame


#: Names that the stages give to columns of their own.
WORKING_COLUMNS = ["kept", "topic", "n_words", "copies", "copy", "sampled", "probability", "removed_lines", "row_key", "text_key_",
                   "component_id", "other_0_"]


def check(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    clashing = docs.selectExpr("*", *[f"concat({i}, ':', doc_id) as {c}" for i, c in enumerate(WORKING_COLUMNS)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, clashing, tables_dir)
        assert found.columns == clashing.columns, name
        own = " and ".join(f"{c} = concat({i}, ':', doc_id)" for i, c in enumerate(WORKING_COLUMNS))
        assert found.count() == found.where(own).count() > 0, name
    found = corpus_pipeline.run(spark, tables_dir)
    assert 0 < found.count() < docs.count()
    assert found.where("not restored").count() == 0


def test_odd_tables(spark, odd):
    check(spark, odd)


def test_small_tables(spark, sf001):
    check(spark, sf001)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in ("oak", "tin", "river", "lamp")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (5, texts[3]), (3, texts[3]), (None, texts[3])]
    found = corpus_pipeline.keep_one_of_near_duplicates(spark, frame(spark, rows), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, texts[0]), (None, texts[1]), (5, texts[2]), (3, texts[3])], key=str)
