from llm_cases import saved

import corpus_pipeline


def test_stages_run_in_order_on_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.toArrow(), docs.schema)
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] > 0
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and packed.agg({"n_words": "max"}).first()[0] <= 2048


def test_copies_leave_no_fragments(spark, tmp_path):
    def text(k, edited=None):
        return "\n".join(f"text {k} line {i} has words {k * i} and {k + i}" + " edited" * (i == edited) for i in range(20))

    rows = [(1, text(1)), (2, text(1)), (3, text(1, 4)), (4, text(1, 9)), (5, text(2)), (6, text(2, 0)), (7, text(3) + "\n" + text(2)),
            (8, "text 1 line 4 has words 4 and 5 edited")]
    folder = saved(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, folder)
    assert {r.doc_id: r.text for r in docs.collect()} == {1: text(1), 5: text(2), 7: text(3), 8: rows[7][1]}
