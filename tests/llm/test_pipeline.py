"""The stages from raw documents to packed sequences."""

import corpus_pipeline
from kabusieve.llm.tokens import default_tokenizer, encoder
from kabusieve.tables import read_table


def test_pipeline_packs_what_its_stages_keep(spark, data_root):
    folder = f"{data_root}/odd"
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, folder)
    read = encoder(default_tokenizer()).decode
    texts = {(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()}
    single = packed.groupBy("doc_id").count().where("count = 1").join(packed, "doc_id").collect()
    assert single and all((r.doc_id, read(r.ids[:-1])) in texts for r in single)


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(0, "The garden", None), (1, "日本語", None), (2, None, "en"), (3, "12 + 3", "en"), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
