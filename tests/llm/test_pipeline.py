from collections import Counter

import corpus_pipeline
from plumbline.runtime.scratch import materialize
from tests.llm.corpora import make_edge_case_rows, generate_text, table
from tests.support.compare import collect_column


def write_data_folder(docs, path):
    docs.write.parquet(f"{path}/documents.parquet")
    labels = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    labels.filter("doc_id BETWEEN 1000 AND 1039").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (1000 + n, generate_text(1000 + n, 300), "en", "ab"[n % 2]) for n in range(60)
    ]
    # Synthetic data: junk, a duplicate with different whitespace, and one with an extra word.
    junk = generate_text(5, 300).replace(" ", "## ")
    injected_texts = [junk, clean[50][1].replace(" ", "\n"), clean[51][1] + " w1"]
    rows = [
        *make_edge_case_rows(),
        *clean,
        *((2000 + n, text, "en", "a") for n, text in enumerate(injected_texts)),
    ]
    docs = original = table(spark, rows)
    folder = write_data_folder(docs, tmp_path)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == original.dtypes
        ids_by_stage.append(Counter(collect_column(docs, "doc_id")))
    for n_filters, retained_ids in enumerate(ids_by_stage[:3], 1):
        assert [n for n in sorted(retained_ids) if 1000 <= n < 3000] == [
            *range(1000, 1060),
            *range(2000 + n_filters, 2003),
        ]
    assert ids_by_stage[3].keys() <= ids_by_stage[2].keys() and set(
        ids_by_stage[3].values()
    ) == {1, 2}
    _, pack = corpus_pipeline.STAGES[-1]
    assert (
        Counter(collect_column(pack(spark, docs, folder).filter("piece = 0"), "doc_id"))
        == ids_by_stage[3]
    )


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    packed = corpus_pipeline.run(spark, write_data_folder(no_docs, tmp_path))
    assert packed.count() == 0 and "sequence_id" in packed.columns
