from collections import Counter

import pytest
from pyspark.sql import functions as F

from plumbline.llm.__main__ import main
from plumbline.llm.mixing import assign_cyclic_weights, mix_sources, apply_mix
from tests.llm.corpora import get_test_data_folder, table, split_words
from tests.support.compare import assert_same_rows, collect_column


def weights(spark, **by_source):
    return spark.createDataFrame(list(by_source.items()), "source string, weight int")


@pytest.fixture(scope="module")
def docs(spark):
    """Create sources of 100, 1,000, 5,000 and 3,900 words, with 1 to 9 words per document."""
    sources = ["tiny"] * 20 + ["small"] * 200 + ["large"] * 1000 + ["unwanted"] * 780
    return table(
        spark,
        [(n, "w " * (n % 5 * 2 + 1), None, name) for n, name in enumerate(sources)],
    )


@pytest.mark.parametrize("bucket_bits", [4, 12])
def test_threshold_sampling_matches_sorting_by_hash(spark, docs, bucket_bits):
    source_weights = weights(spark, tiny=3, small=2, large=3)
    mix = mix_sources(docs, source_weights, [0.2, 0.6, 5], bucket_bits=bucket_bits)
    sorted_by_hash = mix.orderBy(
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(0)), 4)
    ).toPandas()
    targets = {
        0.2: [200, 720, 1080, 0],
        0.6: [200, 2000, 3800, 0],
        5: [200, 2000, 10000, 0],
    }
    for (budget, source), rows in sorted_by_hash.groupby(["budget", "source"]):
        target = targets[budget][["tiny", "small", "large", "unwanted"].index(source)]
        epochs, remainder = divmod(target, rows["size"].sum())
        midpoints = rows["size"].cumsum() - rows["size"] / 2
        assert rows["target"].tolist() == pytest.approx([target] * len(rows))
        assert rows["copies"].tolist() == (epochs + (midpoints < remainder)).tolist()
        assert abs(rows["taken"].sum() - target) <= 4.5
    copies_by_doc = sorted_by_hash.sort_values("budget").groupby("doc_id")["copies"]
    assert copies_by_doc.is_monotonic_increasing.all()


def test_edge_case_rows_and_large_tables(odd_docs, odd_texts, request):
    source_weights = assign_cyclic_weights(odd_docs, [3, 1, 2])
    assert dict(source_weights.collect()) == {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}
    mix = mix_sources(odd_docs, source_weights, [1.5])
    rows = mix.collect()
    sizes = [(doc_id, len(split_words(text))) for doc_id, text in odd_texts.items()]
    assert sorted(row[:2] for row in rows) == sizes
    total = sum({row.source: row.target for row in rows}.values())
    assert total == pytest.approx(1.5 * sum(row.size for row in rows))
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)

    request.getfixturevalue("as_if_huge")
    assert_same_rows(mix_sources(odd_docs.repartition(5), source_weights, [1.5]), rows)
    mixed = apply_mix(odd_docs, mix)
    assert mixed.columns == odd_docs.columns
    assert Counter(collect_column(mixed, "doc_id")) == +Counter(
        {row.doc_id: row.copies for row in rows}
    )


def test_cli_writes_production_mix(spark, tmp_path):
    main(["source_mix", get_test_data_folder("sf0.01"), str(tmp_path / "mix")])
    sources = spark.read.parquet(str(tmp_path / "mix")).toPandas().groupby("source")
    sizes = sources["size"].sum()
    targets = sources["target"].first()
    rates = (targets / ([3, 1, 2] * len(sizes))[: len(sizes)])[targets < 2 * sizes]
    assert (
        targets.sum() == pytest.approx(1.5 * sizes.sum())
        and (targets <= 2 * sizes).all()
    )
    assert rates.min() == pytest.approx(rates.max())
    assert (abs(sources["taken"].sum() - targets) <= sources["size"].max() / 2).all()


def test_empty_table_and_blank_documents(spark, no_docs):
    assert mix_sources(no_docs, assign_cyclic_weights(no_docs, [1])).count() == 0
    blank_mix = mix_sources(table(spark, [(1, " ", None, "a")]), weights(spark, a=1))
    assert_same_rows(blank_mix, [(1, 0, 0, 0.0, 0, 0, "a", 1.0)])
