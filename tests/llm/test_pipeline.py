from functools import partial

import pandas as pd
import pytest

import corpus_pipeline
from riskframe.llm.frames import apply_verdicts
from riskframe.sources.storage import checkpoint
from tests.llm.support import documents, edge_case_documents, generate_text
from tests.llm.test_mixing import assert_nearest_to_targets, size
from tests.llm.test_packing import count_valid_sequences, reference_chunks
from tests.llm.test_simhash import reference_dedup
from tests.support import assert_same_rows


def test_each_stage_processes_full_output_of_previous_stage(spark, data_dir, tmp_path):
    packed = corpus_pipeline.run(
        spark, data_dir, str(tmp_path), with_token_ids=True
    ).toPandas()
    raw = pd.read_parquet(f"{data_dir}/documents.parquet")
    filtered, exact_deduped, near_deduped, mixed = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:4]
    )
    for output in (filtered, exact_deduped, near_deduped, mixed):
        assert list(output.columns) == list(raw.columns) and len(
            output.merge(raw)
        ) == len(output)
    assert len(raw) > len(filtered) > len(exact_deduped) > len(near_deduped)

    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    retention_rates = labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.2
    assert sorted(exact_deduped.doc_id) == sorted(
        filtered.groupby(
            filtered.text.map(lambda text: text.encode().lower())
        ).doc_id.max()
    )
    components = reference_dedup(list(zip(exact_deduped.doc_id, exact_deduped.text)))
    assert sorted(near_deduped.doc_id) == sorted(
        {component_id for *_, component_id in components}
    )

    sampled_sizes = mixed.text.map(size).groupby(mixed.source).sum()
    assert_nearest_to_targets(
        sampled_sizes,
        list(zip(near_deduped.doc_id, near_deduped.text, near_deduped.source)),
    )
    assert (
        mixed.doc_id.value_counts().max() == 2
        and mixed.doc_id.isin(near_deduped.doc_id).all()
    )

    expected_chunks = [
        chunk[:4] for chunk in reference_chunks(zip(mixed.doc_id, mixed.text), 1024)
    ]
    assert_same_rows(
        packed[["doc_id", "piece", "start", "length"]].itertuples(index=False),
        expected_chunks,
    )
    assert count_valid_sequences(packed, 1024) < 1.03 * packed.length.sum() / 1024
    assert (
        pd.read_parquet(tmp_path / "sequences").ids.map(len).sum()
        == 4 * packed.length.sum()
    )


def test_clean_texts_with_many_unlabelled_exact_or_near_duplicates_are_retained(
    spark, data_dir
):
    raw = pd.read_parquet(f"{data_dir}/documents.parquet")
    # Exclude texts that already have a near-duplicate, since deduplication could validly keep that one instead.
    unique_docs = raw[~raw.text.str[:30].duplicated(keep=False)]
    high_quality = unique_docs.merge(
        pd.read_parquet(f"{data_dir}/labels.parquet").query("quality == 1")
    )
    text, *base_texts = high_quality.sort_values("doc_id").text[:3]
    near_duplicates = [
        f"{base_text} variant{i}"
        for base_text, count in zip(base_texts, (200, 5_000))
        for i in range(count)
    ]
    docs = documents(
        spark,
        [
            *zip(raw.doc_id, raw.text),
            *enumerate([text] * 2_000 + near_duplicates, start=-10_000),
        ],
    )
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = checkpoint(stage(spark, docs, data_dir))
    assert docs.where(docs.text == text).count() == 1
    assert all(
        docs.where(docs.text.startswith(base_text)).count() >= 1
        for base_text in base_texts
    )
    assert docs.where(
        docs.doc_id.isin(high_quality.doc_id.tolist())
    ).count() > 0.97 * len(high_quality)


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_rows_differing_only_in_extra_column_are_preserved_with_and_without_broadcast(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(
        corpus_pipeline,
        "apply_verdicts",
        partial(apply_verdicts, broadcast_keys=broadcast_keys),
    )
    docs = documents(spark, [(1, "a made-up text")]).selectExpr(
        "*", "explode(array('en', 'de')) AS lang"
    )
    assert_same_rows(corpus_pipeline.mix_to_weights(spark, docs, "").distinct(), docs)


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path):
    spark.range(0).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [
        *edge_case_documents(),
        (10, generate_text(2, 3000), "web"),
        (11, generate_text(2, 3000) + " more", "web"),
    ]
    docs = documents(spark, rows)
    results = {
        name: checkpoint(stage(spark, docs, str(tmp_path)))
        for name, stage in corpus_pipeline.STAGES
    }

    def exclude_rows(*indices: int):
        return documents(
            spark, [row for index, row in enumerate(rows) if index not in indices]
        )

    assert_same_rows(results["quality"], exclude_rows(0, 1, 2))
    assert_same_rows(results["exact_dedup"], exclude_rows(0, 4, 7))
    assert_same_rows(results["simhash_dedup"], exclude_rows(1, 2, 3, 4, 12))
    is_small_source = "NOT source <=> 'books'"
    assert_same_rows(
        results["mixing"].where(is_small_source),
        2 * exclude_rows(0, 1, 2).where(is_small_source).collect(),
    )
    assert results["packing"].where("piece = 0").count() == len(rows)


def test_all_stages_handle_empty_corpus(spark, tiny_dir, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
