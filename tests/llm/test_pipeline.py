import json
from pathlib import Path

import pytest

import corpus_pipeline
from aislerank.llm import queries
from aislerank.llm.corpus import read_input
from tests.llm.corpora import write_corpus
from tests.support import assert_same_rows, run_sql


@pytest.mark.filterwarnings("ignore:the targets cannot all be met")
def test_each_stage_transforms_previous_stage_output(
    spark, corpus, tmp_path, tokenizer
):
    docs = read_input(spark, corpus)
    input_dtypes = docs.dtypes
    stage_rows = [docs.collect()]
    stage_dirs = [corpus]
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage_dirs.append(str(tmp_path / name))
        apply_stage(spark, docs, corpus).write.parquet(
            f"{stage_dirs[-1]}/documents.parquet"
        )
        docs = read_input(spark, stage_dirs[-1])
        stage_rows.append(docs.collect())
    raw, filtered, cleaned, deduplicated, mixed, encoded = stage_rows

    assert set(filtered) <= set(raw) and 0.6 * len(raw) <= len(filtered) <= 0.9 * len(
        raw
    )
    expected = run_sql(
        stage_dirs[1], "SELECT kept_sha256 FROM (${line_dedup}) ORDER BY ALL"
    )
    checksum_expr = "sha256(coalesce(text, '')) AS kept_sha256"
    assert (
        run_sql(stage_dirs[2], f"SELECT {checksum_expr} FROM documents ORDER BY ALL")
        == expected
    )
    assert all(row.n_chars in (None, len(row.text or "")) for row in cleaned)

    component_ids = run_sql(stage_dirs[2], "${ngram_jaccard_join}")[
        "component_id"
    ].to_pylist()
    assert set(deduplicated) <= set(cleaned) and len(set(deduplicated)) == len(
        deduplicated
    )
    assert {row.doc_id for row in deduplicated} == set(component_ids)

    sampled_ids = (
        queries.source_mix(spark, stage_dirs[3])
        .filter("kept")
        .select("doc_id")
        .collect()
    )
    assert set(mixed) <= set(deduplicated) and len(mixed) <= 0.9 * len(deduplicated)
    assert_same_rows([row[:1] for row in mixed], sampled_ids)

    expected_token_ids = sorted(tokenizer.encode(row.text or "").ids for row in mixed)
    assert sorted(row.token_ids for row in encoded) == expected_token_ids


def test_pipeline_drops_all_documents_labelled_low_quality(spark, sample_corpus):
    result_df = corpus_pipeline.run(spark, sample_corpus)
    labelled_df = result_df.join(read_input(spark, sample_corpus, "labels"), "doc_id")
    assert dict(labelled_df.groupBy("quality").count().collect()).keys() == {1}
    assert result_df.count() > 250


def test_rerun_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, output, monkeypatch
):
    input_counts = []

    def drop_first_document(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise OSError("simulated crash")
        return docs.filter(docs.doc_id > min(docs.collect()).doc_id)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("one", drop_first_document), ("two", drop_first_document)],
    )
    corpus_dir = write_corpus(tmp_path, [(n, "text") for n in range(4)])
    with pytest.raises(OSError, match="simulated crash"):
        corpus_pipeline.run(spark, corpus_dir, output)
    assert corpus_pipeline.run(
        spark, corpus_dir, output
    ).count() == 2 and input_counts == [4, 3, 3]
    journal = [
        json.loads(path.read_text()) for path in sorted(Path(output).rglob("*.json"))
    ]
    assert [(entry["stage"], entry["kept"]) for entry in journal] == [
        ("one", 3),
        ("two", 2),
    ]

    write_corpus(tmp_path, [(7, "text"), (8, "text")])
    assert corpus_pipeline.run(spark, corpus_dir, output).count() == 0 and input_counts[
        3:
    ] == [2, 1]
