import re
from pathlib import Path

import pytest

import corpus_pipeline
from tallyhouse.llm.__main__ import main
from tallyhouse.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    mutate_words,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.world import by_key, records

CLEAN_DOCS = [(n, prose(n, 200, lang), lang) for n, lang in enumerate([*SYLLABLES] * 5)]
# This credential is fake.
DOC_WITH_SECRET = (20, f'{prose(20)}\npassword = "made-up-1234"', "en")
EDGE_CASE_DOCS = [(21, prose(21, 20_000), None), (None, prose(22), "en")]
NO_LANGUAGE_DOCS = [(30, None, "en"), (31, "", None), (32, "123 456 " * 60, "de")]
LOW_QUALITY_DOCS = [(40, prose(40, 10), "en"), (41, f"{prose(41, 12)}\n" * 20, "en")]
DUPLICATE_DOCS = [
    (50, CLEAN_DOCS[0][1], "en"),
    (51, mutate_words(CLEAN_DOCS[1][1], 0, 2), "de"),
    CLEAN_DOCS[2],
]


@pytest.fixture(scope="module")
def results(spark):
    """Return the pipeline input and each stage's output, keyed by stage name."""
    ids, texts, labels = zip(
        *CLEAN_DOCS,
        DOC_WITH_SECRET,
        *EDGE_CASE_DOCS,
        *NO_LANGUAGE_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
    )
    docs = table(spark, texts, ids, lang=labels, source=[None] * len(ids))
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    outputs = {
        "input": with_conflicting_columns(
            docs, "kept", "row", "n_tokens", "secrets", "lang_score"
        )
    }
    docs = outputs["input"]
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = materialize(stage(spark, docs, ""))
    return outputs


def test_each_filter_drops_only_expected_documents(results):
    ids = {
        name: [row.doc_id for row in docs.collect()] for name, docs in results.items()
    }
    assert set(ids["input"]) - set(ids["language_id"]) == {30, 31, 32}
    assert set(ids["language_id"]) - set(ids["quality_rules"]) == {40, 41}
    assert set(ids["quality_rules"]) - set(ids["near_dedup"]) == {50, 51}
    assert len(ids["secret_scan"]) == len(set(ids["near_dedup"])) == 23


def test_all_stages_except_last_preserve_schema(results):
    *filtered, _ = results.values()
    assert all(docs.dtypes == results["input"].dtypes for docs in filtered)


def test_redaction_changes_only_documents_with_secrets(results):
    before = by_key(results["near_dedup"], "doc_id", "text", "n_chars")
    masked = DOC_WITH_SECRET[1].replace("made-up-1234", "[SECRET]")
    after = by_key(results["secret_scan"], "doc_id", "text", "n_chars")
    assert after == before | {20: (masked, len(masked))}


def test_packs_all_tokens_of_final_texts(results, byte_tokenizer):
    packed = results["best_fit_packing"].groupBy("doc_id").sum("n_tokens")
    assert dict(packed.collect()) == {
        row["doc_id"]: len(byte_tokenizer.encode(row["text"]).ids) + 1
        for row in records(results["secret_scan"])
    }


def test_empty_input_returns_no_sequences(spark, results, tmp_path):
    results["input"].limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_writes_report(spark, sample_source, tmp_path):
    main(
        [
            "quality_verdicts",
            "--source",
            sample_source,
            "--output",
            f"{tmp_path}/verdicts",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == 1_000


def test_documented_example_builds_full_sequences(spark):
    guide = (Path(__file__).parents[2] / "docs" / "corpus.md").read_text()
    namespace = {"documents": table(spark, [text for _, text, _ in CLEAN_DOCS])}
    exec(re.findall(r"```python\n(.*?)```", guide, re.DOTALL)[-1], namespace)
    sequences = namespace["sequences"].collect()
    assert sorted(n for row in sequences for n in row.doc_ids) == list(
        range(len(CLEAN_DOCS))
    )
    assert {len(row.token_ids) for row in sequences} <= {1024, 2048}
