"""Every report must return a defined result per row, even when all content is null or empty."""

import pytest

from tallyhouse.llm import jobs
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.parallel import run_cases_concurrently, selected_cases

EXPECTED_FOR_EMPTY_TEXT = {
    jobs.near_duplicate_groups: {"n_shingles": 0, "kept": True},
    jobs.language_predictions: {"lang_pred": "und", "score": 0},
    jobs.text_probabilities: {"n_tokens": 1, "n_known": 1},
    jobs.encoding_round_trip: {"n_tokens": 0, "chars_covered": 0},
    jobs.secret_findings: {"n_assign": 0, "spans": ""},
    jobs.token_file_index: {"n_tokens": 1},
    jobs.quality_verdicts: {"n_words": 0, "base_failed": True, "kept": False},
    jobs.packing_plan: {"n_tokens": 1, "sequence_id": 0, "sequence_length": 512},
    jobs.url_verdicts: {"host": "", "path": "", "rule": None, "verdict": "allow"},
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    source = str(tmp_path_factory.mktemp("blank"))
    blanks = [None, "", "", None]
    df = table(
        spark, blanks, [None, 1, 1, 2], lang=[None, "en", "en", "de"], url=blanks
    )
    df = with_conflicting_columns(
        df, "held_out", "score", "n_tokens", "kept", "path", "start"
    )
    df.write.parquet(f"{source}/documents.parquet")
    df.withColumnRenamed("doc_id", "page_id").write.parquet(f"{source}/pages.parquet")
    selected_jobs = [case["job"] for case in selected_cases(request)]
    return run_cases_concurrently(
        lambda job: job(spark, source).collect(), selected_jobs
    )


@pytest.mark.parametrize("job", EXPECTED_FOR_EMPTY_TEXT)
def test_handles_null_and_empty_content(results, job):
    expected = EXPECTED_FOR_EMPTY_TEXT[job]
    rows = results[job].result()
    assert [{name: row[name] for name in expected} for row in rows] == [expected] * 4
