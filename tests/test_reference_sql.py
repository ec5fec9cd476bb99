"""Jobs compared with their reference SQL (run in DuckDB) on two table folders."""

import pytest

from docfacts.plans import jobs, oracles
from oracle import assert_same

JOBS = ["ingest_truth_sets", "score_extractions", "accuracy_by_group", "run_summary_records",
        "numeric_error_distribution", "truth_extraction_coverage", "run_accuracy_history",
        "extraction_drift_between_runs", "late_replies", "request_call_stats",
        "plan_extraction_tasks", "year_series_facts", "rejected_fact_sentences", "segment_mentions",
        "top_terms_per_document", "segment_label_frequency", "fact_coverage_by_variable",
        "label_confusion", "upsert_extractions", "amount_mentions"]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, sf001, odd, name):
    for root in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, root), root, getattr(oracles, name.upper() + "_SQL"))
