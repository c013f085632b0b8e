"""Jobs by name, each a function of (spark, tables folder), and a command line to run one:

    python -m marksync.jobs letter_postings /data/tables --out /data/results/letter

The result is written as Parquet to ``--out`` (or shown when no folder is given). Jobs that
write their own outputs (ledger versions, outboxes, stream checkpoints) put them under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marksync.plans import (
    backlog, catalog, courses, cycle, deliveries, followups, legacy, postings,
)
from marksync.sources import validate
from marksync.streaming import postings as stream_postings
from marksync.streaming import replies as stream_replies

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "letter_assignment_postings": postings.letter_assignment_postings,
    "letter_quiz_postings": postings.letter_quiz_postings,
    "letter_postings": postings.letter_postings,
    "pass_postings": postings.pass_postings,
    "sync_letter_program": postings.sync_letter_program,
    "sync_pass_program": postings.sync_pass_program,
    "sections_to_post": postings.sections_to_post,
    "number_postings": postings.number_postings,
    "letter_distribution": postings.letter_distribution,
    "conflicting_postings": postings.conflicting_postings,
    "approx_distinct_completers": postings.approx_distinct_completers,
    "ledger_reconciliation": postings.ledger_reconciliation,
    "load_tables": validate.load_tables,
    "classify_program": catalog.classify_program,
    "category_catalog": catalog.category_catalog,
    "split_course_keys": catalog.split_course_keys,
    "course_key_audit": catalog.course_key_audit,
    "final_assessments": catalog.final_assessments,
    "eligible_learners": catalog.eligible_learners,
    "enrolled_roster": catalog.enrolled_roster,
    "course_totals": catalog.course_totals,
    "assignment_evidence": catalog.assignment_evidence,
    "quiz_evidence": catalog.quiz_evidence,
    "module_evidence": catalog.module_evidence,
    "effective_scale": catalog.effective_scale,
    "letter_grade": catalog.letter_grade,
    "pass_fail": catalog.pass_fail,
    "pass_rate_by_course": catalog.pass_rate_by_course,
    "approx_total_quantiles": catalog.approx_total_quantiles,
    "completion_dates": catalog.completion_dates,
    "normalize_grade_dates": catalog.normalize_grade_dates,
    "grade_requests": catalog.grade_requests,
    "drop_requests": catalog.drop_requests,
    "backlog_aging": catalog.backlog_aging,
    "duplicate_ledger_rows": catalog.duplicate_ledger_rows,
    "approx_elapsed_quantiles": catalog.approx_elapsed_quantiles,
    "pending_queue": backlog.pending_queue,
    "unresolved_sections": backlog.unresolved_sections,
    "resolve_backlog": backlog.resolve_backlog,
    "drain_backlog": backlog.drain_backlog,
    "settle_backlog": backlog.settle_backlog,
    "settle_preview": backlog.settle_preview,
    "audit_csv": backlog.audit_csv,
    "apply_outcomes": backlog.apply_outcomes,
    "repost_legacy": legacy.repost_legacy,
    "settle_legacy": legacy.settle_legacy,
    "match_legacy_grades": legacy.match_legacy_grades,
    "dedupe_legacy_matches": legacy.dedupe_legacy_matches,
    "legacy_mismatches": legacy.legacy_mismatches,
    "match_students_by_email": legacy.match_students_by_email,
    "open_courses": courses.open_courses,
    "restore_courses": courses.restore_courses,
    "settle_restores": courses.settle_restores,
    "courses_to_snapshot": courses.courses_to_snapshot,
    "courses_to_restore": courses.courses_to_restore,
    "infer_course_state": courses.infer_course_state,
    "snapshot_course_state": courses.snapshot_course_state,
    "plan_course_changes": courses.plan_course_changes,
    "course_update_requests": courses.course_update_requests,
    "search_requests": courses.search_requests,
    "flatten_section_results": courses.flatten_section_results,
    "resolve_section_ids": courses.resolve_section_ids,
    "section_resolution_drift": courses.section_resolution_drift,
    "unlisted_courses": courses.unlisted_courses,
    "classify_responses": courses.classify_responses,
    "posting_report": courses.posting_report,
    "run_summary": courses.run_summary,
    "failure_reasons": courses.failure_reasons,
    "delivery_status": deliveries.delivery_status,
    "sync_history": deliveries.sync_history,
    "courses_left_public": deliveries.courses_left_public,
    "resume_delivery": deliveries.resume_delivery,
    "catch_up_postings": deliveries.catch_up_postings,
    "posting_section_searches": deliveries.posting_section_searches,
    "audit_scheduled_runs": deliveries.audit_scheduled_runs,
    "explain_missing_postings": deliveries.explain_missing_postings,
    "grade_history": followups.grade_history,
    "section_completeness": followups.section_completeness,
    "course_readiness": followups.course_readiness,
    "retry_unenrolled": followups.retry_unenrolled,
    "queue_undelivered": followups.queue_undelivered,
    "order_worklist": backlog.order_worklist,
    "student_search_requests": legacy.student_search_requests,
    "student_identities": legacy.student_identities,
    "replay_ledger_history": cycle.replay_ledger_history,
    "reconcile_cycle": cycle.reconcile_cycle,
    "incremental_letter_postings": stream_postings.run_incremental_letter_postings,
    "incremental_pass_postings": stream_postings.run_incremental_pass_postings,
    "stream_ledger_updates": stream_replies.stream_ledger_updates,
    "stream_reply_outcomes_hourly": stream_replies.stream_reply_outcomes_hourly,
    "stream_dedupe_replies": stream_replies.stream_dedupe_replies,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one grade-posting job by name.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"marksync {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
