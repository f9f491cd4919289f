"""Run one batch job over a folder of tables and write its result as Parquet.

    python -m ordinotes JOB TABLES_DIR OUT_DIR
    spark-submit --py-files ordinotes.zip ordinotes/__main__.py JOB TABLES_DIR OUT_DIR

``python -m ordinotes --list`` prints the job names.  The session takes the
recommended settings of ``ordinotes.session`` unless the submitter already set
them; the master and resources come from ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ordinotes.plans import combined, deliveries, feed, habits, loads, misplaced, notebooks, renumber
from ordinotes.session import RECOMMENDED_CONF

# Batch jobs that take (spark, tables_dir) and return a DataFrame.
JOBS = {
    "parse_note_lines": feed.parse_note_lines,
    "audit_notebooks": feed.audit_notebooks,
    "sequence_run_audit": feed.sequence_run_audit,
    "lenient_audit_sequences": feed.lenient_audit_sequences,
    "repeated_deliveries": feed.repeated_deliveries,
    "notebook_activity": feed.notebook_activity,
    "owner_label_habits": feed.owner_label_habits,
    "ordinal_histogram": feed.ordinal_histogram,
    "owner_entry_stats": feed.owner_entry_stats,
    "complete_notebooks": feed.complete_notebooks,
    "label_variants": feed.label_variants,
    "normalize_labels": feed.normalize_labels,
    "top_notes": feed.top_notes,
    "daily_entry_counts": feed.daily_entry_counts,
    "backdated_lines": feed.backdated_lines,
    "owner_writing_sessions": feed.owner_writing_sessions,
    "owner_source_summary": feed.owner_source_summary,
    "missing_notebook_ordinals": feed.missing_notebook_ordinals,
    "repeated_notebook_ordinals": feed.repeated_notebook_ordinals,
    "out_of_order_entries": feed.out_of_order_entries,
    "unparsed_lines": feed.unparsed_lines,
    "first_three_times": feed.first_three_times,
    "note_length_quantiles": feed.note_length_quantiles,
    "distinct_notes_per_owner": feed.distinct_notes_per_owner,
    "notebook_lines": notebooks.notebook_lines,
    "document_lines": notebooks.document_lines,
    "notebook_entries": notebooks.notebook_entries,
    "notebook_audit": notebooks.notebook_audit,
    "notebook_text_profile": notebooks.notebook_text_profile,
    "dedup_note_lines": loads.dedup_note_lines,
    "validate_note_lines": loads.validate_note_lines,
    "write_entries_by_owner": loads.write_entries_by_owner,
    "export_notebook_texts": loads.export_notebook_texts,
    "renumber_notebooks": renumber.renumber_notebooks,
    "fewest_misplaced_entries": misplaced.fewest_misplaced_entries,
    "delivery_delays": deliveries.delivery_delays,
    "notebook_state_as_of": deliveries.notebook_state_as_of,
    "redelivery_requests": deliveries.redelivery_requests,
    "entries_from_all_sources": combined.entries_from_all_sources,
    "notebook_mentions": combined.notebook_mentions,
    "entry_subtotals": habits.entry_subtotals,
    "time_to_next_entry": habits.time_to_next_entry,
    "owner_retention": habits.owner_retention,
    "owners_writing_together": habits.owners_writing_together,
}


def session() -> SparkSession:
    spark = SparkSession.builder.appName("ordinotes").getOrCreate()
    submitted = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordinotes", description="Run one batch job and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding note_lines.parquet and the other tables")
    parser.add_argument("out_dir", nargs="?", help="folder to write the result to (replaced)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("JOB, TABLES_DIR and OUT_DIR are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use --list")
    spark = session()
    JOBS[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
