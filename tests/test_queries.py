"""Every table job compared with its reference SQL, on the small tables and on the odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordinotes.functions.numerals import lenient_ordinal
from ordinotes.operators.audit import AUDIT_COLUMNS
from ordinotes.operators.entries import parse_entries

from ordinotes.plans import deliveries, feed, habits, notebooks
from ordinotes.plans import vault as vault_jobs
from ordinotes.sinks.files import export_files
from ordinotes.sources import tables
from ordinotes.sources.files import read_lines

from oracle import assert_same
from test_audit import brute_audit

# (job, reference SQL): jobs that take (spark, tables_dir) and return their result.
JOBS = {
    "parse": (feed.parse_note_lines, feed.PARSE_ENTRIES_SQL),
    "audit": (feed.audit_notebooks, feed.AUDIT_SEQUENCES_SQL),
    "run_audit": (feed.sequence_run_audit, feed.SEQUENCE_RUN_AUDIT_SQL),
    "repeated_deliveries": (feed.repeated_deliveries, feed.REPEATED_DELIVERIES_SQL),
    "notebook_activity": (feed.notebook_activity, feed.NOTEBOOK_ACTIVITY_SQL),
    "ordinal_histogram": (feed.ordinal_histogram, feed.ORDINAL_HISTOGRAM_SQL),
    "owner_entry_stats": (feed.owner_entry_stats, feed.OWNER_ENTRY_STATS_SQL),
    "complete": (feed.complete_notebooks, feed.COMPLETE_NOTEBOOKS_SQL),
    "label_variants": (feed.label_variants, feed.LABEL_VARIANTS_SQL),
    "top_notes": (feed.top_notes, feed.TOP_NOTES_SQL),
    "daily": (feed.daily_entry_counts, feed.DAILY_ENTRY_COUNTS_SQL),
    "backdated": (feed.backdated_lines, feed.BACKDATED_LINES_SQL),
    "sessions": (feed.owner_writing_sessions, feed.OWNER_WRITING_SESSIONS_SQL),
    "sources": (feed.owner_source_summary, feed.OWNER_SOURCE_SUMMARY_SQL),
    "missing": (feed.missing_notebook_ordinals, feed.MISSING_ORDINALS_SQL),
    "repeated": (feed.repeated_notebook_ordinals, feed.REPEATED_ORDINALS_SQL),
    "out_of_order": (feed.out_of_order_entries, feed.OUT_OF_ORDER_ENTRIES_SQL),
    "unparsed": (feed.unparsed_lines, feed.UNPARSED_LINES_SQL),
    "first_three": (feed.first_three_times, feed.FIRST_THREE_TIMES_SQL),
    "delivery_delays": (deliveries.delivery_delays, deliveries.DELIVERY_DELAYS_SQL),
    "state_as_of": (deliveries.notebook_state_as_of, deliveries.STATE_AS_OF_SQL),
    "redelivery_requests": (deliveries.redelivery_requests, deliveries.REDELIVERY_REQUESTS_SQL),
    "entry_subtotals": (habits.entry_subtotals, habits.ENTRY_SUBTOTALS_SQL),
    "time_to_next_entry": (habits.time_to_next_entry, habits.TIME_TO_NEXT_ENTRY_SQL),
    "owner_retention": (habits.owner_retention, habits.OWNER_RETENTION_SQL),
    "writing_together": (habits.owners_writing_together, habits.OWNERS_WRITING_TOGETHER_SQL),
    "notebook_lines": (notebooks.notebook_lines, notebooks.EXPLODE_LINES_SQL),
    "document_lines": (notebooks.document_lines, notebooks.DOCUMENT_LINES_SQL),
    "notebook_entries": (notebooks.notebook_entries, notebooks.NOTEBOOK_ENTRIES_SQL),
    "notebook_audit": (notebooks.notebook_audit, notebooks.NOTEBOOK_AUDIT_SQL),
    "notebook_profile": (notebooks.notebook_text_profile, notebooks.NOTEBOOK_TEXT_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_small_tables(spark, small_dir, name):
    job, sql = JOBS[name]
    assert_same(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_tables(spark, odd_dir, name):
    job, sql = JOBS[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_line_history_whatever_the_batches(spark, small_dir, odd_dir, scratch_dir, which):
    d = small_dir if which == "small" else odd_dir
    rows = tables.read_table(spark, d, tables.LINE_DELIVERIES)
    history = deliveries.LineHistory(spark, f"{scratch_dir}/history")
    assert history.versions() is None
    part = F.pmod(F.hash("delivery_id"), F.lit(3))
    # The last batch repeats deliveries of the others.
    for batch in [rows.where(part == 2), rows.where(part == 0), rows.where(part != 0), rows.where(part == 0), rows.limit(0)]:
        history.merge(batch)
    assert_same(history.versions(), d, deliveries.LINE_HISTORY_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_vault_folder(spark, small_dir, odd_dir, scratch_dir, which):
    d = small_dir if which == "small" else odd_dir
    files = tables.note_files(spark, d)
    folder = f"{scratch_dir}/vault"
    assert export_files(files, folder) == files.count()
    assert_same(read_lines(spark, folder), d, vault_jobs.NOTE_FILE_LINES_SQL)
    assert_same(vault_jobs.load_entries(spark, folder, f"{scratch_dir}/entries"), d, vault_jobs.NOTE_FILE_ENTRIES_SQL)
    assert_same(vault_jobs.audit_folder(spark, folder), d, vault_jobs.NOTE_FILES_AUDIT_SQL)
    assert_same(vault_jobs.profile_files(files), d, vault_jobs.NOTE_FILE_PROFILE_SQL)
    assert_same(vault_jobs.normalize_files(files, f"{scratch_dir}/clean"), d, vault_jobs.NORMALIZE_NOTE_FILES_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_lenient_audit_matches_brute_force(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    decoded = F.coalesce(F.col("ordinal"), lenient_ordinal(F.col("line")))
    rows = parse_entries(tables.note_lines(spark, d)).select("book_id", "line_no", decoded.alias("n")).collect()
    by_book = {}
    for r in rows:
        by_book.setdefault(r["book_id"], []).append((r["line_no"], r["n"] if r["n"] is not None and r["n"] >= 1 else None))
    want = {k: brute_audit(v) for k, v in by_book.items()}
    got = {r["book_id"]: tuple(r[c] for c in AUDIT_COLUMNS) for r in feed.lenient_audit_sequences(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("job, wide", [(feed.owner_label_habits, "line"), (notebooks.notebook_text_profile, "text")])
def test_whole_lines_and_texts_are_not_shuffled(spark, small_dir, job, wide):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [x for x in plan.splitlines() if "Aggregate [" in x]
    assert grouped and not any(f"{wide}#" in x for x in grouped)
