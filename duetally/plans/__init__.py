"""Batch jobs: daily runs per creditor, audits, checks and reports."""
