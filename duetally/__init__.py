"""Reconcile creditors' receivables with a collection agency's ledger on Apache Spark."""

__version__ = "0.1.0"
