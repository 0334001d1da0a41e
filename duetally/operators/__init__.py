"""Creditor-agnostic DataFrame operators."""
