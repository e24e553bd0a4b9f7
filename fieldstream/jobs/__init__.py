"""Batch jobs that modify a warehouse or write an export.

Each job modifies its tables in a single transaction, so it is safe to retry after a failure, and returns a DataFrame
summarising what it did.
"""
