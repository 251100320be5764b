"""Incremental versions of the ledger, activity, prediction and tracking jobs."""
