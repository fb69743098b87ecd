"""Batch jobs on the production and completions tables: the annual report and related analyses."""
