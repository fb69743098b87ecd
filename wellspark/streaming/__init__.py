"""Structured Streaming jobs that incrementally update tables as files arrive.

Filings can be corrected or resubmitted years later, so the jobs use no watermarks and never drop late data.
Every job resumes from its checkpoint without losing or duplicating rows.
"""
