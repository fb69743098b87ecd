"""Refresh pipeline: extract databases from downloaded archives, convert them to Parquet and export CSV reports.

A *feed* is a download site with its own yearly archives, and a *run* is one execution of the job for a feed.
Feeds and runs are DataFrame rows, so each step processes all of them in one Spark job without a driver loop.
"""
