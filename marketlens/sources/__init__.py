"""Readers and writers: Parquet tables, catalog CSV, saved search responses, campaign workbooks, reports."""
