"""Preparing text corpora for language-model training: scoring, deduplication, decontamination, mixing and output.

Every operator takes DataFrames and returns DataFrames; ``jobs`` holds the ready-made queries over
a folder of tables.
"""
