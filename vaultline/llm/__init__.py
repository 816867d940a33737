"""Preparation of text corpora for training language models.

One module per operator; ``jobs`` applies them to a folder of parquet tables.
"""
