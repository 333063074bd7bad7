"""Operators for preparing text corpora and embeddings for model training.

Each module holds one operator with its own general interface and the job
that runs it over a folder of tables. Nothing else in the library imports
this subpackage.
"""
