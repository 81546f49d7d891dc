"""Operators for preparing text corpora for model training.

Each module holds one operator that takes and returns DataFrames;
``corpus_jobs`` applies them to whole tables with production parameters.
Nothing else in the library imports this subpackage.
"""
