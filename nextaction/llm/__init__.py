"""Preparing text corpora for training language models: one module per operation.

Every operation takes and returns DataFrames.  ``jobs`` holds one named job per
operation over a folder of tables; ``corpus_pipeline.py`` at the top of the
repository chains five of them.  Nothing else in the library imports this package.
"""
