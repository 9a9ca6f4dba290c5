"""Preparing text corpora for training language models.

Every operator takes DataFrames and column names and returns a DataFrame;
``concord.llm.jobs`` applies them to a folder of corpus tables.  Operators
that need Python run it in Arrow batches inside Spark tasks.
"""
