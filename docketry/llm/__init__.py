"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and column names and returns a DataFrame.
Tables and files that a job writes on its way go to a fresh subfolder of the
session's shared checkpoint folder.
"""
