"""Operators for preparing text corpora for language-model training.

Every operator takes a DataFrame of documents (an id column and a text column)
and returns a DataFrame. Python code runs inside tasks on bounded slices of
rows; grouping, joins and shuffles are Spark's.
"""
