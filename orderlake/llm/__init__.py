"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents with an id and a text column and
works on all rows and whole texts.  A NULL text counts as empty.
"""
