"""Training-data operators: cleaning, filtering, formatting and mixing text corpora.

Each module holds one operator on DataFrames and the job that applies it to the
tables of a corpus folder.  Nothing outside this package imports it.
"""
