"""Jobs that turn a table of documents into training data for language models.

Each module holds one operator on DataFrames and the job that applies it to a
folder of stored tables.  Documents have an integer ``doc_id`` and a ``text``;
any further columns are left alone.
"""
