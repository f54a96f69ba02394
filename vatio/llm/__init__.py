"""Preparation of large text corpora for training language models.

Every module holds one operator on a table of documents, pages or labels and
the job ``(spark, tables_dir) -> DataFrame`` that runs it over whole tables.
"""
