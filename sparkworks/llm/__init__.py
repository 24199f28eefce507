"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
binds them to the tables of a data folder.  Text columns are scanned in Arrow
batches with numpy (``textscan``); Spark partitions and shuffles the work.
"""
