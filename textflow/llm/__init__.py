"""Operators that prepare text corpora for training language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function; the
ready-made queries over a folder of tables are in ``queries``. Nothing outside
this package imports it.
"""
