"""Operators of a training-data pipeline: filtering, de-duplication, scoring and tokenizing of text corpora.

Each module holds one operator with its own general interface, and a job of
``(spark, root)`` that applies it to a stored table.  Nothing else in the
package depends on this one.
"""
