"""Preparing text for language-model training: counting and writing tokens, scoring, filtering, deduplicating, mixing.

Every operator takes and returns DataFrames. Documents have an integer
``doc_id`` and a ``text``; both may be NULL and both may repeat. A word is a
run of characters other than blank, tab, line feed, vertical tab, form feed
and carriage return.
"""
