"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``queries`` applies them to whole tables.
Documents are identified by ``doc_id`` together with a hash of their text, so
NULL and repeated ids never mix up rows.
"""
