"""Preparing text corpora for language-model training.

Each module holds one operation over a table of documents (or vectors):
quality rules, line and document de-duplication, repeated passages, token
counts, packing, mixing, sharding, language-model scoring and neighbour search.
:mod:`hitlog.llm.queries` applies them to a folder of tables.

Operators read a document's key and text from the columns ``doc_id`` and
``text``, treat a NULL text as empty unless they say otherwise, and name their
own columns, so further columns of the input never clash with theirs.
"""
