"""Text corpus preprocessing for language model training.

The operators take DataFrames with ``doc_id`` (an integer) and ``text``, or ``vec_id`` and
``embedding``. They read only their documented columns, so other columns can have any name.
:mod:`tierwise.llm.queries` applies each operator to the tables in a data directory.
"""
