"""Preparation of text corpora for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame; ``plans`` applies them
to a folder of tables. Documents have a ``doc_id`` and a ``text``; a null text is an empty one.
"""
