"""Preparing text corpora for language-model training.

Filters, scorers, deduplicators and a sequence packer over tables of documents,
pages and embeddings.  Each module holds one operator with its own interface;
``queries`` applies each of them to a whole folder of tables.
"""
