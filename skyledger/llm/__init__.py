"""Text and embedding preprocessing for language model training.

Each operator has its own module and works on any DataFrame. ``queries`` applies them to the ``documents`` and
``embeddings`` tables of a data directory. Nothing else in Skyledger depends on this package.
"""
