"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own general interface; ``tasks`` holds
ready-to-run jobs over a folder of tables (``documents``, ``pages``,
``benchmark``, ``labels``).
"""
