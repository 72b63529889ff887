"""Preparing forum text as language-model training data.

Each module holds one operator over a documents or pages table; ``jobs``
applies them to the tables of a folder.
"""
