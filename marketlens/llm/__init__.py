"""Preparing text corpora for language-model training.

Each module holds one operation on tables of documents or vectors; ``queries``
applies them to the tables of a folder with production parameters.
"""
