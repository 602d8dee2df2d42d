"""Preparing text corpora for language-model training.

Each module holds one operator with its own interface, and the job that
applies it to a whole table with production settings.
"""
