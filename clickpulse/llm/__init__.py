"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables. Heavy work is split by Spark; Python tasks see one Arrow
batch at a time.
"""
