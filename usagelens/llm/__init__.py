"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions, and a job of
``(spark, data_dir)`` that applies it to the corpus tables of a data folder.
"""
