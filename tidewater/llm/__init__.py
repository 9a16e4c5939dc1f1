"""Preparation of text corpora for language-model training.

Tokenising, packing, deduplication, quality rules and models, URL filtering, web
archives and nearest-neighbour search. Every operator takes and returns
DataFrames, and has a job of the form ``job(spark, data_dir)`` beside it.
"""
