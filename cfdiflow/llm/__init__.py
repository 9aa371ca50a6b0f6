"""Preparation of text corpora for training language models.

Each module holds one operation on a DataFrame of documents or web pages;
:mod:`cfdiflow.llm.jobs` applies them to a folder of Parquet tables.
"""
