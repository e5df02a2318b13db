"""Preparation of language-model training data on Spark.

Text extraction from web pages, crawl records, quality, language and licence
checks, near-duplicates, benchmark decontamination, chat formatting, token
files and packing. Every operator takes DataFrames and returns a DataFrame;
``mailpulse.llm.queries`` applies them to the tables of a data folder.
"""
