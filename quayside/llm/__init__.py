"""Preparation of training text for language models.

Quality rules, deduplication, decontamination, language identification, chat
formatting, tokenisation and packing over tables of documents.  Each module
holds one operator; ``reports`` applies them to the tables of a data folder.
"""
