"""Preparing text for training language models: tokens, packing, filters, near-duplicates, search.

``eventyard.llm.jobs`` holds ready-to-run jobs over a folder of exported tables; the other modules
hold one operator each and take DataFrames and columns of any name.
"""
