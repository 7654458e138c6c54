"""Main-text extraction from web pages using wrapper induction.

``dom`` parses a page into a tree of block elements. ``wrapper`` aligns trees from the same host to
separate template from content. ``pages`` is the Spark job that groups pages by host for extraction.
"""
