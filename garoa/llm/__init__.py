"""Text preprocessing for language models, from crawled pages to token ids.

Document operators read the ``doc_id`` and ``text`` columns; page operators read ``page_id``,
``url`` and ``html``. Operators that pass input columns through overwrite any with the same name as
an added column. No other part of Garoa imports this package.
"""
