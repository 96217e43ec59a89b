"""Preparing text corpora for language-model training, as Spark jobs.

- ``quality``: importance resampling towards labelled good text.
- ``lines``: fuzzy line dedup.
- ``simhash``: near-duplicate documents by 64-bit fingerprints.
- ``decontaminate``: benchmark passages inside training documents.
- ``packing``: token sequences that never cross documents.
- ``vectors``: near-duplicate embeddings.
- ``licenses``: licence notices and texts.
- ``rendering``: visible text of web pages.
- ``secrets``: credentials left in text.
- ``language``: languages of documents and of spans inside them.
- ``queries``: each of them over a folder of tables.

Inputs may hold nulls, repeated rows, repeated ids and further columns of
any name; each module says what it returns for those.
"""
