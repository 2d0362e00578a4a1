"""Text corpus preprocessing for language model training.

Operators, each a DataFrame transformation:

- ``language``: document-level and span-level language identification
- ``quality``, ``toxicity``: classifiers trained on document labels
- ``jaccard``: near-duplicate document grouping
- ``substrings``: substring deduplication, which removes passages that occur earlier in the corpus
- ``decontamination``: removal of benchmark passages
- ``secrets``: detection of keys, tokens and passwords
- ``quotes``: reconstruction of reply-ordered conversations from messages that quote each other
- ``token_ids``, ``packing``: tokenization and packing of documents into training sequences
- ``inner_products``: exact top-k vector search

``jobs`` applies each operator to the tables in a project folder. The rest of ``limnery`` does not import this package.
"""
