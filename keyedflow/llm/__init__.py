"""Operators that prepare text collections for language-model training.

Each module holds one operator over DataFrames and the job that applies it to the
``documents``, ``pages`` or ``conversations`` table of a data folder:

``fingerprints``   SimHash fingerprints and search within a Hamming radius
``byte_bpe``       byte-level BPE encoding and decoding of whole texts
``passages``       removal of passages that occur more than once
``secret_scan``    credentials in text, by patterns and character models
``packing``        packing documents into fixed-length training sequences
``token_files``    compact binary files of token ids
``near_copies``    groups of near-identical documents
``quality``        quality rules with thresholds that follow the data
``url_rules``      allow/block verdicts for page addresses
``resampling``     drawing documents that resemble a target collection
``prefix_trie``    a trie of conversations with shared beginnings
``toxicity``       a toxicity score learned from labelled documents
``pseudonyms``     format-preserving pseudonyms for personal data

Texts are taken whole. A null text counts as an empty one.
"""
