"""Preparation of text corpora for training language models.

Each module holds one operator on documents (or vectors): quality scores,
surrogates for personal data, near-duplicate search, byte-level encoding, line
de-duplication, packing, fingerprints, sharding and token counts. ``queries``
applies each of them to the tables of one folder. ``corpus_pipeline.py`` at the
top of the repository chains five of them.

Nothing outside this package imports it.
"""
