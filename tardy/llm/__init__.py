"""Operators for preparing text corpora at scale.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and one query that applies it to a folder of tables:

    page_text          main text of web pages by composite text density
    byte_repeats       removal of repeated byte strings, suffix-array style
    quality            co-trained quality classifier
    passage_repeats    removal of repeated word windows by super-k-mers
    licenses           license notices by an exact set-similarity join
    simhash            near duplicates by SimHash and vantage-point trees
    line_rules         line-first cleaning rules
    contamination      benchmark passages by a generalised suffix automaton
    secrets            credentials by rules and a character network
    mixing             source mixing by weighted fair queueing
    spelling           spelling variants by an FM-index of the vocabulary
    language           language of documents by a convolutional network over bytes
    token_alignment    how the tokens of two tokenizers line up

``arrays`` and ``repeats`` are shared helpers.
"""
