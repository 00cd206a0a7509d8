"""Operators that prepare a text corpus for training language models.

``toxicity``        toxicity scoring by compression with toxic and non-toxic dictionaries
``quality``         quality scoring by kernel ridge regression on text statistics
``language``        hierarchical language identification: family first, then language
``simhash``         near-duplicate clustering by SimHash fingerprint
``spelling``        grouping of rare spellings under a common word at edit distance 1
``mixing``          upsampling and downsampling of sources to target sizes
``bpe``             byte-level BPE encoding and decoding
``word_bpe``        lowercasing BPE encoding and decoding with end-of-word markers
``main_text``       main content extraction from web pages
``url_filter``      URL filtering by rules and the host link graph
``lexical_search``  ranked keyword search over a length-stratified index
``pivot_search``    exact maximum inner product search
``graph_search``    approximate nearest neighbour search over a graph index
``jobs``            jobs that apply these operators to the tables in a data directory

This package builds on the general helpers of ``reviewtone``; nothing there depends on it.
"""
