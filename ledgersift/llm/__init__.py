"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

``language``         language identification with bit-sliced Bloom filters
``licenses``         licence detection with sentence-level rules
``token_counts``     token counting with a two-tier lookup
``cross_entropy``    cross-entropy difference between two n-gram models
``packing``          best-fit packing into sequences of several lengths
``warc``             web archives; ``capture_index`` builds their sorted index
``bpe``              byte-pair encoding and decoding
``quality``          quality filtering with base rules and monotone boosted trees
``top_k``            exact inner-product search by histogram selection
``near_duplicates``  near-duplicate clustering
``jobs``             batch jobs that run each operator on a full table, called as ``job(spark, data_dir)``

Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
