"""Training-data operators for language models over a table of documents.

Each module holds one operator as plain functions from DataFrame to DataFrame:

* ``language``   language identification with string kernels
* ``lines``      removal of lines that many documents share
* ``jaccard``    near-duplicate documents by word-shingle overlap
* ``simhash``    near-duplicate documents by fingerprints compared bit by bit
* ``mixing``     mixing sources to target weights in fixed-length blocks
* ``packing``    packing tokenized documents into training sequences
* ``secrets``    credentials in texts, with a ledger of scanned contents
* ``licenses``   licence notices found by conditional compression
* ``quality``    learned decision lists over text statistics
* ``scoring``    a causal self-attention language model and its scores
* ``search``     exact top-k inner-product search over integer vectors
* ``repair``     repair of damaged conversations with the cheapest edits
* ``prefixes``   the tree of beginnings that conversations share

``words``, ``subwords``, ``digests`` and ``components`` are shared helpers; ``queries``
applies each operator to the stored tables.  Texts are processed whole, and a
null text counts as an empty one unless an operator says otherwise.
"""
