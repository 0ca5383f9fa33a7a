"""Operations for preparing language-model training data.

Each module offers operators over DataFrames and, below them, a ``*_query``
function that applies the operator to one whole stored table:

* ``neighbours``       nearest vectors by inner product
* ``sharding``         equal shards that all carry the same mixture of sources
* ``quality``          a ledger of quality rules, policies and ablations
* ``bpe``              byte-pair encoding and decoding
* ``mixing``           document copies that meet token targets per source
* ``language``         languages of a document and their shares
* ``extraction``       main text of web pages
* ``near_duplicates``  groups of documents that share most word 5-grams
* ``secret_scan``      passwords, keys and other random strings
* ``likelihood``       pseudo-likelihood of documents under a two-sided model
* ``repeats``          long passages that occur more than once
* ``infilling``        fill-in-the-middle examples
* ``spelling``         words that are variants of more frequent ones
"""
