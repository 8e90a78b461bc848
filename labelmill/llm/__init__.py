"""Prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators take a DataFrame with an integer
``doc_id`` and a ``text`` column. They read no other columns, so column names can't collide.

======================  ==========================================================================
``exact_dedup``         Drop exact duplicates using a perfect-hash index of previously seen texts
``near_dedup``          Cluster near-duplicates by BagMinHash and exact multiset overlap
``line_dedup``          Remove line sequences that occurred earlier in the corpus
``decontamination``     Detect benchmark items in documents using SimHash
``toxicity``            Detect and score toxic passages
``importance``          Resample a raw corpus to match a target corpus
``mixing``              Mix overlapping sources to target weights by min-cost flow
``token_counts``        Count tokens and update the counts incrementally after edits
``token_shards``        Store token ids as searchable wavelet matrices
``warc``                Read and write web archives
``queries``             Apply these operators to the tables in a data directory
======================  ==========================================================================
"""
