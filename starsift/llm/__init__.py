"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

* ``toxicity``, ``language_id`` and ``licenses`` label documents.
* ``line_dedup``, ``substring_dedup`` and ``simhash`` deduplicate lines, passages and documents.
* ``decontamination`` finds benchmark items that have leaked into documents.
* ``resampling`` samples documents that resemble a target, and ``fingerprints`` measures the overlap between two texts.
* ``conversations`` repairs chat transcripts.
* ``bpe`` encodes text to token ids and decodes it, and ``sharding`` splits a table into shard files.
* ``top_k_search`` finds the exact nearest neighbors of embeddings.
* ``jobs`` provides path-based entry points for each, and ``queries`` applies each to a folder of the standard tables.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Rows with the same ``doc_id`` are one document. A row with a null ``doc_id`` is never compared with others.
* Other columns pass through regardless of name, except that an output column replaces an input column of the same name.
* Empty input produces an empty result with the usual schema.
"""
