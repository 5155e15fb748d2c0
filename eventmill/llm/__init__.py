"""Preprocessing of text corpora and their embeddings for language model training.

| Module | Purpose |
| --- | --- |
| ``quality`` | score documents with a ranking model trained on preferences |
| ``line_dedup`` | remove lines that occur in many documents |
| ``simhash`` | cluster near-duplicate documents by SimHash fingerprint |
| ``embedding_dedup`` | cluster near-duplicate vectors by cosine similarity |
| ``neighbours`` | run batch nearest-neighbour search |
| ``licenses`` | detect licence notices |
| ``token_counts``, ``byte_bpe`` | count, encode and decode tokens |
| ``mixing``, ``sharding`` | weight sources and assign documents to shards |
| ``plans`` | run each of these on a directory of tables |

All operators follow these conventions:

* Every row is a separate document or vector, even if its id is null or duplicated.
* Null text is treated as an empty string.
* Extra columns never affect a result. An operator that returns its input rows passes them
  through, except that its output columns overwrite columns of the same name.
* Intermediate results are tables under ``spark.checkpoint.dir``, so they survive executor loss.
"""
