"""Cleaning, mixing and packing a corpus for language-model training.

Conventions shared by all operators:

- A corpus has the columns ``doc_id`` (an integer) and ``text``. Null text is treated as empty.
- An operator that adds columns overwrites input columns of the same name and keeps all others.
- Reused intermediate results are materialized under ``spark.checkpoint.dir``, so losing an
  executor reruns only its own tasks. Randomness is independent of partitioning and retries.
"""
