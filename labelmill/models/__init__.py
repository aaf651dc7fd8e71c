"""Classifier components: a tokenizer, a frozen featurizer and a trained head.

Each component is a column-to-column transformation whose state size is fixed by the model. Spark
runs chained components in a single Python worker, so token ids and vectors are not serialized
between steps.
"""
