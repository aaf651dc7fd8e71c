"""A text classifier composed of a frozen backbone and a trained head."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column

from labelmill.functions.tokens import max_content_tokens
from labelmill.models.featurizers import Featurizer
from labelmill.models.heads import Head
from labelmill.models.tokenizers import Tokenizer
from labelmill.settings import MAX_LENGTH


class TextModel(Protocol):
    """Interface for models that prediction jobs use to score text."""

    @property
    def class_names(self) -> Sequence[str]:
        """The class labels, in the same order as the logits."""

    def logits(self, text: Column) -> Column:
        """Return one logit per class for each text."""


@dataclass(frozen=True)
class Backbone:
    """The tokenizer and featurizer, which stay frozen during training."""

    tokenizer: Tokenizer
    featurizer: Featurizer
    max_length: int = MAX_LENGTH

    def __post_init__(self) -> None:
        max_content_tokens(self.max_length)

    def input_ids(self, text: Column) -> Column:
        """Tokenize each text into the featurizer's input ids."""
        return self.tokenizer.input_ids(text, self.max_length)

    def features(self, text: Column) -> Column:
        """Return the feature vector for each text."""
        return self.featurizer.features(self.input_ids(text))

    def logits(self, text: Column, heads: Sequence[Head]) -> Column:
        """Return an array of each head's logits, tokenizing the text only once."""
        return self.featurizer.logits(self.input_ids(text), heads)


@dataclass(frozen=True)
class Classifier:
    """A ``TextModel`` that can be trained with this package and saved to a directory."""

    backbone: Backbone
    head: Head

    def __post_init__(self) -> None:
        actual_dim = self.backbone.featurizer.dimension
        expected_dim = self.head.dimension
        if actual_dim != expected_dim:
            raise ValueError(
                f"The head takes {expected_dim} features, but the featurizer has {actual_dim}"
            )

    @property
    def class_names(self) -> Sequence[str]:
        return self.head.class_names

    def logits(self, text: Column) -> Column:
        return self.backbone.logits(text, [self.head])[0]
