"""Run settings: the two model presets and the default keywords."""

from __future__ import annotations

from dataclasses import dataclass

# Keywords the keyword variant matches and removes, positive first.
POSITIVE_KEYWORD = "happy"
NEGATIVE_KEYWORD = "sad"


@dataclass(frozen=True)
class Preset:
    """Settings of one training run of the boosted trees."""

    num_features: int
    iterations: int
    max_depth: int
    train_pct: int = 70
    learning_rate: float = 0.1
    seed: int = 42

    def with_(self, **changes) -> "Preset":
        """A copy with some settings changed."""
        values = {**self.__dict__, **changes}
        return Preset(**values)


# Keyword variant: 3000 hash buckets, 30 boosting iterations, depth 10.
KEYWORD_PRESET = Preset(num_features=3000, iterations=30, max_depth=10)
# NLP variant: 2000 hash buckets, 25 boosting iterations, depth 7.
NLP_PRESET = Preset(num_features=2000, iterations=25, max_depth=7)

# Seeds of the repeatable hash draws; each purpose has its own salt so that the
# rows kept by balancing are not all sent to the same side of the split.
SPLIT_SALT = "split"
BALANCE_SALT = "balance"
SAMPLE_SALT = "sample"
