"""Job settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_CHANNEL = "Brands"
DEFAULT_LANGUAGE = "en"


@dataclass(frozen=True)
class TopicSettings:
    """Training settings for the topic model of each (brand, sentiment) group.

    Attributes:
        num_topics: topics per group.
        words_per_topic: number of top-weighted words used to describe a topic.
        iterations: training passes over the documents.
        stop_word_limit: maximum number of a group's most frequent words (plus ties) to drop as stop words.
        min_brand_posts: brands with fewer posts are excluded from training.
        block_tokens: maximum tokens per block, including stop words, when a group is split into blocks.
    """

    num_topics: int = 3
    words_per_topic: int = 10
    iterations: int = 35
    stop_word_limit: int = 50
    min_brand_posts: int = 62
    block_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        for name in ("num_topics", "words_per_topic", "iterations", "block_tokens"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("stop_word_limit", "min_brand_posts"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")


@dataclass(frozen=True)
class TriggerSettings:
    """Micro-batch trigger settings for a streaming job.

    Attributes:
        interval: processing-time trigger interval for a long-running job.
        drain: process all available data, then stop.
    """

    interval: str = "1 second"
    drain: bool = False

    @property
    def trigger(self) -> dict[str, object]:
        """Keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )


DRAIN_TRIGGER = TriggerSettings(drain=True)
