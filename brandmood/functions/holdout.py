"""Train/test split for stored posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a post is in the test set. Splitting on ``post_id`` keeps duplicates in the same split."""
    return col("post_id") % HOLDOUT_MODULUS == 0
