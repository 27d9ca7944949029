"""ASCII transliteration of post text for the store."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    when,
    zip_with,
)

from brandmood.scaling.lookup import LookupDictionary

TEXT_SEGMENT_PATTERN = r"\p{ASCII}+|\P{ASCII}"


class AsciiMap:
    """A lookup table (``glyph``, ``replacement``) that maps code points above 127 to ASCII."""

    def __init__(self, ascii_map: DataFrame):
        glyphs = ascii_map.filter(~_starts_with_ascii(col("glyph")))
        self._dictionary = LookupDictionary(
            glyphs.select("glyph", "replacement").toDF("key", "value")
        )

    def transliterate(self, posts: DataFrame) -> DataFrame:
        """Add ``ascii_text`` and the counts of ``replaced`` and ``dropped`` (unmapped) code points."""
        with_replacements = self._dictionary.look_up(
            posts.withColumn("_pieces", _split_text_segments()),
            col("_pieces"),
            "_found",
        )
        return with_replacements.withColumns(_transliteration_columns()).drop(
            "_pieces", "_found"
        )


@cache
def _split_text_segments() -> Column:
    """Split text into ASCII runs and single non-ASCII code points. All-ASCII text, the common case, is skipped."""
    segments = regexp_extract_all("text", lit(TEXT_SEGMENT_PATTERN), 0)
    return when(octet_length("text") > length("text"), segments).otherwise(array())


@cache
def _transliteration_columns() -> dict[str, Column]:
    ascii_segments = zip_with(
        "_pieces",
        "_found",
        lambda old, new: when(_starts_with_ascii(old), old).otherwise(new),
    )
    replaced_count = size(array_compact("_found"))
    return {
        "ascii_text": when(
            size("_pieces") > 0, array_join(ascii_segments, "")
        ).otherwise(col("text")),
        "replaced": replaced_count,
        "dropped": size(
            F.filter("_pieces", lambda segment: ~_starts_with_ascii(segment))
        )
        - replaced_count,
    }


def _starts_with_ascii(segment: Column) -> Column:
    return F.ascii(segment) < 128
