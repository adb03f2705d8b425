"""String column expressions. A string is *blank* if it is null or contains only characters up to U+0020."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract, regexp_extract_all, when

_NON_BLANK_CHAR_PATTERN = r"[^\x00-\x20]"
_NON_BLANK_ENTRY_PATTERN = r"(?<![^,])[\x00-\x20]*+[^,]+"


def is_present(text: Column) -> Column:
    """Return whether the string is non-blank. The result is never null."""
    # The comparison short-circuits the regex for strings that start with a visible character.
    return text.isNotNull() & ((text >= "!") | text.rlike(_NON_BLANK_CHAR_PATTERN))


def blank_to_null(text: Column) -> Column:
    return when(is_present(text), text)


def split_ids(id_list: Column) -> Column:
    """Split a comma-separated list into its non-blank entries, untrimmed and in order. Blank input returns null."""
    return when(
        is_present(id_list),
        regexp_extract_all(id_list, lit(_NON_BLANK_ENTRY_PATTERN), 0),
    )


def is_malformed_id_list(id_list: Column) -> Column:
    """Return true unless the list is blank or consists of ASCII digit sequences separated by single commas."""
    return is_present(id_list) & id_list.rlike(r"[^0-9,]|\A,|,,|,\z")


def search_term(keyword: Column) -> Column:
    """Normalize a search keyword by trimming blank characters and lowercasing it."""
    return lower(
        regexp_extract(
            keyword, f"(?s){_NON_BLANK_CHAR_PATTERN}(?:.*{_NON_BLANK_CHAR_PATTERN})?", 0
        )
    )
