"""Column expressions for word tokenization and slugs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a word in lowercased text. Accented and non-Latin letters act as separators.
WORD_PATTERN = "[a-z0-9]+"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def slug(text: Column | str) -> Column:
    """Build a file name slug by joining the words with underscores. The result may be empty or non-unique."""
    return F.array_join(words(text), "_")
