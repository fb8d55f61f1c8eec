"""Name normalization for matching that ignores case and surrounding whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def fold_name(name: str) -> str:
    """Trim and lowercase a Python string."""
    return name.strip(WHITE_SPACE).lower()


def fold_name_column(name: Column | str) -> Column:
    """Trim and lowercase a string column, matching `fold_name`."""
    return lower(btrim(name, lit(WHITE_SPACE)))
