"""Text normalisation expressions over column names, each one Spark SQL expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return f"`{name}`"


def trim_spaces(c: str) -> Column:
    """Remove leading and trailing space characters only; tabs and other white space stay."""
    return F.expr(f"trim({_q(c)})")


def initcap_words(c: str) -> Column:
    """Upper-case the first letter of every word and lower-case the rest.

    A word starts at the beginning of the text or after any character that is not a letter
    or digit, so 'non-binary' becomes 'Non-Binary' and ' fEMALE ' becomes ' Female '. No
    trimming is done. The text is split after each separator (keeping it), each piece is
    capitalised and the pieces are joined again, all inside the JVM.
    """
    return F.expr(f"array_join(transform(split(lower({_q(c)}), '(?<=[^\\\\p{{L}}\\\\p{{N}}])'), "
                  f"p -> concat(upper(substring(p, 1, 1)), substring(p, 2))), '')")


def capitalize_first(c: str) -> Column:
    """Strip edge white space, upper-case the first character and lower-case the rest."""
    stripped = f"regexp_replace({_q(c)}, '(?U)^[\\\\s\\\\x1c-\\\\x1f]+|[\\\\s\\\\x1c-\\\\x1f]+$', '')"
    return F.expr(f"concat(upper(substring({stripped}, 1, 1)), lower(substring({stripped}, 2)))")
