"""String helpers for names, addresses and counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    contains,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier; safe for names containing dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def words(text: Column | str) -> Column:
    """Split text into words on any Unicode whitespace."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def name_key(name: Column | str) -> Column:
    """Normalise a name to sorted, single-spaced words so that matching ignores word order and spacing."""
    return array_join(sort_array(words(name)), " ")


def area_of(address: Column | str) -> Column:
    """Extract the province and district (the first two words) from an address; null if it has fewer words."""
    parts = words(address)
    return concat(get(parts, 0), lit(" "), get(parts, 1))


def parse_count(text: Column | str) -> Column:
    """Parse one to nine ASCII digits, optionally space-padded, as an integer; return null for anything else."""
    return regexp_extract(text, r"\A *([0-9]{1,9}) *\z", 1).try_cast("bigint")


def format_count_label(name: Column | str, count: Column | str) -> Column:
    """Format a label as ``name(count)``; null if either input is null."""
    return concat(name, lit("("), count, lit(")"))


def contains_term(text: Column | str, term: str) -> Column:
    """Return whether the text contains ``term``; null text gives false rather than null."""
    return coalesce(contains(text, lit(term)), lit(False))
