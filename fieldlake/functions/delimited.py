"""Parse delimited text whose format varies per row, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.text import concat

# Matches one cell and its leading delimiter; %1$s is the delimiter and %2$s the quote character.
_QUOTED_CELL = r"(?s)%1$s((?:%2$s(?:[^%2$s]++|%2$s%2$s)*+%2$s?)?+(?:(?!%1$s).)*+)"


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(text, r"\r?\n")


def split_cells(line: Column, delimiter: Column, quote: Column) -> Column:
    """Split a line into cells. Quoted cells may contain delimiters and quotes escaped by doubling.

    An empty ``quote`` disables quoting.
    """
    literal_delimiter, literal_quote = (
        concat(r"\Q", text, r"\E") for text in (delimiter, quote)
    )
    pattern = F.format_string(_QUOTED_CELL, literal_delimiter, literal_quote)

    def unquote(cell: Column) -> Column:
        quote_pattern = concat(literal_quote, "(", literal_quote, "?)")
        unescaped = F.regexp_replace(F.substr(cell, F.lit(2)), quote_pattern, "$1")
        return F.when(cell.startswith(quote), unescaped).otherwise(cell)

    parsed_cells = F.transform(
        F.regexp_extract_all(F.concat(delimiter, line), pattern), unquote
    )
    has_quotes = (quote != "") & line.contains(quote)
    return F.when(has_quotes, parsed_cells).otherwise(F.split(line, literal_delimiter))
