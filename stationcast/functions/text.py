"""Strict parsing of dates, numbers and names. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept padding, partial dates and suffixes, so validate the format before casting.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERNS = {
    "date": rf"\A{_DATE_PATTERN}\z",
    "timestamp_ntz": rf"\A{_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}\z",
}
_UNPADDED_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_NUMBER_PATTERN = (
    r"(?i)\A\s*[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)(e[+-]?[0-9]++)?|inf|infinity)\s*\z"
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def parse_time(text: Column, time_type: str) -> Column:
    """Parse ``YYYY-MM-DD`` as a date, or ``YYYY-MM-DDTHH:MM`` as a timestamp_ntz."""
    return F.when(text.rlike(TIME_PATTERNS[time_type]), text.try_cast(time_type))


def parse_unpadded_date(text: Column) -> Column:
    """Parse a user-entered date whose month and day may not be zero-padded."""
    return F.when(text.rlike(_UNPADDED_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number or infinity as a double. 'NaN' returns null."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def as_code(number: Column) -> Column:
    """Cast a whole number such as 3.0 to an int. Fractional values return null."""
    code = number.try_cast("int")
    return F.when(code == number, code)


def normalize_search_text(search_text: Column) -> Column:
    """Trim whitespace from a user-entered name and lowercase it."""
    return F.lower(F.btrim(search_text, F.lit(WHITE_SPACE)))


def csv_fields(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted values."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f'("{_QUOTED_TEXT_PATTERN}"|[^,]*+),')
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            field.rlike(rf'\A"{_QUOTED_TEXT_PATTERN}"\z'), unescaped
        ).otherwise(field)

    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def folder_name(name: Column) -> Column:
    """Build a short, filesystem-safe ASCII directory name, with a hash suffix to keep it unique per ``name``."""
    slug = F.left(F.regexp_replace(name, "[^A-Za-z0-9]+", "_"), F.lit(40))
    return F.concat(slug, F.lit("-"), F.md5(name))
