"""Text cleaning: column expressions for single columns, Arrow batches for whole tables.

Java's ``\\s`` and Spark's ``trim`` only know ASCII blanks; the ``(?U)`` flag
switches the regex engine to Unicode white space, so non-breaking and other
Unicode blanks are stripped and collapsed like ordinary ones.

Expressions are written as Spark SQL text and parsed once on the JVM: a
projection over thirty columns is then a handful of calls from Python instead
of hundreds, which keeps plan construction short.

Most text columns of a report table repeat few values.  :func:`clean_columns` therefore
cleans each distinct value of an Arrow batch once, which takes a fraction of the time that
an expression per line takes.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts that stand for a missing value, compared after trimming and upper-casing.
NULL_TOKENS: list[str] = ["NA", "(NULL)", "NULL", ""]

# Accented Latin letters and their plain counterparts, for accent-free slugs.
_ACCENTED = "ÀÁÂÃÄÅàáâãäåÇçÈÉÊËèéêëÌÍÎÏìíîïÑñÒÓÔÕÖòóôõöÙÚÛÜùúûüÝýÿ"
_PLAIN = "AAAAAAaaaaaaCcEEEEeeeeIIIIiiiiNnOOOOOoooooUUUUuuuuYyy"

# Unicode white-space characters (the White_Space property), as SQL escapes.
WHITE_SPACE_CODES: list[int] = [
    0x0009, 0x000A, 0x000B, 0x000C, 0x000D, 0x0020, 0x0085, 0x00A0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008,
    0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]
_WS_SQL = "'" + "".join(f"\\u{c:04X}" for c in WHITE_SPACE_CODES) + "'"
_SPACES_SQL = "'" + " " * len(WHITE_SPACE_CODES) + "'"
# Any character but printable ASCII and accented Latin letters; no Unicode blank but the space is among those.
_UNUSUAL = "[^ -~À-ÿ]"


def q(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def trim_unicode_sql(expr: str) -> str:
    """Unicode blanks mapped to spaces (``translate``, no regex), then edge spaces trimmed."""
    return f"trim(translate({expr}, {_WS_SQL}, {_SPACES_SQL}))"


def squeeze_sql(expr: str) -> str:
    """Strip edge blanks and collapse inner blank runs to one space.

    ``translate`` looks up every character, so only values that may need it take that way:
    those with a double space or with a character outside plain and accented Latin text.
    """
    return (
        f"CASE WHEN contains({expr}, '  ') OR {expr} RLIKE '{_UNUSUAL}' "
        f"THEN regexp_replace({trim_unicode_sql(expr)}, ' {{2,}}', ' ') ELSE trim({expr}) END"
    )


def null_tokens_sql(expr: str) -> str:
    """Null for a squeezed text that stands for a missing value."""
    tokens = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    longest = max(len(t) for t in NULL_TOKENS)
    return f"CASE WHEN octet_length({expr}) <= {longest} AND upper({expr}) IN ({tokens}) THEN CAST(NULL AS STRING) ELSE {expr} END"


def clean_text_sql(expr: str) -> str:
    return null_tokens_sql(squeeze_sql(expr))


def clean_text(name: str) -> Column:
    """Strip and collapse Unicode white space; null-like tokens become null."""
    return F.expr(clean_text_sql(q(name)))


def clean_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Clean the named text columns (see :func:`clean_text`), batch by batch; others stay as they are.

    The function that travels to the tasks holds all it needs, so they need not import this package.
    """
    blanks = "[" + "".join(chr(c) for c in WHITE_SPACE_CODES) + "]+"

    def clean_values(values: pa.Array) -> pa.Array:
        coded = pc.dictionary_encode(values)
        texts = pc.ascii_trim(pc.replace_substring_regex(coded.dictionary, blanks, " "), " ")
        missing = pc.is_in(pc.ascii_upper(texts), pa.array(NULL_TOKENS, texts.type))
        return pc.if_else(missing, pa.scalar(None, texts.type), texts).take(coded.indices)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            arrays = [clean_values(a) if name in columns else a for name, a in zip(names, batch.columns)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return df.mapInArrow(clean, df.schema)


def strip_accents_sql(expr: str) -> str:
    return f"translate({expr}, '{_ACCENTED}', '{_PLAIN}')"


def slug_sql(expr: str) -> str:
    """Column-name slug: no accents, lower case, blank runs to ``_``."""
    return f"replace(lower({strip_accents_sql(squeeze_sql(expr))}), ' ', '_')"


def strip_accents(c: Column) -> Column:
    """Replace accented Latin letters by their base letter."""
    return F.translate(c, _ACCENTED, _PLAIN)


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.trim(F.translate(c, "".join(chr(x) for x in WHITE_SPACE_CODES), " " * len(WHITE_SPACE_CODES)))


def slug(c: Column) -> Column:
    """Column-name slug of a token (Column form of :func:`slug_sql`)."""
    return F.regexp_replace(F.lower(strip_accents(trim_unicode(c))), r"(?U)\s+", "_")


def slug_text(text: str) -> str:
    """The same slug computed on a Python string (for names built on the driver)."""
    plain = "".join(ch for ch in unicodedata.normalize("NFKD", text.strip()) if not unicodedata.combining(ch))
    return re.sub(r"\s+", "_", plain.lower())
