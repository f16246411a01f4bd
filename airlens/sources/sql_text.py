"""Quoting helpers for SQL statements that cannot be parameterized, such as view and table DDL."""


def quote_identifier(name: str) -> str:
    """Quote each part of a qualified identifier such as ``air_quality.locations``."""
    return ".".join(_quote_part(part) for part in name.split("."))


def literal(text: str | None) -> str:
    """Return ``text`` as an escaped SQL string literal, or a typed NULL for None."""
    if text is None:
        return "CAST(NULL AS string)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parquet_relation(path: str) -> str:
    """Return a SQL relation over a Parquet path. Its files are listed again on every query."""
    return f"parquet.{_quote_part(path)}"


def _quote_part(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"
