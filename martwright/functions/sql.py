"""DuckDB equivalents of the strict parsers, used in the reference SQL for tests."""

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FRACTION_PATTERN = r"(\.[0-9]+)?"


def _strict_cast_sql(expr: str, pattern: str, sql_type: str) -> str:
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN try_cast({expr} AS {sql_type}) END"


def date_sql(expr: str) -> str:
    return _strict_cast_sql(expr, _DATE_PATTERN, "DATE")


def time_sql(expr: str, fraction: bool = False) -> str:
    return _strict_cast_sql(
        expr,
        _DATE_PATTERN + _TIME_PATTERN + (_FRACTION_PATTERN if fraction else ""),
        "TIMESTAMP",
    )


def is_decimal_sql(expr: str) -> str:
    return f"regexp_full_match({expr}, '-?[0-9]+{_FRACTION_PATTERN}')"


def money_sql(expr: str, is_number: str = "false") -> str:
    """Build SQL that parses a money amount, rounding ties to the nearest even cent (half-even)."""
    unrounded = f"try_cast({expr} AS DECIMAL(36, 18))"
    rounded = f"if(abs({unrounded} % 0.02) = 0.005, {unrounded} - {unrounded} % 0.02, round({unrounded}, 2))"
    is_valid = f"{is_number} OR {is_decimal_sql(expr)}"
    return f"CASE WHEN {is_valid} THEN try_cast({rounded} AS DECIMAL(18, 2)) END"


def split_fields_sql(line: str) -> str:
    quoted_pattern = '"(?:[^"]|"")*"'
    return f"""[
        if(regexp_full_match(field, '{quoted_pattern}'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all({line} || ';', '({quoted_pattern}|[^;]*);', 1)
    ]"""
