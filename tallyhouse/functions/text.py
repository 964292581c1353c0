"""String normalization for codes. Only spaces are trimmed, so tests can still detect tabs and non-breaking spaces."""


def trim(text: str) -> str:
    return f"trim({text})"


def lower_trim(text: str) -> str:
    return _convert_case("lower", trim(text))


def upper_trim(text: str) -> str:
    return _convert_case("upper", trim(text))


def _convert_case(function: str, text: str) -> str:
    """Convert case with an explicit collation. Spark otherwise uses the JVM locale, and Turkish maps `I` to a dotless i."""
    return f"cast({function}({text} collate UNICODE) as string)"


def composite_key(*parts: str) -> str:
    """Build a readable key for a multi-column grain, such as `2025-03-01-web`."""
    return " || '-' || ".join(f"string({part})" for part in parts)


def is_in(value: str, codes: tuple[str | int, ...]) -> str:
    """Build a SQL IN predicate over `codes`. It evaluates to null if `value` is null."""
    return f"{value} in ({', '.join(map(literal, codes))})"


def literal(code: str | int) -> str:
    if isinstance(code, int):
        return str(code)
    escaped = code.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
