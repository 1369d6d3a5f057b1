"""DuckDB expression text for the reference SQL that tests compare the reports with.

The reference SQL states each report declaratively over the raw tables,
registered as views under their own names. These helpers write the shared
pieces once: exact half-away-from-zero ratios on integers, the date and time
text rules, and label normalisation.
"""

from __future__ import annotations

DATE_PATTERN = r"\d{4}-\d{1,2}-\d{1,2}"
TIMESTAMP_PATTERN = r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}:\d{2}"

# Full-width ASCII forms (U+FF01 to U+FF5E) and the ideographic space, with their
# compatibility equivalents: the part of NFKC the feeds' reasons need, by rule.
_FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + chr(0x3000) + chr(0xA0)
_ASCII = "".join(chr(c) for c in range(0x21, 0x7F)) + "  "


def ratio(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0) -> str:
    """``num / den`` rounded half away from zero to ``places``, as DOUBLE; NULL on a zero divisor."""
    a = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)" if num_scale else f"CAST({num} AS HUGEINT)"
    b = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)" if den_scale else f"CAST({den} AS HUGEINT)"
    if den_scale:
        a = f"({a} * {10 ** den_scale})"
    if num_scale:
        b = f"({b} * {10 ** num_scale})"
    p = 10**places
    return (
        f"(CASE WHEN {b} <> 0 THEN CAST(sign({a}) * sign({b}) * "
        f"((2 * {p} * abs({a}) + abs({b})) // (2 * abs({b}))) AS DOUBLE) / {p} END)"
    )


def mean(col: str, places: int, scale: int = 0) -> str:
    return ratio(f"sum({col})", f"count({col})", places, num_scale=scale)


def pct(part: str, whole: str, places: int = 2) -> str:
    return ratio(f"100 * ({part})", whole, places)


def parse_date(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{DATE_PATTERN}') THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)"


def parse_timestamp(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '{TIMESTAMP_PATTERN}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )


def normalize_label(col: str) -> str:
    src, dst = _FULL_WIDTH, _ASCII.replace("'", "''")
    return f"lower(trim(translate({col}, '{src}', '{dst}')))"


def reason(col: str) -> str:
    """Normalised reason, NULL when there is none."""
    return f"nullif({normalize_label(col)}, 'none')"


def late(delay: str = "delay_days") -> str:
    return f"count_if(coalesce({delay} > 0, false))"


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body
