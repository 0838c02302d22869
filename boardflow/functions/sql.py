"""DuckDB equivalents of the column expressions, used by the reference queries in each package's `sql` module.

The jobs never run this SQL. It is a simple reference implementation that the tests compare job output against.
"""

from __future__ import annotations

from boardflow.schemas import CapturedTable

_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"
CSV_FIELD = r'(?:"(?:[^"]|"")*"|[^,"\r\n]*)'


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def parse_amount(text: str) -> str:
    return rf"if(regexp_full_match({text}, '\d{{1,12}}(\.\d{{1,4}})?'), try_cast({text} AS decimal(16,4)), NULL)"


def parse_float(text: str) -> str:
    number_pattern = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?"
    pattern = rf"^[\x00-\x20]*(?:({number_pattern})[fd]?|(nan|[+-]?inf(?:inity)?))[\x00-\x20]*$"
    numeric_text = f"(regexp_extract(lower({text}), '{pattern}', 1) || regexp_extract(lower({text}), '{pattern}', 2))"
    return f"coalesce(try_cast({numeric_text} AS float), sign(try_cast({numeric_text} AS double)) * 'inf'::float)"


def epoch_ms(text: str) -> str:
    return (
        rf"if(regexp_full_match({text}, '\d{{13}}'), try_cast({text} AS bigint), NULL)"
    )


def split_csv_fields(text: str) -> str:
    unquoted = """if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)"""
    fields = f"list_transform(regexp_extract_all(',' || {text}, ',({CSV_FIELD})', 1), lambda f: {unquoted})"
    return (
        f"if(regexp_full_match({text}, '{CSV_FIELD}(?:,{CSV_FIELD})*'), {fields}, NULL)"
    )


def sink_projection(table: CapturedTable, source_template: str = "{}") -> str:
    """Build the sink's SELECT list. `source_template` maps a column name to the expression for its raw string."""
    return ", ".join(
        f"{parse_float(source_template.format(name)) if name in table.float_columns else source_template.format(name)} AS {name}"
        for name in table.sink_columns
    )


def sink_columns(table: CapturedTable) -> str:
    return ", ".join(table.sink_columns)


def fits(table: CapturedTable) -> str:
    return (
        "("
        + " AND ".join(
            f"coalesce(length({name}), 0) <= {limit}"
            for name, limit in table.sink_limits.items()
        )
        + ")"
    )


DERIVED_EVENT_COLUMNS = f"""
    {epoch_ms("ts")} AS ms,
    custom_track IS NOT DISTINCT FROM 'click' AS is_click,
    custom_track IS NOT DISTINCT FROM 'conversion' AS is_conversion,
    coalesce(if(custom_track = 'click', {parse_amount("bid")}, NULL), 0) AS charge"""

# CTEs for all tracking events with their derived time, type and charge, and for the subset with a valid timestamp.
TIMED_EVENTS = f"""
page_events AS (SELECT *, {DERIVED_EVENT_COLUMNS} FROM tracking_events),
timed AS (SELECT * FROM page_events WHERE ms IS NOT NULL)"""

BUDGETS = f"budgets AS (SELECT campaign_id, max({parse_amount('campaign_budget')}) AS budget FROM search_by_jobid GROUP BY 1)"
