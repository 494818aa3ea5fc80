"""DuckDB spellings of the cleaning rules, used to state reference SQL for the tables.

Each helper returns SQL text for the same rule the matching Column function
implements, so a table's reference query reads like its definition.
"""

from __future__ import annotations


def strip(x: str) -> str:
    from retailstar.functions.text import WHITESPACE_CLASS as W
    return f"regexp_replace({x}, '^{W}+|{W}+$', '', 'g')"


def blank_or_nan(x: str) -> str:
    return f"({x} IS NULL OR {strip(x)} = '' OR lower({strip(x)}) = 'nan')"


def num(x: str) -> str:
    return f"TRY_CAST({strip(x)} AS DECIMAL(38,10))"


def money(x: str) -> str:
    return num(f"translate({x}, '$,₱', '')")


def to_money(x: str) -> str:
    return f"TRY_CAST(round({x}, 2) AS DECIMAL(10,2))"


def trunc_int(x: str) -> str:
    return f"TRY_CAST(trunc({num(x)}) AS INTEGER)"


def title(x: str) -> str:
    runs = f"regexp_extract_all({strip(x)}, '(\\p{{L}}+|\\P{{L}}+)')"
    cased = (f"array_to_string(list_transform({runs}, lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') "
             f"THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')")
    return f"(CASE WHEN {x} IS NOT NULL AND {cased} <> 'Nan' THEN {cased} END)"


def ts(x: str) -> str:
    s = strip(x)
    iso = (f"CASE WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?)?$') "
           f"THEN TRY_CAST({s} AS TIMESTAMP) END")
    mdy = (f"CASE WHEN regexp_matches({s}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN try_strptime({s}, '%m/%d/%Y') "
           f"WHEN regexp_matches({s}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}[ T]\\d{{1,2}}:\\d{{2}}:\\d{{2}}$') "
           f"THEN try_strptime(replace({s}, 'T', ' '), '%m/%d/%Y %H:%M:%S') "
           f"WHEN regexp_matches({s}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}[ T]\\d{{1,2}}:\\d{{2}}$') "
           f"THEN try_strptime(replace({s}, 'T', ' '), '%m/%d/%Y %H:%M') END")
    mon = (f"CASE WHEN regexp_matches({s}, '^[A-Za-z]{{3}}[A-Za-z]*\\.? +\\d{{1,2}}, *\\d{{4}}$') THEN "
           f"make_timestamp(CAST(regexp_extract({s}, '(\\d{{4}})$', 1) AS BIGINT), "
           f"list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], "
           f"lower(substr({s}, 1, 3))), CAST(regexp_extract({s}, ' +(\\d{{1,2}}),', 1) AS BIGINT), 0, 0, 0) END")
    return f"CAST(coalesce({iso}, {mdy}, {mon}) AS TIMESTAMP)"


def iso_prefix(x: str) -> str:
    return (f"(CASE WHEN regexp_matches(substr({x}, 1, 10), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
            f"THEN TRY_CAST(substr({x}, 1, 10) AS DATE) END)")


def eta_chunked(eta: str, order_ts: str) -> str:
    s = strip(eta)
    iso = (f"CASE WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?)?$') "
           f"THEN TRY_CAST({s} AS TIMESTAMP) END")
    mdy = (f"CASE WHEN regexp_matches({s}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') AND "
           f"TRY_CAST(regexp_extract({s}, '^\\d{{1,2}}/\\d{{1,2}}/(\\d{{4}})', 1) AS INTEGER) BETWEEN 2000 AND 2030 "
           f"THEN {ts(eta)} END")
    rel = (f"CASE WHEN regexp_matches({s}, '^(\\d+) ?[dD][aA][yY][sS]?$') THEN {order_ts} + "
           f"to_days(CAST(regexp_extract({s}, '^(\\d+)', 1) AS INTEGER)) END")
    return f"(CASE WHEN {eta} IS NOT NULL AND {order_ts} IS NOT NULL THEN CAST(coalesce({iso}, {mdy}, {rel}) AS TIMESTAMP) END)"


def date_key(x: str, lo: str = "2019-01-01", hi: str = "2035-12-31") -> str:
    return (f"(CASE WHEN CAST({x} AS DATE) BETWEEN DATE '{lo}' AND DATE '{hi}' THEN "
            f"CAST(year({x}) * 10000 + month({x}) * 100 + day({x}) AS INTEGER) END)")


def null_if_any_case(x: str, tokens: list[str]) -> str:
    lst = ", ".join(f"'{t}'" for t in tokens)
    return f"(CASE WHEN lower({x}) IN ({lst}) THEN NULL ELSE {x} END)"


def null_if(x: str, tokens: list[str]) -> str:
    lst = ", ".join(f"'{t}'" for t in tokens)
    return f"(CASE WHEN {x} IN ({lst}) THEN NULL ELSE {x} END)"
