"""SQL for the jobs, in DuckDB's dialect, stating what each one returns.

Each constant states in plain SQL what one job returns, over views named
after the tables (``loan_ledger``, ``loan_statements``, ``feed_pages``). The
tests run the SQL in DuckDB and compare its rows with the Spark job's. Jobs
whose answer is approximate, or whose text output DuckDB spells differently
(JSON numbers), have no entry here and are tested by other means.
"""

from __future__ import annotations

from ledgerline.schema import MISSING_TOKENS, STATEMENT_FIELDS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

# Python's whitespace, as one RE2 character class.
_WS = r"[\x09-\x0D\x1C-\x20\x85\p{Z}]+"


def _clean(c: str) -> str:
    steps = f"regexp_replace(translate({c}, '$,', ''), '{_WS}', ' ', 'g')"
    steps = f"NULLIF(upper(trim(replace({steps}, '''', ''), ' ')), '')"
    return f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL ELSE {steps} END"


def _amount(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL ELSE CAST(trim({c}) AS DOUBLE) END"


def _money(expr: str) -> str:
    return f"CAST(ROUND({expr}, 2) AS DOUBLE)"


_EXACT = "SUM(CAST(debt_remaining AS DECIMAL(38,12)))"
_ACTIVE = "debt_remaining > 0 AND loan_status IS NOT NULL AND loan_status <> 'FULLY PAID'"

LOANS_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM loan_ledger"

DEBT_BY_REGION_SQL = f"""
SELECT region, {_money(_EXACT)} AS debt_remaining
FROM loan_ledger GROUP BY region
ORDER BY debt_remaining DESC, region ASC NULLS FIRST
"""

DEBT_ROLLUP_SQL = f"""
SELECT region, country, loan_status, CAST(3 - bit_count(GROUPING(region, country, loan_status)) AS INTEGER) AS level,
       COUNT(*) AS row_count, {_money(_EXACT)} AS debt_remaining
FROM loan_ledger GROUP BY ROLLUP (region, country, loan_status)
ORDER BY region ASC NULLS FIRST, country ASC NULLS FIRST, loan_status ASC NULLS FIRST, level
"""

DEBT_BY_COUNTRY_SQL = f"""
SELECT country, {_money(_EXACT)} AS debt_remaining
FROM loan_ledger GROUP BY country
ORDER BY debt_remaining DESC, country ASC NULLS FIRST
"""

TOP_COUNTRIES_BY_DEBT_SQL = f"""
SELECT country, {_money('total')} AS debt_remaining FROM (
  SELECT country, {_EXACT} AS total FROM loan_ledger GROUP BY country)
ORDER BY total DESC, country ASC NULLS FIRST LIMIT 10
"""

_REGION_COUNTRY_TOTALS = f"""
totals AS (SELECT region, country, {_EXACT} AS total FROM loan_ledger GROUP BY region, country),
ranked AS (SELECT *, RANK() OVER (PARTITION BY region ORDER BY total DESC) AS rk FROM totals)
"""

TOP_DEBTOR_PER_REGION_SQL = f"""
WITH {_REGION_COUNTRY_TOTALS}
SELECT region, country, {_money('total')} AS debt_remaining FROM ranked
WHERE rk = 1 AND ROUND(total, 2) <> 0
ORDER BY debt_remaining DESC, region ASC NULLS FIRST, country ASC NULLS FIRST
"""

DEBT_BY_REGION_COUNTRY_SQL = f"""
WITH {_REGION_COUNTRY_TOTALS}
SELECT region, country, {_money('total')} AS debt_remaining, CAST(rk AS INTEGER) AS rank
FROM ranked ORDER BY region ASC NULLS FIRST, rank, country ASC NULLS FIRST
"""

ACTIVE_LOANS_BY_COUNTRY_SQL = f"""
SELECT country, COUNT(DISTINCT loan_number) AS count_of_loans
FROM loan_ledger WHERE {_ACTIVE} GROUP BY country
ORDER BY count_of_loans DESC, country ASC NULLS FIRST LIMIT 10
"""

ACTIVE_LOANS_BY_REGION_SQL = f"""
SELECT region, COUNT(DISTINCT loan_number) AS count_of_loans
FROM loan_ledger WHERE {_ACTIVE} GROUP BY region
ORDER BY count_of_loans DESC, region ASC NULLS FIRST
"""

ACTIVE_DEBT_BY_REGION_SQL = f"""
SELECT region, {_money(_EXACT)} AS debt_remaining
FROM loan_ledger WHERE {_ACTIVE} GROUP BY region
ORDER BY debt_remaining DESC, region ASC NULLS FIRST
"""

LOANS_BY_STATUS_SQL = """
SELECT loan_status, COUNT(DISTINCT loan_number) AS loans, COUNT(*) AS row_count
FROM loan_ledger GROUP BY loan_status
ORDER BY loans DESC, loan_status ASC NULLS FIRST
"""

PAID_LOANS_WITH_DEBT_SQL = f"""
SELECT country, COUNT(DISTINCT loan_number) AS loans, {_money(_EXACT)} AS debt_remaining
FROM loan_ledger WHERE loan_status = 'FULLY PAID' AND debt_remaining > 0
GROUP BY country ORDER BY loans DESC, country ASC NULLS FIRST
"""

OVERPAID_LOANS_BY_COUNTRY_SQL = f"""
SELECT country, COUNT(DISTINCT loan_number) AS loans,
       {_money('SUM(CAST(-debt_remaining AS DECIMAL(38,12)))')} AS overpaid
FROM loan_ledger WHERE debt_remaining < 0
GROUP BY country ORDER BY overpaid DESC, country ASC NULLS FIRST
"""

# Silver rows built from raw statement rows.
_SILVER_ROWS = f"""
SELECT {_clean('loan_number')} AS loan_number, {_clean('region')} AS region,
       {_clean('country')} AS country, {_clean('loan_status')} AS loan_status,
       {_amount('original_principal_amount')} AS original_principal_amount,
       {_amount('repaid_to_ibrd')} AS repaid_to_ibrd,
       {_amount('repaid_3rd_party')} AS repaid_3rd_party,
       {_amount('undisbursed_amount')} AS undisbursed_amount
FROM loan_statements
"""

BRONZE_TO_SILVER_SQL = f"""
WITH s AS ({_SILVER_ROWS}),
r AS (SELECT *, COALESCE(repaid_to_ibrd, 0) + COALESCE(repaid_3rd_party, 0) AS total_repaid FROM s)
SELECT loan_number, region, country, loan_status, original_principal_amount, repaid_to_ibrd,
       repaid_3rd_party, undisbursed_amount, total_repaid,
       COALESCE(original_principal_amount, 0) - total_repaid AS debt_remaining
FROM r
"""

REFRESH_LOANS_TABLE_SQL = "SELECT COUNT(*) AS row_count FROM loan_statements"

BRONZE_DEBT_BY_REGION_SQL = DEBT_BY_REGION_SQL.replace(
    "FROM loan_ledger", f"FROM ({BRONZE_TO_SILVER_SQL})"
)

BRONZE_TOP_DEBTOR_PER_REGION_SQL = TOP_DEBTOR_PER_REGION_SQL.replace(
    "FROM loan_ledger", f"FROM ({BRONZE_TO_SILVER_SQL})"
)

BRONZE_ACTIVE_LOANS_BY_COUNTRY_SQL = ACTIVE_LOANS_BY_COUNTRY_SQL.replace(
    "FROM loan_ledger", f"FROM ({BRONZE_TO_SILVER_SQL})"
)

_WIDTH_PAIRS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_clean(c)} AS value, {w} AS width FROM loan_statements"
    for c, w in (("loan_number", 10), ("region", 30), ("country", 30), ("loan_status", 15))
)

SILVER_WIDTH_VIOLATIONS_SQL = f"""
SELECT column_name, value, CAST(length(value) AS INTEGER) AS length, COUNT(*) AS rows
FROM ({_WIDTH_PAIRS}) WHERE length(value) > width
GROUP BY column_name, value ORDER BY column_name, value
"""

_DECIMAL_TEXT = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"

_AMOUNT_PAIRS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM loan_statements"
    for c in ("original_principal_amount", "repaid_to_ibrd", "repaid_3rd_party", "undisbursed_amount")
)

INVALID_AMOUNTS_SQL = f"""
SELECT column_name, value, COUNT(*) AS rows FROM ({_AMOUNT_PAIRS})
WHERE value IS NOT NULL AND value NOT IN ({_TOKENS})
  AND NOT (regexp_full_match(value, '{_DECIMAL_TEXT}')
           AND isfinite(TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)))
GROUP BY column_name, value ORDER BY column_name, value
"""

_RAW_PAIRS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value FROM loan_statements"
    for c in ("region", "country", "loan_status")
)

TEXT_CLEANING_MAP_SQL = f"""
SELECT column_name, raw_value, {_clean('raw_value')} AS cleaned, COUNT(*) AS rows
FROM ({_RAW_PAIRS}) GROUP BY column_name, raw_value
ORDER BY column_name, raw_value ASC NULLS FIRST
"""

_ALL_FIELDS = ", ".join(STATEMENT_FIELDS)

REPEATED_BRONZE_ROWS_SQL = f"""
SELECT loan_number, end_of_period, COUNT(*) AS copies FROM loan_statements
GROUP BY {_ALL_FIELDS} HAVING COUNT(*) >= 2
"""

LAND_BRONZE_CSV_SQL = "SELECT " + ", ".join(
    f"NULLIF({c}, '') AS {c}" for c in STATEMENT_FIELDS
) + " FROM loan_statements"

FEED_PAGE_FAILURES_SQL = """
SELECT f.page_id, f.feed_url, f.fetched_at, f.http_status,
       COALESCE(EXISTS (SELECT 1 FROM feed_pages o WHERE o.feed_url = f.feed_url
                        AND o.http_status = 200 AND o.fetched_at > f.fetched_at), false) AS recovered
FROM feed_pages f WHERE f.http_status <> 200
"""

# The fetch that counts for each URL, and its records as JSON objects (CTEs).
LATEST_RECORDS_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY feed_url ORDER BY fetched_at DESC, page_id DESC) AS n
    FROM feed_pages WHERE http_status = 200) WHERE n = 1),
records AS (SELECT unnest(CAST(json(body) AS JSON[])) AS o FROM latest)
"""

_REQUIRED = (
    "loan_number",
    "region",
    "country",
    "loan_status",
    "original_principal_amount",
    "repaid_to_ibrd",
    "repaid_3rd_party",
    "undisbursed_amount",
)

REQUIRED_FIELDS_PRESENT_SQL = f"""
WITH {LATEST_RECORDS_CTE}
""" + " UNION ALL ".join(
    f"""SELECT '{f}' AS field, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE list_contains(json_keys(o), '{f}')) AS with_key,
       COUNT(json_extract_string(o, '$.{f}')) AS with_value FROM records"""
    for f in _REQUIRED
)

FEED_SILVER_SQL = f"""
WITH {LATEST_RECORDS_CTE},
loan_statements AS (SELECT {", ".join(f"json_extract_string(o, '$.{f}') AS {f}" for f in _REQUIRED)} FROM records)
SELECT * FROM ({BRONZE_TO_SILVER_SQL})
"""

ELT_LOAN_RUN_SQL = FEED_SILVER_SQL

CURRENT_DEBT_BY_REGION_SQL = f"""
WITH s AS (
  SELECT {_clean('loan_number')} AS loan_number, {_clean('region')} AS region,
         {_amount('original_principal_amount')} AS p, {_amount('repaid_to_ibrd')} AS r1,
         {_amount('repaid_3rd_party')} AS r3,
         try_strptime(end_of_period, '%Y-%m-%dT%H:%M:%S.%g') AS period
  FROM loan_statements),
d AS (SELECT loan_number, region, period,
             CAST(COALESCE(p, 0) - (COALESCE(r1, 0) + COALESCE(r3, 0)) AS DECIMAL(38,12)) AS debt
      FROM s WHERE loan_number IS NOT NULL),
l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY loan_number
                                   ORDER BY period DESC NULLS LAST, region DESC NULLS LAST, debt DESC) AS n
      FROM d)
SELECT region, COUNT(*) AS loans, {_money('SUM(debt)')} AS debt_remaining
FROM l WHERE n = 1 GROUP BY region
ORDER BY debt_remaining DESC, region ASC NULLS FIRST
"""

DEBT_BY_PERIOD_SQL = f"""
WITH s AS (
  SELECT {_clean('loan_number')} AS loan_number,
         {_amount('original_principal_amount')} AS p, {_amount('repaid_to_ibrd')} AS r1,
         {_amount('repaid_3rd_party')} AS r3,
         CAST(try_strptime(end_of_period, '%Y-%m-%dT%H:%M:%S.%g') AS DATE) AS period
  FROM loan_statements)
SELECT period, COUNT(DISTINCT loan_number) AS loans,
       {_money('SUM(CAST(COALESCE(p, 0) - (COALESCE(r1, 0) + COALESCE(r3, 0)) AS DECIMAL(38,12)))')}
         AS debt_remaining
FROM s GROUP BY period
ORDER BY period ASC NULLS FIRST
"""

def _day(c: str) -> str:
    return f"try_cast(substr({c}, 1, 10) AS DATE)"


_MOVEMENTS_CTE = f"""
m AS (
  SELECT {_clean('loan_number')} AS loan_number, {_day('end_of_period')} AS period, MAX(loan_type) AS loan_type,
         {", ".join(f"MAX(CAST({_amount(c)} AS DECIMAL(38,12))) AS {a}" for c, a in
                    [("original_principal_amount", "p"), ("disbursed_amount", "d"), ("repaid_to_ibrd", "r1"), ("repaid_3rd_party", "r3")])}
  FROM loan_statements GROUP BY 1, 2 HAVING loan_number IS NOT NULL AND period IS NOT NULL),
filled AS (SELECT loan_number, period, loan_type, ROW_NUMBER() OVER w AS place,
  {", ".join(f"COALESCE(LAST_VALUE({a} IGNORE NULLS) OVER w, 0) AS {a}" for a in ("p", "d", "r1", "r3"))}
  FROM m WINDOW w AS (PARTITION BY loan_number ORDER BY period ROWS UNBOUNDED PRECEDING)),
moves AS (SELECT loan_number, period, loan_type, p, place, d - LAG(d) OVER w AS disbursed, r1 + r3 - LAG(r1 + r3) OVER w AS repaid
  FROM filled WINDOW w AS (PARTITION BY loan_number ORDER BY period))
"""

CASH_FLOW_BY_MONTH_SQL = f"""
WITH {_MOVEMENTS_CTE}
SELECT period AS end_of_period, COUNT(*) AS loans, {_money('SUM(disbursed)')} AS disbursed, {_money('SUM(repaid)')} AS repaid
FROM moves WHERE place > 1 GROUP BY period
"""

UNUSUAL_REPAYMENTS_SQL = f"""
WITH {_MOVEMENTS_CTE},
s AS (SELECT *, ROUND(CAST(repaid AS DOUBLE) / CAST(p AS DOUBLE), 4) AS share FROM moves WHERE place > 1 AND p > 0),
u AS (SELECT *, MEDIAN(share) OVER (PARTITION BY loan_type) AS usual_share FROM s),
v AS (SELECT *, MEDIAN(ROUND(ABS(share - usual_share), 5)) OVER (PARTITION BY loan_type) AS spread FROM u)
SELECT loan_number, period AS end_of_period, loan_type, share, ROUND(usual_share, 5) AS usual_share, ROUND(spread, 6) AS spread
FROM v WHERE ROUND(ABS(share - usual_share), 5) > ROUND(5 * spread, 6)
"""

LOANS_OPEN_BY_DAY_SQL = f"""
WITH r AS (SELECT {_clean('loan_number')} AS loan_number, COALESCE({_day('end_of_period')}, DATE '0001-01-01') AS period,
                  {_day('agreement_signing_date')} AS signed, {_day('closed_date_most_recent')} AS closed FROM loan_statements),
l AS (SELECT loan_number, ARG_MAX(signed, (period, signed)) FILTER (signed IS NOT NULL) AS signed,
             ARG_MAX(closed, (period, closed)) FILTER (closed IS NOT NULL) AS closed
      FROM r WHERE loan_number IS NOT NULL GROUP BY loan_number HAVING COUNT(signed) > 0),
days AS (SELECT CAST(UNNEST(generate_series(MIN(signed), MAX(GREATEST(signed, closed)), INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT day, COUNT(loan_number) AS open_loans
FROM days LEFT JOIN l ON signed <= day AND (closed IS NULL OR closed > day) GROUP BY day
"""

DEBT_AS_OF_SIGNING_SQL = f"""
WITH r AS (SELECT {_clean('loan_number')} AS loan_number, {_clean('country')} AS country, {_day('end_of_period')} AS period,
                  {_day('agreement_signing_date')} AS signed_on,
                  CAST(COALESCE({_amount('original_principal_amount')}, 0) - (COALESCE({_amount('repaid_to_ibrd')}, 0)
                       + COALESCE({_amount('repaid_3rd_party')}, 0)) AS DECIMAL(38,12)) AS debt FROM loan_statements),
d AS (SELECT country AS c, period AS known_on, {_money('SUM(debt)')} AS country_debt FROM r
      WHERE country IS NOT NULL AND period IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT loan_number, country, signed_on FROM r WHERE loan_number IS NOT NULL AND country IS NOT NULL AND signed_on IS NOT NULL)
SELECT loan_number, country, signed_on, known_on, country_debt FROM s ASOF LEFT JOIN d ON country = c AND signed_on > known_on
"""

REPORTED_LOANS_SQL = f"""
SELECT DISTINCT {_clean('region')} AS region, last_day({_day('end_of_period')}) AS month, {_clean('loan_number')} AS loan
FROM loan_statements WHERE month IS NOT NULL AND loan IS NOT NULL
"""

_REPAIRED = ("region", "country", "original_principal_amount")

REPAIR_LOAN_STATEMENTS_SQL = f"""
WITH r AS (SELECT {", ".join(f"{_clean(c)} AS {c}" for c in ("loan_number", "region", "country", "loan_status"))}, {_day('end_of_period')} AS period,
             {", ".join(f"{_amount(c)} AS {c}" for c in ("original_principal_amount", "repaid_to_ibrd", "repaid_3rd_party", "undisbursed_amount"))}
           FROM loan_statements),
k AS (SELECT a.loan_number, a.period,
        {", ".join(f"COALESCE(ARG_MIN(b.{c}, (-epoch(b.period), b.{c})) FILTER (b.{c} IS NOT NULL AND b.period <= a.period), "
                   f"ARG_MIN(b.{c}, (b.period, b.{c})) FILTER (b.{c} IS NOT NULL AND b.period > a.period)) AS {c}" for c in _REPAIRED)}
      FROM (SELECT DISTINCT loan_number, period FROM r) a JOIN r b USING (loan_number) WHERE a.period IS NOT NULL GROUP BY ALL),
f AS (SELECT r.loan_number, r.period, loan_status, repaid_to_ibrd, repaid_3rd_party, undisbursed_amount,
        COALESCE(repaid_to_ibrd, 0) + COALESCE(repaid_3rd_party, 0) AS total_repaid,
        {", ".join(f"COALESCE(r.{c}, k.{c}) AS {c}" for c in _REPAIRED)},
        {" + ".join(f"CAST(r.{c} IS NULL AND k.{c} IS NOT NULL AS INTEGER)" for c in _REPAIRED)} AS repaired
      FROM r LEFT JOIN k ON r.loan_number = k.loan_number AND r.period = k.period)
SELECT loan_number, period AS end_of_period, region, country, loan_status, original_principal_amount, repaid_to_ibrd, repaid_3rd_party,
       undisbursed_amount, total_repaid, COALESCE(original_principal_amount, 0) - total_repaid AS debt_remaining, repaired
FROM f
"""

ORACLE_SQL = {
    "cash_flow_by_month": CASH_FLOW_BY_MONTH_SQL,
    "unusual_repayments": UNUSUAL_REPAYMENTS_SQL,
    "loans_open_by_day": LOANS_OPEN_BY_DAY_SQL,
    "debt_as_of_signing": DEBT_AS_OF_SIGNING_SQL,
    "repair_loan_statements": REPAIR_LOAN_STATEMENTS_SQL,
    "loans_row_count": LOANS_ROW_COUNT_SQL,
    "debt_by_region": DEBT_BY_REGION_SQL,
    "top_debtor_per_region": TOP_DEBTOR_PER_REGION_SQL,
    "active_loans_by_country": ACTIVE_LOANS_BY_COUNTRY_SQL,
    "debt_by_region_country": DEBT_BY_REGION_COUNTRY_SQL,
    "debt_rollup": DEBT_ROLLUP_SQL,
    "debt_by_country": DEBT_BY_COUNTRY_SQL,
    "top_countries_by_debt": TOP_COUNTRIES_BY_DEBT_SQL,
    "active_loans_by_region": ACTIVE_LOANS_BY_REGION_SQL,
    "active_debt_by_region": ACTIVE_DEBT_BY_REGION_SQL,
    "loans_by_status": LOANS_BY_STATUS_SQL,
    "paid_loans_with_debt": PAID_LOANS_WITH_DEBT_SQL,
    "overpaid_loans_by_country": OVERPAID_LOANS_BY_COUNTRY_SQL,
    "bronze_to_silver": BRONZE_TO_SILVER_SQL,
    "refresh_loans_table": REFRESH_LOANS_TABLE_SQL,
    "bronze_debt_by_region": BRONZE_DEBT_BY_REGION_SQL,
    "bronze_top_debtor_per_region": BRONZE_TOP_DEBTOR_PER_REGION_SQL,
    "bronze_active_loans_by_country": BRONZE_ACTIVE_LOANS_BY_COUNTRY_SQL,
    "silver_width_violations": SILVER_WIDTH_VIOLATIONS_SQL,
    "invalid_amounts": INVALID_AMOUNTS_SQL,
    "text_cleaning_map": TEXT_CLEANING_MAP_SQL,
    "repeated_bronze_rows": REPEATED_BRONZE_ROWS_SQL,
    "land_bronze_csv": LAND_BRONZE_CSV_SQL,
    "feed_page_failures": FEED_PAGE_FAILURES_SQL,
    "required_fields_present": REQUIRED_FIELDS_PRESENT_SQL,
    "elt_loan_run": ELT_LOAN_RUN_SQL,
    "current_debt_by_region": CURRENT_DEBT_BY_REGION_SQL,
    "debt_by_period": DEBT_BY_PERIOD_SQL,
}
