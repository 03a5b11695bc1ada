"""SQL fragments (DuckDB dialect) shared by the expected-result SQL of the reports.

The expected-result SQL restates what each report returns in plain SQL over views
named like the tables; tests run it in DuckDB and compare the rows with the
Spark job's.  These helpers spell out the address rules once.
"""

from __future__ import annotations

from tallyhall.functions.address import PROVINCE_NAMES

# White space stripped from a first token (Unicode White_Space plus the ASCII
# information separators), as an RE2 character class body.
WS = (r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
ROAD_NUMBER = r"([가-힣0-9]+[로|길] [\p{Nd}-]+)"


def eligible(col: str) -> str:
    return f"coalesce(regexp_matches({col}, '(로|길) [0-9]'), false)"


def token(col: str) -> str:
    return f"regexp_replace(split_part({col}, ' ', 1), '^[{WS}]+|[{WS}]+$', '', 'g')"


def province(tok: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in PROVINCE_NAMES.items())
    return f"(CASE {tok} {whens} ELSE {tok} END)"


def tight(col: str) -> str:
    return f"replace(replace({col}, ' -', '-'), '- ', '-')"


def key(col: str) -> str:
    t = tight(col)
    m = f"regexp_extract({t}, '{ROAD_NUMBER}', 1)"
    return (f"(CASE WHEN {col} IS NULL THEN NULL WHEN {m} <> '' "
            f"THEN {province(token(t))} || ' ' || {m} ELSE {t} END)")


def registry_key(p: str = "province", r: str = "road", m: str = "main_no", s: str = "sub_no") -> str:
    return f"({p} || ' ' || {r} || ' ' || {m} || CASE WHEN {s} = '0' THEN '' ELSE '-' || {s} END)"


FIRST_CANDIDATES = f"""
first_candidates AS (
  SELECT entry_key, building_code, road_address, zip_code, n_entries FROM (
    SELECT {registry_key()} AS entry_key, building_code, road_address, zip_code,
           row_number() OVER (PARTITION BY {registry_key()}
                              ORDER BY candidate_rank, building_code) AS rn,
           count(*) OVER (PARTITION BY {registry_key()}) AS n_entries
    FROM gazetteer WHERE {registry_key()} IS NOT NULL) WHERE rn = 1)"""

PENDING_BOOK = f"""
pending AS (
  SELECT address_id, address FROM address_book b
  WHERE active = 'Y' AND {eligible('address')}
    AND NOT EXISTS (SELECT 1 FROM address_resolved r WHERE r.address_id = b.address_id))"""


def pending_delivery(column: str, done: str = "delivery_resolved", name: str = "pending") -> str:
    return f"""
{name} AS (
  SELECT DISTINCT customer_id, seq, {column} AS address FROM delivery d
  WHERE address_type = '0001' AND {eligible(column)}
    AND NOT EXISTS (SELECT 1 FROM {done} r WHERE r.customer_id = d.customer_id AND r.seq = d.seq))"""


def resolved(rows: str, cols: str) -> str:
    """Rows of ``rows`` (with an ``address``) left-joined to their first candidate."""
    return f"""
SELECT {cols}, f.road_address, f.building_code, f.zip_code
FROM {rows} p LEFT JOIN first_candidates f ON f.entry_key = {key('p.address')}"""


# Decoded stored answers: one row per response with status and count.
PARSED = """
parsed AS (
  SELECT keyword, fetched_at, body,
         CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL
              ELSE TRY_CAST(json_extract_string(body, '$.results.common.totalCount') AS BIGINT)
         END AS total_count,
         CASE WHEN body IS NOT NULL AND json_valid(body)
              THEN json_type(body, '$.results.juso') END AS juso_type
  FROM lookup_response),
statused AS (
  SELECT *, CASE WHEN total_count IS NULL THEN 'error'
                 WHEN total_count = 0 THEN 'empty'
                 WHEN juso_type IS DISTINCT FROM 'ARRAY' THEN 'error'
                 ELSE 'ok' END AS status
  FROM parsed)"""

# Candidates of 'ok' answers, position from 1, first 100 only.
CANDIDATES = """
candidates AS (
  SELECT s.keyword, s.fetched_at, s.body, s.status, s.total_count, c.position,
         json_extract_string(c.j, '$.siNm') AS siNm, json_extract_string(c.j, '$.rn') AS rn,
         json_extract_string(c.j, '$.buldMnnm') AS buldMnnm,
         json_extract_string(c.j, '$.buldSlno') AS buldSlno,
         json_extract_string(c.j, '$.bdMgtSn') AS bdMgtSn,
         json_extract_string(c.j, '$.roadAddr') AS roadAddr,
         json_extract_string(c.j, '$.zipNo') AS zipNo
  FROM statused s,
       LATERAL (SELECT unnest(json_extract(s.body, '$.results.juso[*]')) AS j,
                       generate_subscripts(json_extract(s.body, '$.results.juso[*]'), 1) AS position) c
  WHERE s.status = 'ok' AND c.position <= 100)"""


def classified(rows: str, cols: str) -> str:
    """Pending rows classified with the latest stored answer of their key."""
    return f"""
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY keyword
                                              ORDER BY fetched_at DESC, body ASC NULLS LAST) AS rn
                 FROM statused) WHERE rn = 1),
keyed AS (SELECT {cols}, address, {key('address')} AS k FROM {rows}),
decisive AS (
  SELECT k.*, c.position,
         (c.siNm IS NULL OR c.rn IS NULL OR c.buldMnnm IS NULL OR c.buldSlno IS NULL) AS bad,
         c.roadAddr, c.bdMgtSn, c.zipNo,
         row_number() OVER (PARTITION BY k.k, {', '.join('k.' + c.strip() for c in cols.split(','))}
                            ORDER BY c.position) AS rn
  FROM keyed k JOIN latest l ON l.keyword = k.k
  JOIN candidates c ON c.keyword = l.keyword AND c.fetched_at = l.fetched_at
                   AND c.body IS NOT DISTINCT FROM l.body
  WHERE (c.siNm IS NULL OR c.rn IS NULL OR c.buldMnnm IS NULL OR c.buldSlno IS NULL)
     OR {registry_key('c.siNm', 'c.rn', 'c.buldMnnm', 'c.buldSlno')} = k.k),
outcome AS (
  SELECT {', '.join('k.' + c.strip() for c in cols.split(','))}, k.address,
         CASE WHEN l.keyword IS NULL OR l.status = 'error' THEN 'error'
              WHEN l.status = 'empty' THEN 'unmatched'
              WHEN d.rn IS NULL THEN 'unmatched'
              WHEN d.bad THEN 'error' ELSE 'matched' END AS status,
         d.roadAddr, d.bdMgtSn, d.zipNo
  FROM keyed k LEFT JOIN latest l ON l.keyword = k.k
  LEFT JOIN (SELECT * FROM decisive WHERE rn = 1) d
    ON {' AND '.join(f'd.{c.strip()} = k.{c.strip()}' for c in cols.split(','))})"""


def unit_price(amount: str, n: str) -> str:
    """amount / n rounded half away from zero to 4 places, exactly, as decimal(22,4)."""
    a, q = f"CAST({amount} AS HUGEINT)", f"CAST({n} AS HUGEINT)"
    return (f"CASE WHEN {n} IS NULL OR {n} = 0 OR {amount} IS NULL THEN NULL ELSE "
            f"CAST(sign({a}) * sign({q}) * ((20000 * abs({a}) + abs({q})) // (2 * abs({q}))) "
            f"AS DECIMAL(22,0)) * 0.0001 END")
