"""Expected-result SQL (DuckDB) of the address reports and jobs.

Each constant restates what the report of the same name returns; for jobs
that append, it states the rows appended by one run against the tables as
given.
"""

from tallyhall.plans.sql_fragments import (CANDIDATES, FIRST_CANDIDATES, PARSED, PENDING_BOOK,
                                           classified, eligible, key, pending_delivery, province,
                                           registry_key, resolved, token)

STREET_ADDRESS_ELIGIBILITY_SQL = f"""
SELECT address_id, {eligible('address')} AS eligible FROM address_book"""

NORMALIZE_ADDRESSES_SQL = f"""
SELECT address_id, {key('address')} AS key FROM address_book WHERE address IS NOT NULL"""

EXPAND_PROVINCES_SQL = f"""
SELECT address_id, tok AS token, {province('tok')} AS province
FROM (SELECT address_id, {token('address')} AS tok FROM address_book WHERE address IS NOT NULL)"""

GAZETTEER_KEYS_SQL = f"""
SELECT building_code, {registry_key()} AS entry_key FROM gazetteer"""

GAZETTEER_FIRST_CANDIDATES_SQL = f"""
WITH {FIRST_CANDIDATES}
SELECT entry_key, building_code, road_address, zip_code, n_entries FROM first_candidates"""

AMBIGUOUS_GAZETTEER_KEYS_SQL = f"""
WITH {FIRST_CANDIDATES},
keyed AS (SELECT {registry_key()} AS entry_key, district FROM gazetteer)
SELECT k.entry_key, count(*) AS n_entries, count(DISTINCT k.district) AS n_districts,
       any_value(f.building_code) AS chosen_building_code
FROM keyed k JOIN first_candidates f USING (entry_key)
WHERE k.entry_key IS NOT NULL GROUP BY k.entry_key HAVING count(*) >= 2"""

MATCH_ADDRESSES_TO_GAZETTEER_SQL = f"""
WITH {FIRST_CANDIDATES},
rows AS (SELECT address_id, {key('address')} AS key FROM address_book
         WHERE active = 'Y' AND {eligible('address')})
SELECT r.address_id, r.key, f.building_code, f.road_address, f.zip_code,
       f.entry_key IS NOT NULL AS matched
FROM rows r LEFT JOIN first_candidates f ON f.entry_key = r.key"""

ADDRESS_MATCH_RATE_BY_PROVINCE_SQL = f"""
WITH {FIRST_CANDIDATES},
rows AS (SELECT {province(token('address'))} AS province, {key('address')} AS key
         FROM address_book WHERE active = 'Y' AND {eligible('address')})
SELECT r.province, count(*) AS rows, count(f.entry_key) AS matched,
       count(f.entry_key)::DOUBLE / count(*) AS rate
FROM rows r LEFT JOIN first_candidates f ON f.entry_key = r.key GROUP BY r.province"""

PENDING_ADDRESS_ROWS_SQL = f"""
WITH {PENDING_BOOK}
SELECT address_id, address FROM pending"""

ADDRESS_BACKLOG_COUNT_SQL = f"""
WITH {PENDING_BOOK}
SELECT count(*) AS pending FROM pending"""

DELIVERY_BACKLOG_COUNT_SQL = f"""
WITH base AS (
  SELECT * FROM delivery d WHERE address_type = '0001'
    AND NOT EXISTS (SELECT 1 FROM delivery_resolved r
                    WHERE r.customer_id = d.customer_id AND r.seq = d.seq))
SELECT 'address' AS "column", count(*) FILTER (WHERE {eligible('address')}) AS pending FROM base
UNION ALL
SELECT 'street_address', count(*) FILTER (WHERE {eligible('street_address')}) FROM base"""

NEXT_ADDRESS_PAGE_SQL = f"""
WITH {PENDING_BOOK}
SELECT address_id, address FROM pending ORDER BY address_id LIMIT 1000"""

LOOKUP_RESPONSE_STATUS_COUNTS_SQL = f"""
WITH {PARSED}
SELECT status, count(*) AS responses, count(DISTINCT keyword) AS keywords
FROM statused GROUP BY status"""

PARSE_LOOKUP_RESPONSES_SQL = f"""
WITH {PARSED}, {CANDIDATES}
SELECT keyword, fetched_at, status, total_count, position::INTEGER AS position,
       siNm, rn, buldMnnm, buldSlno, bdMgtSn, roadAddr, zipNo FROM candidates
UNION ALL
SELECT keyword, fetched_at, status, CASE WHEN status = 'error' THEN NULL ELSE total_count END,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM statused WHERE status <> 'ok'"""

DUPLICATE_RESOLVED_KEYS_SQL = """
WITH b AS (
  SELECT address_id, count(*) AS n_rows FROM address_resolved GROUP BY address_id
  HAVING count(*) >= 2),
bd AS (SELECT address_id, count(*) AS n_distinct
       FROM (SELECT DISTINCT * FROM address_resolved) GROUP BY address_id),
d AS (
  SELECT customer_id, seq, count(*) AS n_rows FROM delivery_resolved GROUP BY customer_id, seq
  HAVING count(*) >= 2),
dd AS (SELECT customer_id, seq, count(*) AS n_distinct
       FROM (SELECT DISTINCT * FROM delivery_resolved) GROUP BY customer_id, seq)
SELECT 'book' AS source, b.address_id, NULL::BIGINT AS customer_id, NULL::BIGINT AS seq,
       b.n_rows, bd.n_distinct FROM b JOIN bd USING (address_id)
UNION ALL
SELECT 'delivery', NULL, d.customer_id, d.seq, d.n_rows, dd.n_distinct
FROM d JOIN dd USING (customer_id, seq)"""

RESOLVED_ORPHAN_KEYS_SQL = """
SELECT 'book' AS source, address_id, NULL::BIGINT AS customer_id, NULL::BIGINT AS seq, address
FROM address_resolved r WHERE NOT EXISTS (SELECT 1 FROM address_book b WHERE b.address_id = r.address_id)
UNION ALL
SELECT 'delivery', NULL, customer_id, seq, address FROM delivery_resolved r
WHERE NOT EXISTS (SELECT 1 FROM delivery d WHERE d.customer_id = r.customer_id AND d.seq = r.seq)"""

STALE_RESOLVED_ADDRESSES_SQL = """
SELECT r.address_id, r.address AS resolved_address, b.address AS current_address
FROM address_resolved r JOIN address_book b USING (address_id)
WHERE r.address IS DISTINCT FROM b.address"""

ADDRESS_RESOLUTION_AUDIT_SQL = f"""
WITH {FIRST_CANDIDATES}, {PENDING_BOOK},
res AS ({resolved('pending', 'p.address_id')})
SELECT 'matched' AS outcome, count(*) FILTER (WHERE building_code IS NOT NULL) AS rows FROM res
UNION ALL SELECT 'missed', count(*) FILTER (WHERE building_code IS NULL) FROM res
UNION ALL SELECT 'pending', count(*) FROM res"""

RESOLVE_ADDRESS_BOOK_SQL = f"""
WITH {FIRST_CANDIDATES}, {PENDING_BOOK}
{resolved('pending', 'p.address_id, p.address')}"""

RESOLVE_DELIVERY_GENERAL_SQL = f"""
WITH {FIRST_CANDIDATES}, {pending_delivery('address')}
{resolved('pending', 'p.customer_id, p.seq, p.address')}"""

RESOLVE_DELIVERY_STREET_SQL = f"""
WITH {FIRST_CANDIDATES}, {pending_delivery('street_address')}
{resolved('pending', 'p.customer_id, p.seq, p.address')}"""

RESOLVE_DELIVERY_FALLBACK_SQL = f"""
WITH {FIRST_CANDIDATES},
pending AS (
  SELECT DISTINCT customer_id, seq,
         CASE WHEN {eligible('address')} THEN address
              WHEN {eligible('street_address')} THEN street_address END AS address
  FROM delivery d WHERE address_type = '0001'
    AND ({eligible('address')} OR {eligible('street_address')})
    AND NOT EXISTS (SELECT 1 FROM delivery_resolved r
                    WHERE r.customer_id = d.customer_id AND r.seq = d.seq))
{resolved('pending', 'p.customer_id, p.seq, p.address')}"""

NIGHTLY_ADDRESS_JOBS_SQL = f"""
WITH {FIRST_CANDIDATES}, {PENDING_BOOK},
book AS ({resolved('pending', 'p.address_id, p.address')}),
{pending_delivery('address', name='pending_general')},
general AS ({resolved('pending_general', 'p.customer_id, p.seq, p.address')}),
done_after AS (SELECT customer_id, seq FROM delivery_resolved
               UNION ALL SELECT customer_id, seq FROM general),
{pending_delivery('street_address', done='done_after', name='pending_street')},
street AS ({resolved('pending_street', 'p.customer_id, p.seq, p.address')})
SELECT 'book' AS job, address_id, NULL::BIGINT AS customer_id, NULL::BIGINT AS seq, address,
       road_address, building_code, zip_code FROM book
UNION ALL SELECT 'general', NULL, customer_id, seq, address, road_address, building_code,
       zip_code FROM general
UNION ALL SELECT 'street', NULL, customer_id, seq, address, road_address, building_code,
       zip_code FROM street"""

REBUILD_ADDRESS_RESOLUTION_SQL = f"""
WITH {FIRST_CANDIDATES},
rows AS (SELECT address_id, address FROM address_book WHERE active = 'Y' AND {eligible('address')})
{resolved('rows', 'p.address_id, p.address')}"""

PURGE_UNRESOLVED_ADDRESSES_SQL = """
SELECT * FROM address_resolved WHERE road_address IS NOT NULL"""

PURGE_UNRESOLVED_DELIVERIES_SQL = """
SELECT * FROM delivery_resolved WHERE road_address IS NOT NULL"""

RETRY_UNRESOLVED_ADDRESSES_SQL = f"""
WITH {FIRST_CANDIDATES},
kept AS (SELECT * FROM address_resolved WHERE road_address IS NOT NULL),
pending AS (
  SELECT address_id, address FROM address_book b
  WHERE active = 'Y' AND {eligible('address')}
    AND NOT EXISTS (SELECT 1 FROM kept r WHERE r.address_id = b.address_id))
SELECT address_id, address, road_address, building_code, zip_code FROM kept
UNION ALL
{resolved('pending', 'p.address_id, p.address')}"""

RESOLVE_BOOK_FROM_RESPONSES_SQL = f"""
WITH {PARSED}, {CANDIDATES}, {PENDING_BOOK}, {classified('pending', 'address_id')}
SELECT address_id, address,
       CASE WHEN status = 'matched' THEN roadAddr END AS road_address,
       CASE WHEN status = 'matched' THEN bdMgtSn END AS building_code,
       CASE WHEN status = 'matched' THEN zipNo END AS zip_code, status
FROM outcome"""

DELIVERY_MATCH_RATE_BY_PROVINCE_SQL = f"""
WITH {FIRST_CANDIDATES},
pending AS (
  SELECT DISTINCT customer_id, seq,
         CASE WHEN {eligible('address')} THEN address
              WHEN {eligible('street_address')} THEN street_address END AS address
  FROM delivery d WHERE address_type = '0001'
    AND ({eligible('address')} OR {eligible('street_address')})
    AND NOT EXISTS (SELECT 1 FROM delivery_resolved r
                    WHERE r.customer_id = d.customer_id AND r.seq = d.seq)),
rows AS (SELECT {province(token('address'))} AS province, {key('address')} AS key FROM pending)
SELECT r.province, count(*) AS rows, count(f.entry_key) AS matched,
       count(f.entry_key)::DOUBLE / count(*) AS rate
FROM rows r LEFT JOIN first_candidates f ON f.entry_key = r.key GROUP BY r.province"""

LOOKUP_ANSWER_COVERAGE_SQL = f"""
WITH {PARSED}, {PENDING_BOOK},
per_key AS (SELECT {key('address')} AS keyword, count(*) AS n FROM pending GROUP BY 1),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY keyword
                                              ORDER BY fetched_at DESC, body ASC NULLS LAST) AS rn
                 FROM statused) WHERE rn = 1)
SELECT coalesce(l.status, 'missing') AS state, count(*) AS keys, CAST(sum(p.n) AS BIGINT) AS rows
FROM per_key p LEFT JOIN latest l ON l.keyword = p.keyword GROUP BY 1"""

BACKLOG_BY_MONTH_SQL = f"""
WITH pending AS (
  SELECT created_at FROM address_book b
  WHERE active = 'Y' AND {eligible('address')}
    AND NOT EXISTS (SELECT 1 FROM address_resolved r WHERE r.address_id = b.address_id))
SELECT strftime(created_at, '%Y-%m') AS created_month, count(*) AS pending FROM pending GROUP BY 1"""

CUSTOMER_DELIVERY_ADDRESSES_SQL = """
WITH latest AS (
  SELECT * FROM delivery WHERE address_type = '0001'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY registered_at DESC NULLS LAST, seq DESC) = 1),
matches AS (
  SELECT customer_id, seq, resolved_at, road_address, nullif(building_code, '') AS building_code,
         nullif(zip_code, '') AS zip_code
  FROM delivery_resolved WHERE road_address <> ''
  QUALIFY row_number() OVER (PARTITION BY customer_id, seq ORDER BY resolved_at DESC NULLS LAST,
    nullif(building_code, '') NULLS LAST, road_address, nullif(zip_code, '') NULLS LAST) = 1)
SELECT customer_id, seq, registered_at, address, street_address, road_address, building_code, zip_code
FROM latest LEFT JOIN matches USING (customer_id, seq)"""

REPAIR_RESOLVED_ADDRESSES_SQL = """
SELECT address_id, address, road_address, nullif(building_code, '') AS building_code,
       nullif(zip_code, '') AS zip_code, resolved_at
FROM address_resolved r
WHERE road_address <> '' AND EXISTS (
  SELECT 1 FROM address_book b WHERE b.address_id = r.address_id AND b.address = r.address)
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY resolved_at DESC NULLS LAST,
  nullif(building_code, '') NULLS LAST, road_address, nullif(zip_code, '') NULLS LAST) = 1"""


RETRY_EMPTY_ANSWERS_SQL = f"""
WITH {PARSED}, {CANDIDATES},
kept AS (SELECT * FROM address_resolved WHERE road_address <> ''),
pending AS (
  SELECT address_id, address FROM address_book b WHERE active = 'Y' AND {eligible('address')}
    AND NOT EXISTS (SELECT 1 FROM kept r WHERE r.address_id = b.address_id)), {classified('pending', 'address_id')}
SELECT address_id, address, road_address, building_code, zip_code FROM kept
UNION ALL
SELECT address_id, address, CASE WHEN status = 'matched' THEN nullif(roadAddr, '') END,
       CASE WHEN status = 'matched' THEN nullif(bdMgtSn, '') END, CASE WHEN status = 'matched' THEN nullif(zipNo, '') END
FROM outcome WHERE status <> 'error'"""

CHECK_ANSWERS_AGAINST_REGISTRY_SQL = f"""
WITH {FIRST_CANDIDATES}, {PARSED}, {CANDIDATES},
newest AS (SELECT * FROM statused QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY fetched_at DESC, body ASC NULLS LAST) = 1),
decisive AS (
  SELECT n.keyword, c.* EXCLUDE (keyword), {registry_key('siNm', 'rn', 'buldMnnm', 'buldSlno')} IS NULL AS bad
  FROM newest n JOIN candidates c ON c.keyword = n.keyword AND c.fetched_at = n.fetched_at AND c.body = n.body
  WHERE bad OR {registry_key('siNm', 'rn', 'buldMnnm', 'buldSlno')} = n.keyword
  QUALIFY row_number() OVER (PARTITION BY n.keyword ORDER BY position) = 1),
told AS (
  SELECT n.keyword, CASE WHEN n.status = 'error' OR d.bad THEN 'error' WHEN d.bad IS NULL THEN 'unmatched' ELSE 'matched' END AS status,
         nullif(d.roadAddr, '') AS road, nullif(d.bdMgtSn, '') AS code, nullif(d.zipNo, '') AS zip
  FROM newest n LEFT JOIN decisive d USING (keyword))
SELECT keyword, CASE
    WHEN status = 'error' THEN 'error'
    WHEN f.entry_key IS NULL THEN CASE status WHEN 'matched' THEN 'answer_only' ELSE 'neither' END
    WHEN status <> 'matched' THEN 'registry_only'
    WHEN code IS DISTINCT FROM f.building_code THEN 'other_building'
    WHEN road IS DISTINCT FROM f.road_address OR zip IS DISTINCT FROM f.zip_code THEN 'other_text' ELSE 'same' END AS verdict,
  CASE status WHEN 'matched' THEN code END AS answer_building_code, f.building_code AS registry_building_code
FROM told t LEFT JOIN first_candidates f ON f.entry_key = t.keyword"""
