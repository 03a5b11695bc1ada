"""Expected-result SQL (DuckDB) of the benefit roll-up reports and jobs.

Parameters are those of the default run (run date 2024-11-15: window from
2024-10-01 00:00, label '2024-10').
"""

from tallyhall.plans.sql_fragments import unit_price as _unit

START = "TIMESTAMP '2024-10-01 00:00:00'"
LABEL = "'2024-10'"

_MONTHLY = """
SELECT employee_id, strftime(used_at, '%Y-%m') AS use_month, channel,
       CAST(sum(member_price * quantity) AS DECIMAL(38,0)) AS amount
FROM benefit_usage WHERE {where} GROUP BY ALL"""

MONTHLY_USAGE_SQL = _MONTHLY.format(where=f"used_at > {START}")
MONTHLY_USAGE_INCLUSIVE_SQL = _MONTHLY.format(where=f"used_at >= {START}")
MONTHLY_USAGE_FOR_CHANNELS_SQL = _MONTHLY.format(
    where=f"used_at > {START} AND channel IN ('101', 'GR01', 'freshbox', 'KD7')")

_DIMS = """
brand_side AS (
  SELECT m.channel, m.brand_id, b.brand_group_id
  FROM channel_map m
  JOIN (SELECT brand_group_id, unnest(brand_ids) AS brand_id FROM brand_group) b
    ON b.brand_id = m.brand_id
  WHERE m.direction = 'N'),
group_side AS (
  SELECT e.group_id, e.entity_id, g.brand_group_id
  FROM (SELECT group_id, unnest(entity_ids) AS entity_id FROM discount_group) e
  JOIN (SELECT group_id, unnest(brand_group_ids) AS brand_group_id FROM discount_group) g
    ON g.group_id = e.group_id)"""

_STAGING = f"""
staging AS ({MONTHLY_USAGE_SQL}),
recent AS (SELECT * FROM staging WHERE use_month >= {LABEL})"""

_PATHS = f"""
paths AS (
  SELECT s.employee_id, s.channel, s.use_month, s.amount, bs.brand_id, bs.brand_group_id,
         em.entity_id, gs.group_id
  FROM recent s
  JOIN brand_side bs ON bs.channel = s.channel
  JOIN employee em ON em.employee_id = s.employee_id
  JOIN group_side gs ON gs.entity_id = em.entity_id AND gs.brand_group_id = bs.brand_group_id)"""

ENTITLED_USAGE_SQL = f"""
WITH {_STAGING}, {_DIMS}, {_PATHS}
SELECT * FROM paths"""

_BY_GROUP = """
SELECT employee_id, group_id, CAST(use_month || '-01' AS DATE) AS use_date,
       CAST(sum(amount) AS DECIMAL(38,0)) AS amount
FROM paths GROUP BY employee_id, group_id, use_month"""

USAGE_BY_GROUP_SQL = f"""
WITH {_STAGING}, {_DIMS}, {_PATHS}
{_BY_GROUP}"""

SYNC_BENEFIT_USAGE_SQL = USAGE_BY_GROUP_SQL

BACKFILL_BENEFIT_USAGE_SQL = f"""
WITH staging AS ({_MONTHLY.format(where='used_at IS NOT NULL')}),
recent AS (SELECT * FROM staging), {_DIMS}, {_PATHS}
{_BY_GROUP}"""

DOUBLE_COUNTED_USAGE_SQL = f"""
WITH {_STAGING}, {_DIMS}, {_PATHS}
SELECT employee_id, use_month, channel, group_id, count(*) AS paths
FROM paths GROUP BY ALL HAVING count(*) >= 2"""

UNMAPPED_CHANNEL_USAGE_SQL = f"""
WITH {_STAGING}, {_DIMS}, {_PATHS}
SELECT s.employee_id, s.use_month, s.channel, s.amount,
  CASE WHEN NOT EXISTS (SELECT 1 FROM channel_map m WHERE m.direction = 'N' AND m.channel = s.channel)
         THEN 'channel'
       WHEN NOT EXISTS (SELECT 1 FROM brand_side b WHERE b.channel = s.channel) THEN 'brand'
       WHEN NOT EXISTS (SELECT 1 FROM employee e WHERE e.employee_id = s.employee_id) THEN 'employee'
       WHEN NOT EXISTS (SELECT 1 FROM employee e
                        JOIN (SELECT unnest(entity_ids) AS entity_id FROM discount_group) g
                          ON g.entity_id = e.entity_id
                        WHERE e.employee_id = s.employee_id) THEN 'entity'
       ELSE 'group' END AS reason
FROM recent s
WHERE NOT EXISTS (SELECT 1 FROM paths p WHERE p.employee_id = s.employee_id
                  AND p.use_month = s.use_month AND p.channel = s.channel)"""

MAP_CHANNELS_TO_BRANDS_SQL = """
SELECT m.channel, m.brand_id FROM channel_map m
WHERE m.direction = 'N'
  AND m.channel IN (SELECT channel FROM benefit_usage WHERE channel IS NOT NULL)"""

REVERSE_CHANNEL_MAP_SQL = """
SELECT brand_id, channel FROM channel_map WHERE direction = 'R'"""

EMPLOYEE_DISCOUNT_GROUPS_SQL = """
SELECT e.employee_id, e.entity_id, g.group_id, g.plan_id
FROM employee e
JOIN (SELECT group_id, plan_id, unnest(entity_ids) AS entity_id FROM discount_group) g
  ON g.entity_id = e.entity_id"""

BRAND_DISCOUNT_GROUPS_SQL = """
SELECT b.brand_id, b.brand_group_id, g.group_id, b.discount_ratio
FROM (SELECT brand_group_id, discount_ratio, unnest(brand_ids) AS brand_id FROM brand_group) b
JOIN (SELECT group_id, unnest(brand_group_ids) AS brand_group_id FROM discount_group) g
  ON g.brand_group_id = b.brand_group_id"""

USAGE_COUNTS_FOR_EMPLOYEE_SQL = """
SELECT strftime(used_at, '%Y-%m') AS use_month, channel, count(*) AS rows
FROM benefit_usage WHERE employee_id = 'CORP0001' GROUP BY ALL"""

USAGE_WINDOW_START_SQL = """
SELECT d AS as_of,
       CAST(date_trunc('month', d - INTERVAL 1 MONTH) AS DATE) AS start1,
       strftime(date_trunc('month', d - INTERVAL 1 MONTH), '%Y-%m') AS label1,
       strftime(date_trunc('month', d - INTERVAL 2 MONTH), '%Y%m%d') AS start2
FROM (SELECT DISTINCT CAST(used_at AS DATE) AS d FROM benefit_usage WHERE used_at IS NOT NULL)"""

MONTH_BUCKETS_SQL = """
SELECT strftime(used_at, '%Y-%m') AS use_month,
       CAST(strftime(used_at, '%Y-%m') || '-01' AS DATE) AS use_date, count(*) AS rows
FROM benefit_usage GROUP BY ALL"""

USAGE_MISSED_BY_WINDOW_SQL = """
WITH k AS (
  SELECT *, CASE WHEN used_at = date_trunc('month', used_at) THEN 'boundary'
                 WHEN reg_at > CAST(date_trunc('month', used_at) + INTERVAL 1 MONTH
                                    + INTERVAL 14 DAY AS TIMESTAMP) THEN 'late' END AS kind
  FROM benefit_usage WHERE used_at IS NOT NULL)
SELECT strftime(used_at, '%Y-%m') AS use_month, kind, count(*) AS rows,
       CAST(sum(member_price * quantity) AS DECIMAL(38,0)) AS amount
FROM k WHERE kind IS NOT NULL GROUP BY ALL"""

BENEFIT_SYNC_AUDIT_SQL = f"""
WITH {_STAGING}, {_DIMS}, {_PATHS}, groups AS ({_BY_GROUP})
SELECT 'usage_rows' AS metric, count(*) AS value FROM benefit_usage WHERE used_at > {START}
UNION ALL SELECT 'boundary_rows', count(*) FROM benefit_usage WHERE used_at = {START}
UNION ALL SELECT 'staging_rows', count(*) FROM staging
UNION ALL SELECT 'group_rows', count(*) FROM groups"""

DOUBLE_POSTING_CORRECTIONS_SQL = """
WITH postings AS (SELECT *, count(*) AS n FROM benefit_usage GROUP BY ALL)
SELECT employee_id, strftime(used_at, '%Y-%m') AS use_month, channel, CAST(sum(n - 1) AS BIGINT) AS extra_rows,
       CAST(sum(member_price * quantity * n) AS DECIMAL(38,0)) AS posted,
       CAST(sum(member_price * quantity) AS DECIMAL(38,0)) AS corrected
FROM postings GROUP BY ALL HAVING sum(n - 1) > 0"""

GROUP_USAGE_AGAINST_LIMITS_SQL = f"""
SELECT u.employee_id, u.group_id, u.use_date, CAST(g.plan_id AS INT) AS plan_id, u.amount, p.monthly_limit,
       CAST(u.amount - p.monthly_limit AS DECIMAL(38,0)) AS excess
FROM ({BACKFILL_BENEFIT_USAGE_SQL}) u JOIN (SELECT DISTINCT group_id, plan_id FROM discount_group) g USING (group_id)
JOIN discount_plan p ON p.plan_id = g.plan_id WHERE u.amount > p.monthly_limit"""


REMAINING_DISCOUNT_LIMITS_SQL = f"""
WITH entitled AS (
  SELECT DISTINCT e.employee_id, g.group_id, p.monthly_limit
  FROM employee e JOIN discount_group g ON list_contains(g.entity_ids, e.entity_id)
  JOIN discount_plan p ON p.plan_id = g.plan_id WHERE p.monthly_limit IS NOT NULL),
history AS (SELECT employee_id, group_id, amount FROM ({BACKFILL_BENEFIT_USAGE_SQL}) WHERE use_date = '2024-11-01'),
shop AS (
  SELECT employee_id, group_id, sum(u.unit_discount * (ordered - coalesce(cancelled, 0))) AS saved FROM (
    SELECT o.employee_id, d.group_id, l.ordered, l.cancelled, {_unit('d.discount', 'l.ordered')} AS unit_discount
    FROM shop_order o, LATERAL (SELECT unnest(o.lines, max_depth := 2)) l,
         LATERAL (SELECT unnest(l.discounts, max_depth := 2)) d
    WHERE o.dates.paid_at >= '2024-11-01' AND o.dates.paid_at < '2024-12-01'
      AND d.discount_type = 'GOODS_DISCOUNT_TP.EMPLOYEE' AND l.ordered - coalesce(l.cancelled, 0) > 0) u
  GROUP BY ALL)
SELECT e.employee_id, e.group_id, e.monthly_limit, CAST(coalesce(h.amount, 0) AS DECIMAL(38,0)) AS history_used,
       CAST(coalesce(s.saved, 0) AS DECIMAL(38,4)) AS shop_used,
       CAST(e.monthly_limit - coalesce(h.amount, 0) - coalesce(s.saved, 0) AS DECIMAL(38,4)) AS remaining
FROM entitled e LEFT JOIN history h USING (employee_id, group_id)
LEFT JOIN shop s ON s.employee_id = e.employee_id AND s.group_id = e.group_id"""

RECOVER_MISCODED_USAGE_SQL = f"""
WITH staging AS ({_MONTHLY.format(where='used_at IS NOT NULL')}),
recent AS (SELECT * FROM staging), {_DIMS}, {_PATHS}
SELECT s.employee_id, s.use_month, s.channel, e.employee_id AS master_employee_id, g.group_id,
       CAST(sum(s.amount) AS DECIMAL(38,0)) AS amount
FROM staging s
JOIN channel_map m ON lower(rtrim(m.channel, ' ')) = lower(rtrim(s.channel, ' ')) AND lower(rtrim(m.direction, ' ')) = 'n'
JOIN (SELECT brand_group_id, unnest(brand_ids) AS brand_id FROM brand_group) b ON b.brand_id = m.brand_id
JOIN employee e ON lower(rtrim(e.employee_id, ' ')) = lower(rtrim(s.employee_id, ' '))
JOIN group_side g ON lower(rtrim(g.entity_id, ' ')) = lower(rtrim(e.entity_id, ' ')) AND g.brand_group_id = b.brand_group_id
WHERE NOT EXISTS (SELECT 1 FROM paths p WHERE p.employee_id = s.employee_id AND p.channel = s.channel)
GROUP BY ALL"""

CATCH_UP_LATE_USAGE_SQL = f"""
WITH now_used AS ({BACKFILL_BENEFIT_USAGE_SQL}),
before_run AS ({BACKFILL_BENEFIT_USAGE_SQL.replace("used_at IS NOT NULL", "used_at IS NOT NULL AND reg_at < '2024-11-15'")})
SELECT n.employee_id, n.group_id, n.use_date, b.amount AS old_amount, n.amount AS new_amount
FROM now_used n LEFT JOIN before_run b USING (employee_id, group_id, use_date)
WHERE b.employee_id IS NULL OR n.amount IS DISTINCT FROM b.amount"""
