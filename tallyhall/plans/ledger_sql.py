"""Expected-result SQL (DuckDB) of the purchase ledger reports and jobs."""

from tallyhall.plans.sql_fragments import unit_price as _unit

EMPLOYEE_ORDERS_SQL = """
SELECT order_id, order_no, employee_id FROM shop_order
WHERE employee_id IS NOT NULL AND rtrim(employee_id, ' ') <> ''"""

_LINES = """
lines AS (
  SELECT o.order_id, o.order_no, o.employee_id, o.dates, o.claims, l.*
  FROM shop_order o, LATERAL (SELECT unnest(o.lines, max_depth := 2)) l)"""

_EMP_LINES = """
emp_lines AS (
  SELECT * FROM lines WHERE employee_id IS NOT NULL AND rtrim(employee_id, ' ') <> '')"""

_DISCOUNTS = """
discounts AS (
  SELECT x.*, d.discount_type, d.brand_id, d.group_id, d.discount
  FROM {src} x, LATERAL (SELECT unnest(x.discounts, max_depth := 2)) d)"""

EMPLOYEE_ORDER_LINES_SQL = f"""
WITH {_LINES}, {_EMP_LINES}, {_DISCOUNTS.format(src='emp_lines')}
SELECT order_id, dates.paid_at AS used_at, line_id, line_seq, goods_id, ordered, cancelled, paid,
       discount_type, brand_id, group_id, discount
FROM discounts WHERE dates IS NOT NULL"""

NET_QUANTITY_LINES_SQL = f"""
WITH {_LINES}
SELECT order_id, line_id, ordered, cancelled, ordered - coalesce(cancelled, 0) AS net
FROM lines WHERE ordered - coalesce(cancelled, 0) > 0"""

_CHAINS = """
chains AS (
  SELECT CAST(g.group_id AS BIGINT) AS group_id, g.brand_group_id,
         CAST(b.brand_id AS BIGINT) AS brand_id, b.discount_ratio
  FROM (SELECT group_id, unnest(brand_group_ids) AS brand_group_id FROM discount_group) g
  JOIN (SELECT brand_group_id, discount_ratio, unnest(brand_ids) AS brand_id FROM brand_group) b
    ON b.brand_group_id = g.brand_group_id)"""

ATTACH_DISCOUNT_RATE_SQL = f"""
WITH {_LINES}, {_DISCOUNTS.format(src='lines')}, {_CHAINS}
SELECT d.order_id, d.line_id, d.brand_id, d.group_id, c.brand_group_id, c.discount_ratio
FROM discounts d JOIN chains c ON c.group_id = d.group_id AND c.brand_id = d.brand_id
WHERE d.discount_type = 'GOODS_DISCOUNT_TP.EMPLOYEE'"""

_CLAIM_LINES = """
claim_lines AS (
  SELECT o.order_id, c.claim_id, cl.line_id, cl.paid
  FROM shop_order o, LATERAL (SELECT unnest(o.claims, max_depth := 2)) c,
       LATERAL (SELECT unnest(c.lines, max_depth := 2)) cl)"""

CLAIM_TOTALS_SQL = f"""
WITH {_CLAIM_LINES}
SELECT order_id, line_id, CAST(sum(paid) AS DECIMAL(38,0)) AS claimed, count(*) AS claims
FROM claim_lines GROUP BY order_id, line_id"""

_TOTALS = f"""
{_CLAIM_LINES},
totals AS (SELECT order_id, line_id, CAST(sum(paid) AS DECIMAL(38,0)) AS claimed
           FROM claim_lines GROUP BY order_id, line_id)"""

NET_OF_CLAIMS_SQL = f"""
WITH {_LINES}, {_TOTALS}
SELECT l.order_id, l.line_id, l.paid, CAST(coalesce(t.claimed, 0) AS DECIMAL(38,0)) AS claimed,
       CAST(l.paid - coalesce(t.claimed, 0) AS DECIMAL(38,0)) AS total
FROM lines l LEFT JOIN totals t ON t.order_id = l.order_id AND t.line_id = l.line_id"""

UNIT_PRICES_SQL = f"""
WITH {_LINES}, {_DISCOUNTS.format(src='lines')}
SELECT order_id, line_id, CAST({_unit('discount', 'ordered')} AS DECIMAL(22,4)) AS unit_discount,
       CAST({_unit('paid', 'ordered')} AS DECIMAL(22,4)) AS unit_paid
FROM discounts WHERE discount_type = 'GOODS_DISCOUNT_TP.EMPLOYEE'"""

ORPHAN_CLAIM_LINES_SQL = f"""
WITH {_CLAIM_LINES}, {_LINES}
SELECT c.order_id, c.claim_id, c.line_id, c.paid FROM claim_lines c
WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.order_id = c.order_id AND l.line_id = c.line_id)"""

_LEDGER = f"""
{_LINES}, {_EMP_LINES}, {_DISCOUNTS.format(src='emp_lines')}, {_CHAINS}, {_TOTALS},
ledger_ids AS (
  SELECT d.order_id, d.line_id, t.order_id IS NOT NULL AS has_claim,
         d.order_no AS mst_ord_no, d.employee_id AS employee_number, d.dates.paid_at AS use_dt,
         m.channel AS chnn_no, CAST(d.ordered - coalesce(d.cancelled, 0) AS INTEGER) AS goods_cnt,
         d.goods_id AS goods_no, d.goods_name AS goods_nm,
         CAST({_unit('d.discount', 'd.ordered')} AS DECIMAL(22,4)) AS member_price,
         c.discount_ratio AS member_rate,
         CAST({_unit('d.paid', 'd.ordered')} AS DECIMAL(22,4)) AS member_sell_price,
         CAST(d.paid - coalesce(t.claimed, 0) AS DECIMAL(38,0)) AS total_price,
         d.line_seq AS pod_seq, NULL::VARCHAR AS segment1, NULL::VARCHAR AS segment2,
         'N' AS settle_fg, NULL::TIMESTAMP AS settle_date, d.order_no AS ord_no
  FROM discounts d
  JOIN channel_map m ON CAST(m.brand_id AS BIGINT) = d.brand_id AND m.direction = 'R'
  JOIN chains c ON c.group_id = d.group_id AND c.brand_id = d.brand_id
  LEFT JOIN totals t ON t.order_id = d.order_id AND t.line_id = d.line_id
  WHERE d.dates IS NOT NULL AND d.discount_type = 'GOODS_DISCOUNT_TP.EMPLOYEE'
    AND d.ordered - coalesce(d.cancelled, 0) > 0),
members AS (SELECT DISTINCT employee_id, member FROM employee),
stamped_ids AS (
  SELECT l.* REPLACE (
           CASE WHEN m.employee_id IS NOT NULL THEN m.member.segment1 ELSE l.segment1 END AS segment1,
           CASE WHEN m.employee_id IS NOT NULL THEN m.member.segment2 ELSE l.segment2 END AS segment2)
  FROM ledger_ids l LEFT JOIN members m ON m.employee_id = l.employee_number)"""

_COLS = ("mst_ord_no, employee_number, use_dt, chnn_no, goods_cnt, goods_no, goods_nm, "
         "member_price, member_rate, member_sell_price, total_price, pod_seq, segment1, segment2, "
         "settle_fg, settle_date, ord_no")

BUILD_LEDGER_ROWS_SQL = f"""
WITH {_LEDGER}
SELECT {_COLS} FROM ledger_ids"""

STAMP_MEMBER_SEGMENTS_SQL = f"""
WITH {_LEDGER}
SELECT {_COLS} FROM stamped_ids"""

SYNC_PURCHASE_LEDGER_SQL = STAMP_MEMBER_SEGMENTS_SQL

NEGATIVE_LEDGER_TOTALS_SQL = f"""
WITH {_LEDGER}
SELECT {_COLS} FROM stamped_ids WHERE total_price < 0"""

LEDGER_MONTHLY_TOTALS_SQL = f"""
WITH {_LEDGER}
SELECT employee_number, strftime(use_dt, '%Y-%m') AS use_month, count(*) AS rows,
       CAST(sum(goods_cnt) AS BIGINT) AS goods, CAST(sum(total_price) AS DECIMAL(38,0)) AS total
FROM stamped_ids GROUP BY ALL"""

LEDGER_FANOUT_LINES_SQL = f"""
WITH {_LEDGER}
SELECT order_id, line_id, count(*) AS ledger_rows, count(DISTINCT chnn_no) AS channels,
       count(DISTINCT member_rate) AS rates
FROM ledger_ids GROUP BY order_id, line_id HAVING count(*) >= 2"""

LEDGER_LOAD_AUDIT_SQL = f"""
WITH {_LEDGER}
SELECT 'orders' AS metric, (SELECT count(*) FROM shop_order
                            WHERE employee_id IS NOT NULL AND rtrim(employee_id, ' ') <> '') AS value
UNION ALL SELECT 'ledger_rows', count(*) FROM stamped_ids
UNION ALL SELECT 'distinct_lines', count(*) FROM (SELECT DISTINCT ord_no, pod_seq, goods_no FROM stamped_ids)
UNION ALL SELECT 'with_claims', count(*) FILTER (WHERE has_claim) FROM stamped_ids
UNION ALL SELECT 'without_segment', count(*) FILTER (WHERE segment1 IS NULL AND segment2 IS NULL)
          FROM stamped_ids"""

DUPLICATE_MEMBER_KEYS_SQL = """
SELECT v.employee_id, v.n_values, r.n_rows
FROM (SELECT employee_id, count(*) AS n_values
      FROM (SELECT DISTINCT employee_id, member FROM employee) GROUP BY employee_id
      HAVING count(*) >= 2) v
JOIN (SELECT employee_id, count(*) AS n_rows FROM employee GROUP BY employee_id) r USING (employee_id)"""

LEDGER_EXCLUDED_LINES_SQL = f"""
WITH {_LINES}, {_EMP_LINES}, {_CHAINS},
disc AS (
  SELECT x.order_id, x.line_id, d.brand_id, d.group_id
  FROM emp_lines x, LATERAL (SELECT unnest(x.discounts, max_depth := 2)) d
  WHERE d.discount_type = 'GOODS_DISCOUNT_TP.EMPLOYEE'),
rch AS (SELECT DISTINCT CAST(brand_id AS BIGINT) AS brand_id FROM channel_map WHERE direction = 'R'),
flags AS (
  SELECT l.order_id, l.line_id, l.dates IS NOT NULL AS dated,
         coalesce(l.ordered - coalesce(l.cancelled, 0) > 0, false) AS has_net,
         EXISTS (SELECT 1 FROM disc d WHERE d.order_id = l.order_id AND d.line_id = l.line_id) AS has_disc,
         EXISTS (SELECT 1 FROM disc d JOIN rch r ON r.brand_id = d.brand_id
                 WHERE d.order_id = l.order_id AND d.line_id = l.line_id) AS has_channel,
         EXISTS (SELECT 1 FROM disc d JOIN rch r ON r.brand_id = d.brand_id
                 JOIN chains c ON c.group_id = d.group_id AND c.brand_id = d.brand_id
                 WHERE d.order_id = l.order_id AND d.line_id = l.line_id) AS has_row
  FROM emp_lines l)
SELECT order_id, line_id,
       CASE WHEN NOT dated THEN 'no_date' WHEN NOT has_net THEN 'net'
            WHEN NOT has_disc THEN 'no_employee_discount' WHEN NOT has_channel THEN 'no_channel'
            ELSE 'no_rate_chain' END AS reason
FROM flags WHERE NOT (dated AND has_net AND has_row)"""

LEDGER_CHANNEL_TOTALS_SQL = f"""
WITH {_LEDGER}
SELECT chnn_no, strftime(use_dt, '%Y-%m') AS use_month, count(*) AS rows,
       CAST(sum(goods_cnt) AS BIGINT) AS goods, CAST(sum(total_price) AS DECIMAL(38,0)) AS total
FROM stamped_ids GROUP BY ALL"""

COMBINED_BENEFIT_USAGE_SQL = f"""
WITH both_sources AS (
  SELECT employee_id, strftime(used_at, '%Y-%m') AS use_month, channel, member_price * quantity AS h, NULL AS l
  FROM benefit_usage
  UNION ALL
  SELECT employee_number, strftime(use_dt, '%Y-%m'), chnn_no, NULL, member_price * goods_cnt
  FROM ({BUILD_LEDGER_ROWS_SQL}))
SELECT employee_id, use_month, channel, CAST(sum(h) AS DECIMAL(38,0)) AS history_amount,
       CAST(sum(l) AS DECIMAL(38,4)) AS ledger_amount,
       CAST(CASE WHEN sum(h) IS NOT NULL OR sum(l) IS NOT NULL
                 THEN coalesce(sum(h), 0) + coalesce(sum(l), 0) END AS DECIMAL(38,4)) AS total
FROM both_sources GROUP BY ALL"""

SETTLE_LEDGER_MONTH_SQL = f"""
WITH ledger AS ({SYNC_PURCHASE_LEDGER_SQL}),
flagged AS (
  SELECT *, coalesce(use_dt >= '2024-10-01' AND use_dt < '2024-11-01' AND mst_ord_no IN (
    SELECT order_no FROM shop_order WHERE ordered_at < '2024-10-25'), false) AS settled FROM ledger)
SELECT * EXCLUDE (settled) REPLACE (CASE WHEN settled THEN 'Y' ELSE 'N' END AS settle_fg,
  CASE WHEN settled THEN TIMESTAMP '2024-10-25' END AS settle_date) FROM flagged"""


# A late claim lowers the total of each ledger row of its line, where the line has a price at all.
SETTLEMENT_CORRECTIONS_SQL = f"""
WITH {_LEDGER},
late AS (
  SELECT o.order_id, cl.line_id, sum(cl.paid) AS paid
  FROM shop_order o, LATERAL (SELECT unnest(o.claims, max_depth := 2)) c, LATERAL (SELECT unnest(c.lines, max_depth := 2)) cl
  WHERE c.claimed_at >= date_trunc('month', o.dates.paid_at) + INTERVAL 1 MONTH GROUP BY ALL),
totals_by_order AS (
  SELECT strftime(use_dt, '%Y-%m') AS use_month, mst_ord_no, chnn_no, sum(total_price) AS current_total,
         sum(CASE WHEN total_price IS NOT NULL THEN coalesce(late.paid, 0) END) AS later
  FROM ledger_ids l LEFT JOIN late USING (order_id, line_id) WHERE use_dt IS NOT NULL GROUP BY ALL)
SELECT use_month, mst_ord_no, chnn_no, CAST(current_total + later AS DECIMAL(38,0)) AS settled_total,
       CAST(current_total AS DECIMAL(38,0)) AS current_total, CAST(-later AS DECIMAL(38,0)) AS correction
FROM totals_by_order WHERE later <> 0"""
