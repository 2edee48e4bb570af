"""Purchase activity models as standalone DuckDB SQL (used by the tests)."""

from __future__ import annotations

from shoplens.plans.ledger_sql import month_sql

MONTHLY_ACTIVE_BUYERS_SQL = f"""
SELECT {month_sql('purchased_at')} AS month, count(DISTINCT user_id) AS buyers, count(*) AS purchases,
       count(*) FILTER (WHERE user_id IS NULL) AS unattributed
FROM purchases GROUP BY 1"""

MONTHLY_EMAIL_COUNTS_SQL = f"""
WITH m AS (SELECT {month_sql('purchased_at')} AS month, message_id FROM purchases),
per AS (SELECT month, message_id, count(*) AS n FROM m GROUP BY 1, 2)
SELECT month, count(message_id) AS emails, sum(n) AS purchases,
       count(*) FILTER (WHERE message_id IS NOT NULL AND n > 1) AS multi_purchase_emails,
       coalesce(sum(n) FILTER (WHERE message_id IS NULL), 0) AS no_message
FROM per GROUP BY 1"""

REPEAT_BUYER_RATE_SQL = f"""
WITH m AS (SELECT user_id, {month_sql('purchased_at')} AS month FROM purchases
           WHERE user_id IS NOT NULL AND purchased_at IS NOT NULL),
b AS (SELECT user_id, min(month) AS first_month, count(DISTINCT month) AS months FROM m GROUP BY 1)
SELECT first_month, count(*) AS buyers, count(*) FILTER (WHERE months >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE months >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM b GROUP BY 1"""
