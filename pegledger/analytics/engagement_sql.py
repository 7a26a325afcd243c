"""User engagement in plain DuckDB SQL."""

from pegledger.plain_sql import truncate_date
from pegledger.reports.breakdowns_sql import USDC_ACTIVITY, USDN_ACTIVITY

USER_ACTIVITY = f"""
    SELECT 'usdc' AS token, activity_date, user_address, source FROM ({USDC_ACTIVITY})
    UNION SELECT 'usdn', activity_date, user_address, source FROM ({USDN_ACTIVITY})"""


def _activity_ctes(period: str) -> str:
    """Build the shared activity CTEs at the given `period` granularity.

    `active` holds each user's active periods, `calendar` each token's date spine (including
    inactive periods), and `debuts` each user's first active period.
    """
    return f"""
        active AS MATERIALIZED (
            SELECT DISTINCT token, user_address, {truncate_date(period, "activity_date")} AS period
            FROM ({USER_ACTIVITY})
        ), calendar AS (
            SELECT token,
                unnest(generate_series(min(period), max(period), INTERVAL 1 {period}))::DATE AS now
            FROM active GROUP BY token
        ), debuts AS (
            SELECT token, user_address, min(period) AS debut FROM active GROUP BY ALL
        )"""


ADDRESS_FIRST_SEEN = f"""
    WITH {_activity_ctes("day")}, breaks AS (
        SELECT *, if(lag(period) OVER own = period - 1, NULL, period) AS restart FROM active
        WINDOW own AS (PARTITION BY token, user_address ORDER BY period)
    )
    SELECT token, user_address, min(period) AS first_seen_date, max(period) AS last_seen_date,
        count(*) AS active_days, max(period - streak_start + 1) AS longest_streak
    FROM (
        SELECT *,
            max(restart) OVER (PARTITION BY token, user_address ORDER BY period) AS streak_start
        FROM breaks
    ) GROUP BY ALL"""

ROLLING_ACTIVE_USERS = f"""
    WITH {_activity_ctes("day")}
    SELECT calendar.token, now AS date, count(DISTINCT user_address) FILTER (period = now) AS dau,
        count(DISTINCT user_address) FILTER (period > now - 7) AS wau,
        count(DISTINCT user_address) AS mau, dau / nullif(mau, 0) AS stickiness
    FROM calendar
    LEFT JOIN active ON active.token = calendar.token AND period BETWEEN now - 29 AND now
    GROUP BY 1, 2"""

COHORT_RETENTION = f"""
    WITH {_activity_ctes("month")}
    SELECT d.token, debut AS cohort_month, datediff('month', debut, now)::INTEGER AS months_since,
        count(*) AS cohort_size, count(period) AS retained, retained / cohort_size AS retention
    FROM debuts AS d
    JOIN calendar ON calendar.token = d.token AND now >= debut
    LEFT JOIN active AS a ON a.token = d.token AND a.user_address = d.user_address AND period = now
    GROUP BY 1, 2, 3"""

WEEKLY_GROWTH_ACCOUNTING = f"""
    WITH {_activity_ctes("week")}, states AS (
        SELECT token, now, user_address, debut, bool_or(period = now) AS is_here,
            bool_or(period = now - 7) AS was_here
        FROM calendar JOIN active USING (token) JOIN debuts USING (token, user_address) GROUP BY ALL
    )
    SELECT token, now AS week_start, count(*) FILTER (is_here) AS active_users,
        count(*) FILTER (debut = now) AS new_users,
        count(*) FILTER (is_here AND was_here) AS retained,
        count(*) FILTER (is_here AND NOT was_here AND debut < now) AS resurrected,
        count(*) FILTER (was_here AND NOT is_here) AS churned
    FROM states GROUP BY ALL"""

TOKEN_USER_OVERLAP = f"""
    WITH {_activity_ctes("day")}, months AS (
        SELECT {truncate_date("month", "period")} AS month, user_address,
            bool_or(token = 'usdc') AS in_usdc, bool_or(token = 'usdn') AS in_usdn
        FROM active WHERE starts_with(user_address, 'home') GROUP BY ALL
    ), firsts AS (
        SELECT user_address, min(debut) FILTER (token = 'usdc') AS usdc,
            min(debut) FILTER (token = 'usdn') AS usdn, {truncate_date("month", "usdn")} AS usdn_month
        FROM debuts GROUP BY user_address
    )
    SELECT month, count(*) FILTER (NOT in_usdn) AS usdc_only,
        count(*) FILTER (NOT in_usdc) AS usdn_only,
        count(*) FILTER (in_usdc AND in_usdn) AS both_tokens,
        count(*) FILTER (usdn_month = month) AS new_usdn_users,
        count(*) FILTER (usdn_month = month AND usdc < usdn) AS came_from_usdc
    FROM months JOIN firsts USING (user_address) GROUP BY month"""
