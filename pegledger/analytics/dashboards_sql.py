"""The combined daily series in plain DuckDB SQL."""

from pegledger.plans import builds_sql as models
from pegledger.reports import breakdowns_sql as rules


def _overview_sql(token: str, volume_sql: str, supply_sql: str, users_sql: str) -> str:
    return f"""
        SELECT '{token}' AS token, v.date, total_daily_volume,
            coalesce(s.total_circulating, 0) AS total_circulating,
            coalesce(u.daily_active_users, 0) AS daily_active_users,
            coalesce(u.new_users, 0) AS new_users,
            if(s.total_circulating > 0, total_daily_volume / s.total_circulating, NULL) AS velocity,
            total_daily_volume / u.daily_active_users AS volume_per_user
        FROM ({volume_sql}) AS v
        ASOF LEFT JOIN ({supply_sql}) AS s ON v.date >= s.date::DATE
        LEFT JOIN ({users_sql}) AS u ON u.date = v.date"""


TOKEN_DAILY_OVERVIEW = " UNION ALL ".join(
    [
        _overview_sql(
            "usdc",
            models.USDC_DAILY_VOL,
            models.USDC_CIRCULATING_SUPPLY_DAILY,
            models.USDC_DAU,
        ),
        _overview_sql(
            "usdn",
            models.USDN_DAILY_VOL,
            models.USDN_CIRCULATING_SUPPLY,
            models.USDN_DAU,
        ),
    ]
)

USDN_YIELD_RATE = f"""
    WITH rates AS (
        SELECT date::DATE AS date, daily_yield,
            lag(total_circulating, 1, 0) OVER (ORDER BY date) AS opening_supply,
            if(opening_supply > 0, daily_yield / opening_supply, NULL) AS daily_rate
        FROM ({models.USDN_CIRCULATING_SUPPLY})
    )
    SELECT *, 365 / 7 * (
        SELECT sum(daily_rate) FROM rates WHERE date BETWEEN today.date - 6 AND today.date
    ) AS apr_7d
    FROM rates AS today"""

USDC_CCTP_VOLUME_BY_SOURCE = f"""
    SELECT date, 'current' AS source, volume FROM ({rules.USDC_CURRENT_CCTP_VOLUME})
    UNION ALL SELECT date, 'legacy_in', volume FROM ({rules.USDC_LEGACY_CCTP_INFLOW})
    UNION ALL SELECT date, 'legacy_out', volume FROM ({rules.USDC_LEGACY_CCTP_OUTFLOW})"""
