WITH trades AS (FROM latest_trades WHERE status = 'FILLED')
SELECT date, token_id, total_volume_usd AS filled_volume_usd, market_share
FROM (${token_concentration_daily})
