-- Network economics for one report setting, as SQL over named views.
-- Views: installs_raw, revenue_raw.  Bound parameters: :app_id, :window_start,
-- :window_end, :bid, :cashout_rate.  Money stays exact DECIMAL until rounded.
WITH clean_installs AS (
  SELECT user_install_id, client, geo_country_code, client_version, network_id,
         install_event_date
  FROM (SELECT *, row_number() OVER (
          PARTITION BY user_install_id
          ORDER BY geo_country_code IS NULL, client ASC NULLS LAST,
                   geo_country_code ASC NULLS LAST, client_version ASC NULLS LAST,
                   network_id ASC NULLS LAST, install_event_date ASC NULLS LAST) AS rn
        FROM installs_raw)
  WHERE rn = 1),
clean_revenue AS (
  SELECT id, user_install_id, money_value_usd, event_count, event_date
  FROM (SELECT *, row_number() OVER (
          PARTITION BY id
          ORDER BY user_install_id IS NULL, user_install_id ASC NULLS LAST,
                   money_value_usd ASC NULLS LAST, event_count ASC NULLS LAST,
                   event_date ASC NULLS LAST) AS rn
        FROM revenue_raw)
  WHERE rn = 1),
cohort AS (
  SELECT user_install_id, network_id
  FROM clean_installs
  WHERE client = :app_id
    AND install_event_date BETWEEN :window_start AND :window_end),
per_install AS (
  SELECT user_install_id, sum(money_value_usd) AS revenue
  FROM clean_revenue
  WHERE user_install_id IS NOT NULL
    AND event_date BETWEEN :window_start AND :window_end
  GROUP BY user_install_id),
base AS (
  SELECT c.network_id, coalesce(p.revenue, 0) AS revenue
  FROM cohort c LEFT JOIN per_install p ON c.user_install_id = p.user_install_id),
totals AS (
  SELECT network_id,
         count(*) AS n,
         CAST(sum(revenue) AS DECIMAL(24,6)) AS g,
         count_if(revenue > 0) AS p,
         CAST(1 - CAST(:cashout_rate AS DECIMAL(7,6)) AS DECIMAL(7,6)) AS keep,
         CAST(:bid AS DECIMAL(12,6)) AS bid
  FROM base GROUP BY network_id)
SELECT network_id AS segment,
       CAST(n AS BIGINT) AS installs,
       CAST(round(g, 2) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(round(g / CAST(n AS DECIMAL(18,0)), 4) AS DECIMAL(38,4)) AS arpi,
       CAST(round(CAST(p AS DECIMAL(18,0)) * 100 / CAST(n AS DECIMAL(18,0)), 1) AS DECIMAL(38,1))
         AS pay_rate,
       CAST(round(g * keep - bid * CAST(n AS DECIMAL(18,0)), 2) AS DECIMAL(38,2)) AS net_profit,
       CASE WHEN g * keep >= bid * CAST(n AS DECIMAL(18,0)) THEN 'profitable' ELSE 'loss' END
         AS status
FROM totals
