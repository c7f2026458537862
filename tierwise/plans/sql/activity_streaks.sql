-- Runs of consecutive months with investment activity. Within a run, month less rank is constant.
-- uses: snapshots
WITH active AS (
    SELECT DISTINCT numero_id, date_trunc('month', day)::DATE AS active_month
    FROM snapshots
    WHERE is_investment AND numero_id IS NOT NULL AND day IS NOT NULL
),
numbered AS (
    SELECT *, 12 * year(active_month) + month(active_month)
              - row_number() OVER (PARTITION BY numero_id ORDER BY active_month) AS run
    FROM active
),
runs AS (
    SELECT numero_id, min(active_month) AS opens, max(active_month) AS closes, count(*) AS months
    FROM numbered
    GROUP BY numero_id, run
)
SELECT numero_id, min(opens) AS first_month, max(closes) AS last_month,
       sum(months)::INT AS active_months, count(*)::INT AS streaks,
       max(months)::INT AS longest_streak, arg_max(months, closes)::INT AS last_streak
FROM runs
GROUP BY numero_id
