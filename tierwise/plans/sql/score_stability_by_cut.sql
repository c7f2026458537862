-- Each cut's population stability index over ten score bands, against the first and previous cut.
-- uses: scored_populations
WITH scores AS (
    SELECT cut_day, least(floor(score_adopcion * 10), 9) AS own_band, score_adopcion,
           unnest(range(10)) AS band
    FROM scored_populations
    WHERE population = 'cut'
),
bands AS (
    SELECT cut_day, band, count(*) AS customers, avg(score_adopcion) AS mean_score,
           (count(*) FILTER (band = own_band) + 0.5) / (customers + 5) AS share
    FROM scores
    GROUP BY cut_day, band
),
compared AS (
    SELECT *, lag(share) OVER in_time AS before, first(share) OVER in_time AS at_first
    FROM bands
    WINDOW in_time AS (PARTITION BY band ORDER BY cut_day)
)
SELECT cut_day, customers, max(mean_score) AS score_promedio,
       sum((share - before) * ln(share / before)) AS psi_previous,
       sum((share - at_first) * ln(share / at_first)) AS psi_first
FROM compared
GROUP BY cut_day, customers
