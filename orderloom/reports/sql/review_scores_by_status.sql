-- with: star
SELECT order_status, count(*) AS order_count,
       count(*) FILTER (score = 1) AS score_1, count(*) FILTER (score = 2) AS score_2,
       count(*) FILTER (score = 3) AS score_3, count(*) FILTER (score = 4) AS score_4,
       count(*) FILTER (score = 5) AS score_5, count(*) - count(*) FILTER (score BETWEEN 1 AND 5) AS unrated,
       avg(score) FILTER (score BETWEEN 1 AND 5) AS mean_score
FROM sales GROUP BY order_status
