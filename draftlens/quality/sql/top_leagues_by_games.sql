SELECT row_number() OVER (ORDER BY games DESC, league NULLS LAST)::INT AS place, *
FROM (SELECT league, count(*) AS games FROM {{dim_game}} GROUP BY ALL)
QUALIFY place <= 8
