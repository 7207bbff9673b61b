SELECT champion, count(*) AS picks, count(*) FILTER (result = 1) AS wins
FROM {{fact_draft_pick}}
GROUP BY ALL
