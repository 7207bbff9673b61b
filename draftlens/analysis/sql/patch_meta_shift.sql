WITH counts AS (
    SELECT patch, champion, count(*) AS picks,
           dense_rank() OVER (ORDER BY try_cast(patch AS DOUBLE), patch) AS step
    FROM {{fact_draft_pick}}
    WHERE regexp_full_match(patch, '\d{1,3}\.\d\d')
    GROUP BY patch, champion
), patches AS (
    SELECT step, patch, sum(picks) AS total FROM counts GROUP BY ALL
), changes AS (
    SELECT later.patch, earlier.patch AS previous_patch, champion,
           later.total * earlier.total AS denominator,
           sum(if(c.step = later.step, picks * earlier.total, -picks * later.total)) AS gain,
           bool_and(c.step = later.step) AS is_new
    FROM patches later
    JOIN patches earlier ON earlier.step = later.step - 1
    JOIN counts c ON c.step IN (later.step, earlier.step)
    GROUP BY ALL
)
SELECT patch, previous_patch, 50 * sum(abs(gain) / denominator) AS shift_pct,
       first(champion ORDER BY gain DESC, champion) AS top_riser,
       first(champion ORDER BY gain, champion) AS top_faller,
       count(*) FILTER (is_new) AS new_champions
FROM changes
GROUP BY ALL
