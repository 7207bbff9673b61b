WITH days AS (
    SELECT {{game_day}} AS day, min(patch) AS smallest_patch
    FROM match_rows
    WHERE datacompleteness = 'complete' AND date IS NOT NULL
    GROUP BY 1
)
SELECT day AS date, strftime(day, '%Y')::BIGINT AS year, strftime(day, '%m')::BIGINT AS month,
       strftime(day, '%B') AS month_name, strftime(day, '%V')::BIGINT AS week_num,
       strftime(day, '%w')::BIGINT AS day_of_week, strftime(day, '%A') AS day_name,
       if(day IS NULL, NULL, smallest_patch) AS patch
FROM days
