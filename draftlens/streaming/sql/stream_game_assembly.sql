WITH seats AS (
    SELECT gameid, revision, side, position, min(sent_at) AS filled_at
    FROM match_feed
    WHERE datacompleteness = 'complete' AND side IN ('Blue', 'Red')
      AND position IN ('top', 'jng', 'mid', 'bot', 'sup', 'team')
    GROUP BY ALL
), versions AS (
    SELECT gameid, revision, count(DISTINCT message_id) AS messages, min(sent_at) AS first_sent_at
    FROM match_feed
    WHERE gameid IS NOT NULL
    GROUP BY ALL
)
SELECT gameid, revision, messages, count(filled_at)::INT AS seats, first_sent_at,
       if(count(filled_at) = 12, max(filled_at), NULL) AS ready_at
FROM versions LEFT JOIN seats USING (gameid, revision)
GROUP BY ALL
