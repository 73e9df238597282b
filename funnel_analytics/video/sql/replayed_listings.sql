-- Every feed row of a tracked media, with what its pull makes of it.
WITH pulls AS (
    SELECT media_id, pulled_at, cursor_at, bool_or(http_status <> 200) AS failed,
           max(received_at) AS newest
    FROM video_feed JOIN tracked_media USING (media_id)
    GROUP BY ALL
), cursors AS (
    SELECT *, greatest(cursor_at, (SELECT max(newest) FROM pulls e
                                   WHERE e.media_id = p.media_id AND e.pulled_at < p.pulled_at
                                     AND NOT e.failed)) AS cursor_before
    FROM pulls p
), judged AS (
    SELECT *, cursor_before IS NULL OR received_at IS NULL OR received_at > cursor_before AS is_new
    FROM video_feed JOIN cursors USING (media_id, pulled_at)
)
SELECT *, NOT failed AND is_new
          AND row_number() OVER (PARTITION BY media_id, pulled_at, is_new
                                 ORDER BY received_at DESC NULLS LAST, event_key NULLS LAST) <= 1000
              AS landed
FROM judged
