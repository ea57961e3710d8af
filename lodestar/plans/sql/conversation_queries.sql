, users AS (
  SELECT conv_id, turn, any_value(text) AS text FROM chat_turns WHERE role = 'user' GROUP BY conv_id, turn
)
SELECT conv_id, turn,
       CASE WHEN lag(text) OVER w IS NULL THEN text ELSE lag(text) OVER w || ' ' || text END AS search_query
FROM users WINDOW w AS (PARTITION BY conv_id ORDER BY turn)
