-- Byte-pair encoding of `words`. A row is one token at its position, beside the token that follows it.
-- Each step contracts the leftmost pair of minimum rank in every word. A word without a pair in `merges` is settled.
WITH RECURSIVE tokens(word, position, token, next_token, settled) AS (
    SELECT word, generate_subscripts(ids, 1)::INTEGER, unnest(ids), unnest(ids[2:]), false FROM words
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((merged::BIGINT << 32) + position) AS rank_and_place
            FROM tokens JOIN merges USING (token, next_token)
            WHERE NOT settled
            GROUP BY word
        ), chosen AS (
            SELECT word, (rank_and_place >> 32)::INTEGER AS merged, (rank_and_place & 4294967295)::INTEGER AS place
            FROM lowest
        )
        SELECT word,
               CASE WHEN position > place THEN position - 1 ELSE position END,
               CASE WHEN position = place + 1 THEN merged ELSE token END,
               CASE WHEN position = place - 1 THEN merged ELSE next_token END,
               place IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT settled AND position IS DISTINCT FROM place
    )
)
SELECT list(token ORDER BY position) AS ids FROM tokens WHERE settled GROUP BY word ORDER BY word
