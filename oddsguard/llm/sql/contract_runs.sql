-- The result of contract_pairs.sql in fewer steps, for long words. After the leftmost pair of minimum rank, that
-- statement would go on to the next pair of the same rank, unless the new token forms a pair of lower rank with a
-- neighbour. So one step here contracts all those pairs, up to the first that does.
WITH RECURSIVE tokens(word, position, token, settled) AS (
    SELECT word, generate_subscripts(ids, 1), unnest(ids), false FROM words
    UNION ALL (
        WITH neighbours AS MATERIALIZED (
            SELECT word, row_number() OVER in_word AS place, token, lag(token) OVER in_word AS to_left,
                   lead(token) OVER in_word AS next_token, lead(token, 2) OVER in_word AS to_right
            FROM tokens
            WHERE NOT settled
            WINDOW in_word AS (PARTITION BY word ORDER BY position)
        ), lowest AS (
            SELECT * FROM neighbours JOIN merges USING (token, next_token)
            QUALIFY merged = min(merged) OVER (PARTITION BY word)
        ), overlapping AS (
            SELECT *, place - min(place) OVER (PARTITION BY word, run) AS place_in_run
            FROM (SELECT *, place - row_number() OVER (PARTITION BY word ORDER BY place) AS run FROM lowest)
        ), disjoint AS (
            SELECT word, place, pair.merged, least(leftward.merged, rightward.merged) < pair.merged AS interrupts
            FROM overlapping AS pair
            LEFT JOIN merges AS leftward
              ON leftward.token = CASE WHEN place_in_run = 0 THEN to_left ELSE pair.merged END
             AND leftward.next_token = pair.merged
            LEFT JOIN merges AS rightward ON rightward.token = pair.merged AND rightward.next_token = to_right
            WHERE place_in_run % 2 = 0
        ), chosen AS MATERIALIZED (
            SELECT word, place, merged FROM disjoint
            QUALIFY place <= coalesce(min(CASE WHEN interrupts THEN place END) OVER (PARTITION BY word), place)
        )
        SELECT kept.word, kept.place, coalesce(chosen.merged, token), kept.word NOT IN (SELECT word FROM chosen)
        FROM neighbours AS kept
        LEFT JOIN chosen ON chosen.word = kept.word AND chosen.place = kept.place
        ANTI JOIN chosen AS absorbing ON absorbing.word = kept.word AND absorbing.place = kept.place - 1
    )
)
SELECT list(token ORDER BY position) AS ids FROM tokens WHERE settled GROUP BY word ORDER BY word
