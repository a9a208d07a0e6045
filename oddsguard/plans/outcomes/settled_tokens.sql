-- uses: listed_tokens
SELECT * EXCLUDE (active, closed) FROM listed_tokens WHERE closed
