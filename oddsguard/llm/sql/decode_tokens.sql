-- The byte strings of each text's tokens, in order. An id that the vocabulary lacks gives a null.
SELECT text, list(bytes ORDER BY position) AS parts
FROM occurrences LEFT JOIN vocabulary USING (token)
GROUP BY text
ORDER BY text
