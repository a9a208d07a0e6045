-- uses: parsed_records, json_kinds
WITH members AS (
    SELECT record_id, event_ts, unnest(json_keys(object)) AS field,
           unnest(json_type(object, '$.*')) AS type_name, unnest(object ->> '$.*') AS content
    FROM parsed_records
), typed AS (
    SELECT *, if(json_kind = 'string', content, NULL) AS string,
           if(json_kind = 'number', try_cast(content AS DOUBLE), NULL) AS number
    FROM members JOIN json_kinds USING (type_name)
), broken AS (
    SELECT record_id, field, unnest([
        if(CASE WHEN field = 'price' THEN json_kind <> 'number'
                WHEN field = 'size' THEN json_kind NOT IN ('number', 'null')
                WHEN field IN ('outcome', 'side') THEN json_kind NOT IN ('string', 'null')
                WHEN field IN ('source', 'event_type', 'event_id', 'event_ts', 'market_id', 'asset_id')
                    THEN json_kind <> 'string'
           END, 'type', NULL),
        if(field = 'event_type' AND coalesce(string, '') NOT IN ('trade', 'quote', 'book'), 'enum', NULL),
        if(field = 'side' AND json_kind <> 'null' AND coalesce(string, '') NOT IN ('buy', 'sell'), 'enum', NULL),
        if(field = 'event_id' AND length(string) < 6, 'minLength', NULL),
        if(field IN ('source', 'market_id', 'asset_id') AND string = '', 'minLength', NULL),
        if(field = 'event_ts' AND json_kind = 'string'
           AND (event_ts IS NULL OR NOT regexp_matches(string, 'T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$')),
           'format', NULL),
        if(field IN ('price', 'size') AND number < 0, 'minimum', NULL),
        if(field = 'price' AND number > 1, 'maximum', NULL),
        if(field NOT IN ('source', 'event_type', 'event_id', 'event_ts', 'market_id', 'asset_id', 'outcome',
                         'price', 'size', 'side'), 'additionalProperties', NULL)
    ]) AS keyword
    FROM typed
)
SELECT * FROM broken WHERE keyword IS NOT NULL
UNION ALL
SELECT record_id,
       unnest([name FOR name IN ['source', 'event_type', 'event_id', 'event_ts', 'market_id', 'asset_id', 'price']
               IF NOT list_contains(json_keys(object), name)]),
       'required'
FROM parsed_records
UNION ALL
SELECT record_id, '$', 'type' FROM parsed_records WHERE object IS NULL
