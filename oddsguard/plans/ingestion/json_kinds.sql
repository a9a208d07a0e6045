SELECT *
FROM (VALUES ('OBJECT', 'object'), ('ARRAY', 'array'), ('VARCHAR', 'string'), ('BOOLEAN', 'boolean'),
             ('NULL', 'null'), ('BIGINT', 'number'), ('UBIGINT', 'number'), ('DOUBLE', 'number')
     ) AS kinds(type_name, json_kind)
