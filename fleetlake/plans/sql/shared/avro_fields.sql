-- For each row of payloads whose msg_value is exactly one record of its layout: the record's fields as text.
WITH RECURSIVE walk AS (
    SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, layout,
           hex(msg_value) AS rest, []::VARCHAR[] AS fields
    FROM payloads
    UNION ALL (
        WITH headed AS (
            SELECT *, layout[len(fields) + 1] AS declared,
                   if(declared = 'optional', CASE rest[:2] WHEN '00' THEN 'null' WHEN '02' THEN 'string' END,
                      declared) AS kind,
                   if(declared = 'optional', rest[3:], rest) AS body,
                   regexp_extract(body, '^([89A-F].){0,9}[0-7].') AS varint
            FROM walk WHERE len(fields) < len(layout)
        ),
        unpacked AS (
            SELECT *,
                   list_sum(list_transform(regexp_extract_all(varint, '..'),
                       lambda b, i: (('0x' || b)::INT & 127)::HUGEINT << (7 * i - 7))) AS zigzag,
                   list_sum(list_transform(regexp_extract_all(body[:if(kind = 'float', 8, 16)], '..'),
                       lambda b, i: ('0x' || b)::INT::HUGEINT << (8 * i - 8))) AS bits
            FROM headed
        ),
        sized AS (
            SELECT *, try_cast(if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS INT)::BIGINT AS number,
                   CASE kind WHEN 'null' THEN 0 WHEN 'float' THEN 8 WHEN 'double' THEN 16 WHEN 'int' THEN len(varint)
                             WHEN 'string' THEN if(number >= 0, len(varint) + 2 * number, NULL) END AS digits
            FROM unpacked
        ),
        valued AS (
            SELECT *, CASE kind WHEN 'int' THEN number::VARCHAR
                                WHEN 'float' THEN bits::UINTEGER::BIT::FLOAT::VARCHAR
                                WHEN 'double' THEN bits::UBIGINT::BIT::DOUBLE::VARCHAR
                                WHEN 'string' THEN try(decode(unhex(body[len(varint) + 1:digits]))) END AS value
            FROM sized WHERE digits <= len(body)
        )
        SELECT msg_partition, msg_offset, msg_time, layout, body[digits + 1:], list_append(fields, value)
        FROM valued WHERE value IS NOT NULL OR kind = 'null'
    )
)
SELECT msg_partition, msg_offset, msg_time, fields AS f FROM walk WHERE len(fields) = len(layout) AND rest = ''
