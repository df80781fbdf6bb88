-- Schema id (bytes 2 to 5, big-endian) of every framed value, and its catalog type.
WITH framed AS (
  SELECT topic, "partition", "offset",
         CAST(('0x' || substr(hex(value), 3, 8)) AS UBIGINT) AS schema_id
  FROM framed_messages
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
)
SELECT f.topic, f."partition", f."offset", CAST(f.schema_id AS BIGINT) AS schema_id,
       c.schema_id IS NOT NULL AS found, c.type
FROM framed f LEFT JOIN schema_catalog c ON c.schema_id = f.schema_id
